"""Jobs composed from sources and operators: staging, star-schema loads, reports and audits."""
