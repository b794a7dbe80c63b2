"""Writers: staging tables, report tables and JDBC publishing."""
