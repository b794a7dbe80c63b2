"""Structured Streaming versions of the landing, ingest and load jobs."""
