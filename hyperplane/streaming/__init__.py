"""Structured Streaming versions of the ingest, scoring and counting jobs."""
