"""Structured Streaming and incremental versions of the ingest and monitoring jobs."""
