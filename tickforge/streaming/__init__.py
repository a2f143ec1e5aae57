"""Structured Streaming versions of the ingest and serving jobs."""
