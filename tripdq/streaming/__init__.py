"""Incremental ingest and running quality state with Structured Streaming."""
