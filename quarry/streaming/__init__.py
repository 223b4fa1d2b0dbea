"""Incremental versions of the ingest and rollup jobs (Structured Streaming)."""
