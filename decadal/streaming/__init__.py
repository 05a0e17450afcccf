"""Structured Streaming jobs: incremental ingest and running totals."""
