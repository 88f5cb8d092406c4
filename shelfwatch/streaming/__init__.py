"""Structured Streaming jobs: file-by-file fact loads, running totals and streaming ingest."""
