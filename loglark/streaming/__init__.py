"""Structured Streaming jobs: file ingest, change tracking, continuous merge, streaming reports."""
