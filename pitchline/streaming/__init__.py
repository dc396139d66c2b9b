"""Structured Streaming jobs: file ingest, keyed upsert and de-duplication."""
