"""Structured Streaming jobs: ingest, streaming Silver and Gold, reject counters."""
