"""Structured Streaming jobs: topic and log-file ingest, window counts, detection."""
