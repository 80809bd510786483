"""Structured Streaming jobs: file ingestion, velocity, deduplication and alert counts."""
