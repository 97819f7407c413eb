"""Structured Streaming jobs: continuous ingestion, live charts and state tracking."""
