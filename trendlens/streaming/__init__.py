"""Structured Streaming jobs: ingestion into the lake and streaming latest state."""
