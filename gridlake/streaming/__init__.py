"""Structured Streaming jobs: exactly-once appends and streaming upserts."""
