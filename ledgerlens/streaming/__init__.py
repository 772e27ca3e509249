"""Structured Streaming jobs and incremental maintenance of stored rollups."""
