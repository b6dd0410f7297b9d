"""Structured Streaming jobs: incremental rollups and session opening."""
