"""Structured Streaming jobs: keep current state as change rows arrive."""
