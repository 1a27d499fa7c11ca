"""Structured Streaming jobs that update tables as fish recovery records arrive."""
