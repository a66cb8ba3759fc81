"""Structured Streaming jobs over lake files as they arrive."""
