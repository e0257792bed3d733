"""Structured Streaming jobs that update the stores incrementally."""
