"""Structured Streaming jobs that score posts as they arrive."""
