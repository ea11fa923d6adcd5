"""Structured Streaming jobs over reading files as they arrive."""
