"""Structured Streaming jobs over claim extracts as they arrive."""
