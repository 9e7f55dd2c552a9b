"""Structured Streaming jobs over power readings."""
