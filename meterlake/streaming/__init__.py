"""Structured Streaming jobs over the reading feed."""
