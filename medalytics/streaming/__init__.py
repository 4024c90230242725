"""Structured Streaming jobs over the live award feed."""
