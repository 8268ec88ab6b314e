"""Structured Streaming jobs over posted responses."""
