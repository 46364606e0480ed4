"""Structured Streaming jobs over the real-time order feed."""
