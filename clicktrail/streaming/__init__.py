"""Structured Streaming jobs over the collector feed."""
