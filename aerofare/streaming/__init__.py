"""Structured Streaming jobs over the fare-quote stream."""
