"""Structured Streaming jobs over arriving event deliveries."""
