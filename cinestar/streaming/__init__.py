"""Structured Streaming jobs over catalogue deliveries."""
