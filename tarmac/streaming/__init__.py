"""Structured Streaming jobs over message topics and landing folders."""
