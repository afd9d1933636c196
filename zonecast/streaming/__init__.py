"""Structured Streaming queries over the message and request feeds."""
