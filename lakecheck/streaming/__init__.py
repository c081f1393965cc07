"""Structured Streaming jobs over arriving shop data."""
