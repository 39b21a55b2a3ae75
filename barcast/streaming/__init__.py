"""Structured Streaming jobs over the landing folders of the raw files."""
