"""Structured Streaming jobs over landing folders and outcome feeds."""
