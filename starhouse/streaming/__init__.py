"""Structured Streaming jobs that incrementally update tables from rating and movie streams."""
