"""Structured Streaming jobs that keep catalog tables up to date."""
