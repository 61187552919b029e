"""Structured Streaming jobs that keep stored tables up to date and never drop late data."""
