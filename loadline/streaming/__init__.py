"""Structured Streaming jobs that update tables as responses, entries and calls arrive."""
