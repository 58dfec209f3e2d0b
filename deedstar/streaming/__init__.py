"""Structured Streaming jobs over landing raw rows and address requests."""
