"""Structured Streaming jobs over landed JSON log lines."""
