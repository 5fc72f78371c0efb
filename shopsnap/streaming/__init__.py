"""Structured Streaming jobs that keep cleaned tables and roll-ups current."""
