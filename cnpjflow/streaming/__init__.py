"""Structured Streaming jobs over landed lines and release rows."""
