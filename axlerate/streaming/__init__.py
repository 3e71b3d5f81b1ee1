"""Structured Streaming jobs over a watched landing folder of CSV recordings."""
