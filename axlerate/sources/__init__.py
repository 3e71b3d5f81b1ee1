"""Readers: stored tables, the typed sample table, and CSV recordings."""
