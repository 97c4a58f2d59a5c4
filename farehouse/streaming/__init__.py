"""Structured Streaming jobs over export files and export records."""
