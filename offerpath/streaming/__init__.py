"""Structured Streaming jobs. Each keeps a table up to date and can be restarted at any time."""
