"""Batch jobs that wire together sources, operators and outputs. Paths are passed as arguments."""
