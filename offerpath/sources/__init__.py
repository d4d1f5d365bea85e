"""Readers and writers: log folders, model files, CSV exports and versioned tables."""
