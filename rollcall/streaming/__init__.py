"""Structured Streaming jobs over a folder where attendance CSV files land."""
