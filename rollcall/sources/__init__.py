"""Readers and writers (sources and sinks)."""
