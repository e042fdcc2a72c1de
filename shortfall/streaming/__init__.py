"""Structured Streaming jobs that incrementally update tables as report pages and report versions arrive."""
