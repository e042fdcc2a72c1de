"""Readers and writers for Parquet, CSV and saved API responses."""
