"""Readers for the raw inputs: parquet tables and delivered JSON lines."""
