"""Readers for the raw inputs: Parquet tables, delimited text, logs and attribute files."""
