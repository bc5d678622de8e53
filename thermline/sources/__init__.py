"""Readers: parquet tables, text lines, landing folders and broker archives."""
