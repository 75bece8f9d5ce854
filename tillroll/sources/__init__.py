"""Readers and writers for JSON Lines logs, CSV extracts, Parquet tables and shared scratch storage."""
