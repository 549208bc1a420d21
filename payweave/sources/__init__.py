"""Readers for the three input formats: Parquet tables, CSV feeds and raw landing-zone lines."""
