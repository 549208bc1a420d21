"""Storage layer: shared scratch space and persistent Parquet tables."""
