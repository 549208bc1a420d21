"""Data quality monitoring for the raw feeds: validity, completeness, latency and drift."""
