"""Ingest delivered CSV files into tables, handling schema drift and malformed lines."""
