"""Build, export and refresh the unified payment table."""
