"""Reports for fraud analysts."""
