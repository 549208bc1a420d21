"""Writers for files consumed by downstream systems."""
