"""Read-only data quality checks on the raw source tables."""
