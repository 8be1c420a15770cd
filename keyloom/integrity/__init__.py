"""Declare, validate and enforce keys and other constraints, which Parquet tables don't enforce themselves."""
