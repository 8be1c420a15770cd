"""Column expressions, all composed from Spark's built-in functions."""
