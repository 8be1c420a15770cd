"""Relational queries, integrity constraints, table mutations and reports as PySpark jobs."""

__version__ = "0.1.0"
