"""Read source tables and publish results."""

from keyloom.sources.tables import read_table, read_tables, register_tables

__all__ = ["read_table", "read_tables", "register_tables"]
