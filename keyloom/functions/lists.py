"""Helpers for flattening arrays of structs."""

from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, col, inline


def explode_structs(array_column: str, *fields: str) -> Column:
    """Explode an array of structs into one row per element, with the given fields as columns.

    A null element produces a row of nulls; a null or empty array produces no rows. Selecting the fields before
    flattening lets the Parquet scan prune the others, which a plain ``explode`` would read.
    """
    return inline(
        arrays_zip(*(col(f"{array_column}.{field}").alias(field) for field in fields))
    )
