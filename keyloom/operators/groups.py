"""Compare rows or groups against a global aggregate.

The aggregate is a scalar subquery. When the input is itself aggregated, both queries reuse the same shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from keyloom.functions.columns import ColumnOrName, Key, get_key_columns, to_column
from keyloom.functions.numbers import exact_ratio, safe_divide


def is_max(df: DataFrame, value: ColumnOrName) -> Column:
    """Return a predicate matching the rows of ``df`` with the maximum non-null value, including ties."""
    return to_column(value) == df.agg(F.max(value)).scalar()


def is_min(df: DataFrame, value: ColumnOrName) -> Column:
    """Return a predicate matching the rows of ``df`` with the minimum non-null value, including ties."""
    return to_column(value) == df.agg(F.min(value)).scalar()


def is_above_average(df: DataFrame, value: ColumnOrName) -> Column:
    """Return a predicate matching the rows of ``df`` whose value is strictly above the mean of all non-null values.

    Multiplies by the count instead of dividing, so the comparison is exact for integers and decimals.
    """
    global_stats = df.agg(
        struct(F.sum(value).alias("total"), count(value).alias("count"))
    ).scalar()
    return (
        to_column(value) * global_stats["count"].cast("decimal(20,0)")
        > global_stats["total"]
    )


def group_means(
    df: DataFrame, key: Key, value: ColumnOrName, *aggregates: Column
) -> DataFrame:
    """Compute the mean and any additional aggregates for each group that has a non-null value.

    ``total`` and ``count`` are exact. ``mean`` is their ratio, intended for display. Use ``exact_mean``
    to compare means with each other.
    """
    return (
        df.groupBy(*get_key_columns(key))
        .agg(F.sum(value).alias("total"), count(value).alias("count"), *aggregates)
        .filter("count > 0")
        .withColumns(
            {
                "mean": safe_divide("total", "count"),
                "exact_mean": exact_ratio("total", "count"),
            }
        )
    )
