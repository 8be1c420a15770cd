"""Deduplication by key, with support for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    isnull,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from keyloom.functions.columns import Key, get_key_columns


def latest_per_key(df: DataFrame, key: Key, version_col: str) -> DataFrame:
    """Return the row with the highest version for each key, using partial aggregation before the shuffle."""
    keys = get_key_columns(key)
    payload = struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(max_by(payload, version_col).alias("_latest"))
    return latest_df.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def flag_first_per_key(
    df: DataFrame, key: Key, order_by: Sequence[Column], flag_col: str, *, salted: bool
) -> DataFrame:
    """Keep all rows and flag the first per key by ``order_by``. Exactly one is flagged, even among exact duplicates.

    ``order_by`` should cover every non-key column so that the result is deterministic across task retries.

    ``salted`` handles hot keys at the cost of a second shuffle. Rows are first ranked per key and input partition, and
    only the top-ranked row from each partition is sent to a single task for the final ranking.
    """
    keys = get_key_columns(key)
    if not salted:
        return df.withColumn(
            flag_col,
            row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1,
        )
    is_first = (
        row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order_by)) == 1
    )
    return (
        df.withColumn("_salt", spark_partition_id())
        .withColumn("_salt", when(~is_first, col("_salt")))
        .withColumn(flag_col, isnull("_salt") & is_first)
        .drop("_salt")
    )
