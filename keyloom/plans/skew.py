"""Detect and mitigate data skew, so that a hot key is not processed by a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from keyloom.functions.columns import Key, get_key_columns

MIN_HOT_KEY_ROWS = 10_000
_SAMPLE_HITS_PER_HOT_KEY = 30


def skew_join_condition(
    key_pairs: Sequence[tuple[str, str]], null_safe: bool
) -> Column:
    """Build an equi-join condition on column pairs that stays eligible for AQE skew join optimization.

    AQE splits a hot key across tasks only when both join inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation or window on the join key, before or after the
    join, silently disables this. They cannot reuse a partitioning on derived expressions, though. Spark generates
    such expressions itself for ``<=>``; for ``=``, the first key is also compared as ``greatest(key, key)``.
    The plain equalities are kept so that a filter on one side's key is still pushed down to the other side's scan.
    """
    if null_safe:
        return expr(
            " AND ".join(f"`{left}` <=> `{right}`" for left, right in key_pairs)
        )
    equalities = [f"`{left}` = `{right}`" for left, right in key_pairs]
    return expr(
        " AND ".join(
            [
                *equalities,
                " = ".join(f"greatest(`{name}`, `{name}`)" for name in key_pairs[0]),
            ]
        )
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def has_hot_key(df: DataFrame, key: Key, min_rows: int = MIN_HOT_KEY_ROWS) -> bool:
    """Estimate whether any key value, including null, reaches both ``min_rows`` rows and the average partition size.

    The estimate reads only the key columns and shuffles very little data. Use it to choose between
    two plans that produce the same result.
    """
    fraction = min(1.0, _SAMPLE_HITS_PER_HOT_KEY / min_rows)
    sample_df = df.select(xxhash64(*get_key_columns(key)).alias("key")).sample(
        fraction, seed=0
    )
    max_count, total_count = (
        sample_df.groupBy("key").count().agg(F.max("count"), F.sum("count")).first()
    )
    return bool(total_count) and max_count >= max(
        min_rows * fraction, total_count / shuffle_partitions(df.sparkSession)
    )
