"""Low-cost estimates of column cardinality and selectivity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

# A large table produces too many partial sketches for a single task to merge, so they are merged in groups first.
_MERGE_GROUPS = 256


def approx_distinct(column: str, index_bits: int) -> Column:
    """Return an aggregate estimating the distinct non-null count, with a standard error of 1.04 / sqrt(2^index_bits).

    The HyperLogLog sketch starts in sparse mode, so small groups use only a few bytes and are nearly exact.
    """
    return _estimate(_hll_sketch(column, index_bits))


def profile_columns(
    df: DataFrame, columns: Sequence[str], index_bits: int = 15
) -> DataFrame:
    """Compute ``n_rows``, ``n_null`` and ``approx_distinct`` for each ``column_name`` in a single scan."""
    column_stats = (
        struct(
            count_if(isnull(name)).alias("n_null"),
            _hll_sketch(name, index_bits).alias("sketch"),
        ).alias(name)
        for name in columns
    )
    grouped = df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    partial_stats = grouped.agg(count("*").alias("_n_rows"), *column_stats)
    profiles = (
        struct(
            lit(name).alias("column_name"),
            zeroifnull(F.sum("_n_rows")).alias("n_rows"),
            zeroifnull(F.sum(f"{name}.n_null")).alias("n_null"),
            _estimate(hll_union_agg(f"{name}.sketch")).alias("approx_distinct"),
        )
        for name in columns
    )
    return partial_stats.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def _hll_sketch(column: str, index_bits: int) -> Column:
    """Build a HyperLogLog sketch. Values are hashed first because it supports few types and skips empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), index_bits)


def _estimate(sketch: Column) -> Column:
    return zeroifnull(hll_sketch_estimate(sketch))
