"""Joins that tolerate skewed join keys."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from keyloom.functions.columns import JoinKey, get_join_key_mapping
from keyloom.plans.skew import skew_join_condition
from keyloom.plans.slices import SLICE, aggregate_preceding_slices, sort_into_slices


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKey,
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table, adding the lookup table's non-key columns.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Spark broadcasts a side only if it is small
    enough. Otherwise the join is structured so that adaptive query execution (AQE) can split a hot key in ``df``,
    including null, even next to an aggregation on that key. With ``null_safe``, null keys match each other.

    Two consecutive lookups on the same key do share a shuffle, which is then split only if
    ``spark.sql.adaptive.forceOptimizeSkewedJoin`` is enabled. It is cheaper to join the two lookup tables first.
    """
    key_mapping = get_join_key_mapping(on)
    key_aliases = {
        name: f"_key_{index}" for index, name in enumerate(key_mapping.values())
    }
    key_pairs = list(zip(key_mapping, key_aliases.values(), strict=True))
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        skew_join_condition(key_pairs, null_safe),
        how,
    )
    return joined.drop(*key_aliases.values())


def flag_matches(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKey,
    flag_col: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Add a non-null flag indicating whether each row's key exists in ``lookup_df``, whose keys must be unique."""
    lookup_keys = lookup_df.select(
        *get_join_key_mapping(on).values(), lit(True).alias(flag_col)
    )
    return lookup_join(df, lookup_keys, on, "left", null_safe=null_safe).withColumn(
        flag_col, isnotnull(flag_col)
    )


def natural_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join on all common column names. If there are none, raise an error instead of producing a Cartesian product."""
    lookup_cols = {name.lower(): name for name in lookup_df.columns}
    join_keys = {
        name: lookup_cols[name.lower()]
        for name in df.columns
        if name.lower() in lookup_cols
    }
    if not join_keys:
        raise ValueError("the two sides share no column name")
    return lookup_join(df, lookup_df, join_keys)


def aggregate_less_than_join(
    df: DataFrame, other_df: DataFrame, value_col: str
) -> DataFrame:
    """Aggregate the inequality join ``other_df[value_col] < df[value_col]`` without materialising its pairs.

    Keeps rows with at least one match and adds ``n_lower``, the number of matches, and
    ``nearest_lower``, their maximum value. Both are running aggregates over the distinct values of the two
    sides, so the cost is that of a single sort.
    """
    weighted_values = union_all(
        side.select(value_col, lit(weight).alias("weight"))
        for side, weight in ((df, 0), (other_df, 1))
    )
    value_counts = (
        weighted_values.dropna(subset=value_col)
        .groupBy(value_col)
        .agg(F.sum("weight").alias("weight"))
    )
    sliced = sort_into_slices(value_counts, [col(value_col)])

    match_count = F.sum("weight")
    max_value = F.max(when(col("weight") > 0, col(value_col)))
    preceding_count = aggregate_preceding_slices(sliced, match_count, operator.add, 0)
    preceding_max = aggregate_preceding_slices(
        sliced, max_value, lambda _, current: current, None
    )
    window = (
        Window.partitionBy(SLICE)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = sliced.select(
        value_col,
        (coalesce(match_count.over(window), lit(0)) + preceding_count).alias("n_lower"),
        coalesce(max_value.over(window), preceding_max).alias("nearest_lower"),
    )
    return lookup_join(df, summaries.filter("n_lower > 0"), value_col)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_all_labelled(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames as in :func:`union_all`, adding each one's label as the first column."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
