"""Running aggregates over a global sort order, without moving all rows to a single partition.

Rows are range-partitioned into consecutive sorted slices, one per shuffle partition. Each slice is processed
independently and combined with a single aggregate value carried over from the preceding slices.
"""

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from keyloom.plans.lineage import Snapshot

SLICE = "_slice"
INDEX_IN_SLICE = "_index_in_slice"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

_COMBINERS = {
    F.min: least,
    F.max: greatest,
    F.sum: lambda left, right: coalesce(left + right, left, right),
}


def index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def sort_into_slices(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition and sort the rows, adding :data:`SLICE` and the zero-based :data:`INDEX_IN_SLICE`.

    The result is materialized because Spark would choose different range boundaries on re-evaluation.
    The source partition ID breaks ties, so even a long run of equal rows is split across several slices.
    """
    sliced_df = (
        df.withColumn(SLICE, spark_partition_id())
        .repartitionByRange(*order, SLICE)
        .sortWithinPartitions(*order)
        .withColumns(
            {SLICE: spark_partition_id(), INDEX_IN_SLICE: index_in_partition()}
        )
    )
    return Snapshot(sliced_df).rows


def aggregate_preceding_slices(
    sliced_df: DataFrame,
    agg_expr: Column,
    combine: Callable[[Any, Any], Any],
    initial: Any,
) -> Column:
    """Return, for each row, ``agg_expr`` over all preceding slices, folded with ``combine`` starting from ``initial``.

    Collects one value per slice to the driver, so the number of values is bounded by ``spark.sql.shuffle.partitions``.
    """
    per_slice_df = sliced_df.groupBy(SLICE).agg(agg_expr.alias("figure"))
    values_by_slice = dict(per_slice_df.collect())
    cumulative = [initial]
    for index in range(max(values_by_slice, default=0)):
        value = values_by_slice.get(index)
        cumulative.append(
            cumulative[-1] if value is None else combine(cumulative[-1], value)
        )
    string_array = from_json(lit(json.dumps(cumulative, default=str)), "array<string>")
    return string_array.cast(
        f"array<{per_slice_df.schema['figure'].dataType.simpleString()}>"
    )[col(SLICE)]


def with_running_aggregate(
    sliced_df: DataFrame,
    key: str,
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    *,
    backwards: bool = False,
) -> DataFrame:
    """Add a running ``F.min``, ``F.max`` or ``F.sum`` over each key's preceding rows (following, if ``backwards``).

    The slices must be sorted by the key first. The window is partitioned by key and slice, so a key can span any
    number of tasks. Only keys that cross a slice boundary have a value to carry over.
    """

    def preceding_window(partition_cols: Sequence[str], order_col: str):
        window = Window.partitionBy(*partition_cols).orderBy(
            desc(order_col) if backwards else order_col
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    per_slice_df = sliced_df.groupBy(key, SLICE).agg(agg_func(value).alias("figure"))
    carry_df = per_slice_df.select(
        key, SLICE, agg_func(col("figure")).over(preceding_window([key], SLICE))
    )
    carry_df = carry_df.toDF("_key", "_carried_to", "_carried").filter(
        "_carried IS NOT NULL"
    )
    partial_df = sliced_df.withColumn(
        name, agg_func(value).over(preceding_window([key, SLICE], INDEX_IN_SLICE))
    )
    joined_df = partial_df.join(
        carry_df, expr(f"`{key}` <=> _key AND {SLICE} = _carried_to"), "left"
    )
    return joined_df.select(
        *sliced_df.columns, _COMBINERS[agg_func](col(name), col("_carried")).alias(name)
    )
