"""Repartitioning that scales the partition count with the row count to keep per-task memory bounded.

An aggregation with nearly as many groups as rows gains nothing from map-side partial aggregation, which holds a whole
file split in a hash table. After the shuffle, Spark sizes tasks by compressed bytes, and narrow rows take many times
that in memory. Repartitioning first avoids both problems: an aggregation or window whose key includes the
partitioning columns needs no further shuffle.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.columns import Key, get_key_columns

ROWS_PER_TASK = 400_000
_MIN_ROWS_PER_TASK = 20_000


def spread(rows: DataFrame, key: Key, n_rows: int) -> DataFrame:
    """Hash-partition at most ``n_rows`` rows by a non-skewed key, targeting :data:`ROWS_PER_TASK` rows per task."""
    return rows.repartition(
        _estimate_task_count(rows.sparkSession, n_rows), *get_key_columns(key)
    )


def repartition_by_range(rows: DataFrame, key: Key, n_rows: int) -> DataFrame:
    """Like :func:`spread`, but by range, so each task gets few values of the first key column. Scans the input twice."""
    return rows.repartitionByRange(
        _estimate_task_count(rows.sparkSession, n_rows), *get_key_columns(key)
    )


def _estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    usable_cores = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(1, usable_cores, math.ceil(n_rows / ROWS_PER_TASK))
