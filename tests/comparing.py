"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
import uuid
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id


def as_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(_to_hashable(row) for row in df.collect())


def values(df: DataFrame) -> list:
    """Collect the first column in ascending order, with nulls last and duplicates kept."""
    return sorted(
        (row[0] for row in df.collect()), key=lambda value: (value is None, value)
    )


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty output partition."""
    return list(
        Counter(
            row[0] for row in df.select(spark_partition_id(), "*").collect()
        ).values()
    )


def count_shuffled_rows(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[object, int]:
    """Run an action and return its result and the total number of shuffle records its Spark jobs wrote."""
    result, stages = _run_and_collect_stages(spark, action)
    return result, sum(stage.shuffleWriteRecords() for stage in stages)


def count_scanned_rows(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[object, int]:
    """Run an action and return its result and the total number of rows read from sources and snapshots."""
    result, stages = _run_and_collect_stages(spark, action)
    return result, sum(stage.inputRecords() for stage in stages)


def _run_and_collect_stages(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[object, list]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }

    # In a long session the status store evicts skipped stages first. They wrote nothing, so they can be ignored.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return result, [
        status_store.lastStageAttempt(stage_id) for stage_id in retained_stage_ids
    ]


def as_dict(df: DataFrame) -> dict:
    """Map the first column to the second, or to a tuple of the rest if there are more. Keys must be unique."""
    rows = [_to_hashable(row) for row in df.collect()]
    result = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(result) == len(rows), "a key occurs twice"
    return result


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names and rows match the DuckDB query, ignoring row order, and return the row count.

    Doubles are compared with a small relative tolerance. All other values must match exactly.
    """
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        assert result_df.columns == relation.columns
        expected = sorted(map(_to_hashable, relation.fetchall()), key=_sort_key)
    actual = sorted(map(_to_hashable, result_df.collect()), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    return len(actual)


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, float)]


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12)
    return ours == theirs
