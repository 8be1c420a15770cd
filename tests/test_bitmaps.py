"""Test distinct counts from stored bitmaps against Python sets."""

import random
import re

import pytest
from pyspark.sql.functions import col

from keyloom.jobs import find_jobs
from keyloom.operators.bitmaps import DENSE, SPARSE, DistinctSummary
from keyloom.plans import sizing
from tests.comparing import as_multiset, executed_plan

# Boundary values: around zero, at the dense and sparse block boundaries, and at the bigint limits.
IDS = [
    *range(-3, 4),
    63,
    64,
    -64,
    -65,
    32_767,
    32_768,
    -32_768,
    -32_769,
    2**40,
    2**63 - 1,
    -(2**63),
    None,
]


@pytest.mark.parametrize("kind", [DENSE, SPARSE], ids=["dense", "sparse"])
def test_out_of_order_batches_merge_into_exact_counts(frame, warehouse, kind):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "A", None]), rng.choice([1, 2, 4, None]), rng.choice(IDS))
        for _ in range(150)
    ]
    summary = DistinctSummary("seen", "id", "year", ["team"], kind)

    def add_batch(batch: list[tuple]) -> set[str]:
        with warehouse.transaction() as transaction:
            summary.add(transaction, frame("team string, year int, id bigint", batch))
        return set(transaction.paths("seen"))

    def compute_expected_counts(first_year: int) -> set[tuple]:
        valid_rows = [row for row in rows if None not in row and row[1] >= first_year]

        def count_distinct(team: str, min_year: int, max_year: int) -> int:
            return len(
                {
                    member
                    for row_team, year, member in valid_rows
                    if row_team == team and min_year <= year <= max_year
                }
            )

        return {
            (
                team,
                year,
                count_distinct(team, year, year),
                count_distinct(team, 0, year),
            )
            for team, year, _ in valid_rows
        }

    latest_rows, earlier_rows = (
        [row for row in rows[30:] if (row[1] == 4) == is_latest]
        for is_latest in (True, False)
    )
    assert (
        add_batch(latest_rows)
        < add_batch(earlier_rows)
        < add_batch(rows[:30])
        == add_batch(latest_rows)
    )
    assert warehouse.version().number == 3
    assert set(
        as_multiset(summary.counts(warehouse.version()))
    ) == compute_expected_counts(0)
    assert set(
        as_multiset(summary.counts(warehouse.version(), col("year") >= 2))
    ) == compute_expected_counts(2)


def test_student_counts_read_only_summary_files(spark, awkward_dir, output_dir):
    files = find_jobs()["student_counts_from_year_summaries"](
        spark, awkward_dir, output_dir=output_dir
    ).inputFiles()
    assert files and all(output_dir in path and "/sec_year=" in path for path in files)


@pytest.mark.parametrize("n_rows", [400, 1600])
def test_summary_and_count_parallelism_scales_with_row_count(
    spark, warehouse, monkeypatch, n_rows
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    summary = DistinctSummary("seen", "id", "year", kind=SPARSE)
    with warehouse.transaction() as transaction:
        summary.add(
            transaction,
            spark.range(n_rows).selectExpr("id * 64 AS id", "int(id % 2) AS year"),
        )
    rows_per_file = warehouse.read("seen").groupBy("_metadata.file_path").count()
    assert max(row["count"] for row in rows_per_file.collect()) < 200

    counts = summary.counts(warehouse.version())
    assert set(as_multiset(counts)) == {
        (0, n_rows // 2, n_rows // 2),
        (1, n_rows // 2, n_rows),
    }
    assert re.search(
        rf"block#\d+L, {n_rows // 100}\), REPARTITION_BY_NUM", executed_plan(counts)
    )
