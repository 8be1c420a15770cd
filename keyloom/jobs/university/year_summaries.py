"""Exact distinct student counts, computed from persisted yearly summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyloom.operators.bitmaps import DENSE, SPARSE, DistinctSummary
from keyloom.sources import read_table
from keyloom.sources.warehouse import Warehouse

COURSE_YEAR_SUMMARY = DistinctSummary(
    "course_year_students", "student_id", "sec_year", ["course_id"], SPARSE
)
YEAR_SUMMARY = DistinctSummary("year_students", "student_id", "sec_year", [], DENSE)


def student_counts_from_year_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    newest_year: int = 2024,
    output_dir: str | None = None
) -> DataFrame:
    """Compute yearly and cumulative distinct student counts per course from persisted summaries.

    A null course marks the rollup over all courses. Years before ``newest_year`` are backfilled once, and the rest are
    appended on every run without rewriting existing data. The counts read only the summaries, never the enrolments.
    """
    takes = read_table(spark, data_dir, "takes")
    is_historical = col("sec_year") < newest_year
    warehouse = Warehouse(spark, output_dir)
    if YEAR_SUMMARY.table not in warehouse.version():
        summarise_enrolments(warehouse, takes.filter(is_historical))
    summarise_enrolments(warehouse, takes.filter(~is_historical))

    version = warehouse.version()
    counts = COURSE_YEAR_SUMMARY.counts(version).unionByName(
        YEAR_SUMMARY.counts(version), allowMissingColumns=True
    )
    return counts.withColumnsRenamed(
        {"n_distinct": "n_students", "n_to_date": "n_students_to_date"}
    )


def summarise_enrolments(warehouse: Warehouse, takes: DataFrame) -> None:
    """Append new or late-arriving enrolments with a non-null ``course_id`` to both summaries in one transaction."""
    with warehouse.transaction() as transaction:
        for summary in (COURSE_YEAR_SUMMARY, YEAR_SUMMARY):
            summary.add(transaction, takes.filter("course_id IS NOT NULL"))
