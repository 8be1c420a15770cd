"""Uniqueness and null checks for primary and candidate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from keyloom.integrity.checks import find_primary_key_violations, find_duplicate_keys
from keyloom.operators.joins import union_all, union_all_labelled
from keyloom.operators.profiling import profile_columns
from keyloom.sources import read_table
from keyloom.sources.schemas import ENROLMENT_KEY

CANDIDATE_KEYS = {"instructor": "email", "student": "dni", "course": "title"}

PROFILED_COLUMNS = {
    "student": ["dni", "address", "instructor_id"],
    "instructor": ["email"],
    "takes": ["student_id", "course_id"],
}


def check_enrolment_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolment keys (student and section) that contain a null or are duplicated."""
    return find_primary_key_violations(
        read_table(spark, data_dir, "takes"), ENROLMENT_KEY
    )


def check_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate instructor emails, student identity numbers and course titles."""
    duplicates_by_rule = {
        f"{table}.{column}": find_duplicate_keys(
            read_table(spark, data_dir, table), column
        ).toDF("key_value", "n_rows")
        for table, column in CANDIDATE_KEYS.items()
    }
    return union_all_labelled("rule_name", duplicates_by_rule)


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for potential key columns, in one scan per table."""
    return union_all(
        profile_columns(read_table(spark, data_dir, table), columns).withColumn(
            "column_name", concat(lit(f"{table}."), "column_name")
        )
        for table, columns in PROFILED_COLUMNS.items()
    )
