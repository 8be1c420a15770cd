"""Queries on departments and reporting lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode

from keyloom.functions.logic import matching_labels
from keyloom.operators.groups import is_max, is_min
from keyloom.operators.hierarchy import (
    child_counts,
    descendant_totals,
    trace_chains,
    with_parent,
)
from keyloom.operators.ranking import ascending, with_position
from keyloom.operators.relationships import filter_without_match
from keyloom.sources import read_table, read_tables


def staff_with_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all instructors, numbered in name order, with their manager's name where available."""
    staff = read_table(spark, data_dir, "instructor").select(
        "instructor_id", "instructor_name", "manager_id"
    )
    with_managers = with_parent(
        staff, "instructor_id", "manager_id", "left", manager_name="instructor_name"
    )
    return with_position(with_managers, ascending("instructor_name", "instructor_id"))


def departments_without_job(
    spark: SparkSession, data_dir: str, *, job: str = "PROF"
) -> DataFrame:
    """Return departments with no instructor in the given job, including departments with no staff."""
    department, instructor = read_tables(spark, data_dir, "department", "instructor")
    unmatched_departments = filter_without_match(
        department, instructor.filter(col("job_id") == job), "dept_name"
    )
    return unmatched_departments.select("dept_name", "dept_building", "manager_id")


def direct_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each manager's direct reports and flag all managers tied for the most."""
    instructor = read_table(spark, data_dir, "instructor")
    managers = child_counts(instructor, "instructor_id", "manager_id", "n_reports")
    has_most = is_max(managers, "n_reports").alias("has_most")
    return managers.select("instructor_id", "instructor_name", "n_reports", has_most)


def department_head_count_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staffed departments with under three, the most or the fewest instructors, one row per category matched."""
    instructor, department = read_tables(spark, data_dir, "instructor", "department")
    counts = instructor.groupBy("dept_name").agg(count("*").alias("n_staff"))
    staffed_departments = counts.join(department, "dept_name", "left_semi")
    categories = {
        "under_three": col("n_staff") < 3,
        "most": is_max(staffed_departments, "n_staff"),
        "fewest": is_min(staffed_departments, "n_staff"),
    }
    return staffed_departments.withColumn(
        "categories", matching_labels(categories)
    ).select(explode("categories").alias("category"), "dept_name", "n_staff")


def management_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instructor's top-level manager and hierarchy depth, flagging broken chains and cycles."""
    return trace_chains(
        read_table(spark, data_dir, "instructor"), "instructor_id", "manager_id"
    )


def reporting_line_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head count and total salary of each manager's direct and indirect reports."""
    totals = descendant_totals(
        read_table(spark, data_dir, "instructor"),
        "instructor_id",
        "manager_id",
        "salary",
    )
    return totals.selectExpr(
        "instructor_id",
        "n_descendants AS n_subordinates",
        "CAST(total AS decimal(20,2)) AS payroll",
    )
