"""Salary comparisons, rankings and raises."""

from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from keyloom.functions.logic import matching_labels, outside_band
from keyloom.functions.numbers import safe_divide
from keyloom.operators.groups import group_means, is_max
from keyloom.operators.hierarchy import with_parent
from keyloom.operators.joins import flag_matches, lookup_join, union_all_labelled
from keyloom.operators.mutations import apply_migration_once, update_matching
from keyloom.operators.quantifiers import compare_all, compare_any
from keyloom.operators.ranking import ascending, descending, top_k_with_ties
from keyloom.sources import read_table, read_tables
from keyloom.sources.warehouse import Warehouse

COMPARED_JOBS = ("PROF", "VISIT", "DEAN")


def salary_above_any(
    spark: SparkSession, data_dir: str, *, jobs: Sequence[str] = COMPARED_JOBS
) -> DataFrame:
    """For each job, return instructors who earn more than at least one instructor in that job (SQL ``> ANY``)."""
    return _find_higher_paid_instructors(
        read_table(spark, data_dir, "instructor"), jobs, compare_any
    )


def salary_above_all(
    spark: SparkSession, data_dir: str, *, jobs: Sequence[str] = COMPARED_JOBS
) -> DataFrame:
    """For each job, return instructors who earn more than every instructor in that job (SQL ``> ALL``).

    All instructors match if the job has no instructors, and none match if any salary in that job is null.
    """
    return _find_higher_paid_instructors(
        read_table(spark, data_dir, "instructor"), jobs, compare_all
    )


def salary_extremes_with_ties(
    spark: SparkSession, data_dir: str, *, highest: int = 3, lowest: int = 2
) -> DataFrame:
    """Return the highest- and lowest-paid instructors with their rank, including ties at either cut-off."""
    instructor = read_table(spark, data_dir, "instructor")
    salaries = instructor.filter("salary IS NOT NULL").select(
        "instructor_id", "instructor_name", "salary"
    )
    extremes = {
        "highest": top_k_with_ties(
            salaries, descending("salary"), highest, "salary_rank"
        ),
        "lowest": top_k_with_ties(salaries, ascending("salary"), lowest, "salary_rank"),
    }
    return union_all_labelled("side", extremes)


def recent_hire_mean_salaries(
    spark: SparkSession, data_dir: str, *, since: str = "01/01/2000"
) -> DataFrame:
    """Return head count and mean salary of hires on or after ``since`` (DD/MM/YYYY), for jobs with more than one."""
    start_date = datetime.strptime(since, "%d/%m/%Y").date()
    return (
        read_table(spark, data_dir, "instructor")
        .filter(col("hire_date") >= start_date)
        .groupBy("job_id")
        .agg(
            count("*").alias("n_staff"),
            count("salary").alias("n_paid"),
            safe_divide(F.sum("salary"), count("salary")).alias("mean_salary"),
        )
        .filter("n_staff > 1")
    )


def lowest_pay_in_best_paid_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest salary in each department in ``department`` that is tied for the highest mean salary."""
    instructor, department = read_tables(spark, data_dir, "instructor", "department")
    salary_stats = group_means(
        instructor, "dept_name", "salary", F.min("salary").alias("lowest_salary")
    )
    matched_stats = salary_stats.join(department, "dept_name", "left_semi")
    top_departments = matched_stats.filter(is_max(matched_stats, "exact_mean"))
    return top_departments.selectExpr(
        "dept_name", "mean AS mean_salary", "lowest_salary"
    )


def paid_above_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instructors who earn more than their direct manager, with the manager's salary minus their own."""
    staff = read_table(spark, data_dir, "instructor").select(
        "instructor_id", "salary", "manager_id"
    )
    return (
        with_parent(staff, "instructor_id", "manager_id", manager_salary="salary")
        .filter("salary > manager_salary")
        .withColumn("difference", expr("manager_salary - salary"))
    )


def raise_salaries_audit_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    percent: Decimal | str = "15",
    course_type: str = "Elective",
    change_name: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a raise for instructors who teach the given course type, then audit every salary against its pay band.

    The raise is idempotent until ``instructor`` is reloaded. To apply the same raise again, pass a new
    ``change_name``. The audit always reflects the currently stored salaries.
    """
    warehouse = Warehouse(spark, output_dir)
    percent = Decimal(str(percent)).normalize()
    instructor, teaches, course, department = warehouse.version().read_or_sources(
        data_dir, "instructor", "teaches", "course", "department"
    )
    matching_sections = lookup_join(
        teaches,
        course.filter(col("course_type") == course_type),
        "course_id",
        "left_semi",
    )
    eligible_ids = matching_sections.select("instructor_id").distinct()
    new_salary = (col("salary") * (1 + percent / 100)).cast("decimal(12,2)")
    updated = apply_migration_once(
        warehouse,
        "instructor",
        instructor,
        lambda staff: update_matching(
            staff, eligible_ids, "instructor_id", {"salary": new_salary}
        ),
        change_name or f"raise of {percent:f} percent for {course_type}",
    )
    flagged = flag_matches(updated, eligible_ids, "instructor_id", "raised")
    is_outside_band = outside_band(col("salary"), col("min_salary"), col("max_salary"))
    return lookup_join(
        flagged,
        department.select("dept_name", "min_salary", "max_salary"),
        "dept_name",
        "left",
    ).select(
        "instructor_id",
        "raised",
        "salary",
        "min_salary",
        "max_salary",
        is_outside_band.alias("outside_band"),
    )


def _find_higher_paid_instructors(
    instructor: DataFrame,
    jobs: Sequence[str],
    quantifier: Callable[[str, str, DataFrame], Column],
) -> DataFrame:
    matching_jobs = matching_labels(
        {
            job: quantifier(
                "salary", ">", instructor.filter(col("job_id") == job).select("salary")
            )
            for job in jobs
        }
    )
    return instructor.withColumn("jobs", matching_jobs).select(
        explode("jobs").alias("compared_job"), "instructor_id", "salary"
    )
