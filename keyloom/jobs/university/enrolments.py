"""Enrolment listing, aggregation and pagination jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from keyloom.functions.columns import serialize_key
from keyloom.functions.logic import any_null
from keyloom.functions.numbers import safe_divide
from keyloom.operators.joins import lookup_join
from keyloom.operators.profiling import approx_distinct
from keyloom.operators.ranking import (
    POSITION,
    ascending,
    descending,
    page_with_ties,
    take_pages,
)
from keyloom.plans.sizing import spread
from keyloom.sources import read_table, read_tables
from keyloom.sources.schemas import ENROLMENT_KEY, SECTION_KEY


def transcript_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolments with student, course and building details, one row per matching ``teaches`` row.

    Section attributes are joined first, so the enrolments go through only two joins. Their section key is serialized
    to one short string, and its four columns are recovered from the ``teaches`` side.
    """
    takes, student, course, department, teaches, instructor = read_tables(
        spark,
        data_dir,
        "takes",
        "student",
        "course",
        "department",
        "teaches",
        "instructor",
    )
    courses = lookup_join(course, department, "dept_name").select(
        "course_id", "title", "dept_building"
    )
    teachers = lookup_join(
        teaches, instructor.select("instructor_id", "instructor_name"), "instructor_id"
    )
    section_key = serialize_key(SECTION_KEY).alias("section")
    has_complete_key = ~any_null(SECTION_KEY)
    sections = (
        lookup_join(teachers, courses, "course_id")
        .filter(has_complete_key)
        .select("*", section_key)
    )
    grades = takes.filter(has_complete_key).select("grade", "student_id", section_key)
    enrolments = lookup_join(
        grades, student.select("student_id", "student_name"), "student_id"
    )
    return lookup_join(enrolments, sections, "section").select(
        "student_id",
        "student_name",
        *SECTION_KEY,
        "grade",
        "title",
        "dept_building",
        "instructor_id",
        "instructor_name",
    )


def section_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, grade and distinct student counts and the minimum and maximum grade per section."""
    return (
        read_table(spark, data_dir, "takes")
        .groupBy(*SECTION_KEY)
        .agg(
            count("*").alias("n_rows"),
            count("grade").alias("n_graded"),
            count_distinct("student_id").alias("n_students"),
            F.min("grade").alias("min_grade"),
            F.max("grade").alias("max_grade"),
        )
    )


def department_course_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate enrolments, courses, students and credits by department and course type.

    Every metric except the student count is derived from per-course row counts. The shuffle hash join builds on the
    courses and streams the enrolments, so the rows of a skewed course are never buffered. Repartitioning then bounds
    the number of students that each task has to deduplicate.
    """
    takes, course = read_tables(spark, data_dir, "takes", "course")
    group_cols = ["dept_name", "course_type"]
    course_lookup = course.hint("shuffle_hash")
    course_counts = lookup_join(
        takes.groupBy("course_id").agg(count("*").alias("n_rows")),
        course_lookup,
        "course_id",
    )
    enrolments = lookup_join(
        takes.filter("student_id IS NOT NULL"), course_lookup, "course_id"
    ).select(*group_cols, "student_id")
    student_counts = (
        spread(enrolments, enrolments.columns, takes.count())
        .groupBy(*group_cols)
        .agg(count_distinct("student_id").alias("n_students"))
    )
    return (
        course_counts.unionByName(student_counts, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.sum("n_rows").alias("n_enrolments"),
            count_distinct("course_id").alias("n_courses"),
            coalesce(F.sum("n_students"), lit(0)).alias("n_students"),
            F.sum(col("n_rows") * col("credits")).alias("total_credits"),
        )
        .withColumn("credits_per_student", safe_divide("total_credits", "n_students"))
    )


def approx_students_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolment count and approximate distinct student count (about 2% error) per course.

    Each task emits one sketch per course, whereas an exact count would shuffle every course-student pair.
    """
    return (
        read_table(spark, data_dir, "takes")
        .filter("course_id IS NOT NULL")
        .groupBy("course_id")
        .agg(
            count("*").alias("n_rows"),
            approx_distinct("student_id", 12).alias("approx_students"),
        )
    )


def enrolment_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    pages: Sequence[tuple[int, int]] = ((1, 2), (1000, 100))
) -> DataFrame:
    """Paginate enrolments by descending grade. Each entry in ``pages`` is an ``(offset, page size)`` pair."""
    takes = read_table(spark, data_dir, "takes")
    order = descending("grade") + ascending(*ENROLMENT_KEY, "recorded_at")
    return take_pages(takes, order, pages).select(POSITION, *takes.columns)


def enrolment_page_at_share(
    spark: SparkSession, data_dir: str, *, percent: int = 50, size: int = 100
) -> DataFrame:
    """Return the page starting ``percent`` percent into the enrolments, ordered by descending grade, then student.

    The page is extended to include rows that tie with its last row on grade and student. Only the rows near the page
    are sorted, regardless of the offset.
    """
    takes = read_table(spark, data_dir, "takes")
    order = descending("grade") + ascending("student_id")
    then_by = ascending(*SECTION_KEY, "recorded_at")
    return page_with_ties(
        takes, order, takes.count() * percent // 100, size, then_by
    ).select(POSITION, *takes.columns)
