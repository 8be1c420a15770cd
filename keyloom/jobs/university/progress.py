"""Filter students by the courses they have taken, passed or failed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from keyloom.jobs.university import PASS_MARK
from keyloom.operators.joins import lookup_join
from keyloom.operators.relationships import (
    keys_matching_all,
    filter_with_match,
    keys_matching_except,
    relational_divide,
    filter_without_match,
    keys_matching_only,
    find_peers,
)
from keyloom.sources import read_table, read_tables


def students_with_both_course_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students who have passed both a compulsory course and an elective course."""
    takes, course = read_tables(spark, data_dir, "takes", "course")
    passes = lookup_join(takes.filter(col("grade") >= PASS_MARK), course, "course_id")
    course_type = col("course_type")
    student_ids = keys_matching_all(
        passes, "student_id", course_type == "Compulsory", course_type == "Elective"
    )
    return _read_students(spark, data_dir).join(student_ids, "student_id", "left_semi")


def students_passed_never_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students with a pass and no failures, even regraded ones. Null grades are ignored."""
    grade = col("grade")
    student_ids = keys_matching_except(
        read_table(spark, data_dir, "takes"),
        "student_id",
        grade >= PASS_MARK,
        grade < PASS_MARK,
    )
    return _read_students(spark, data_dir).join(student_ids, "student_id", "left_semi")


def students_without_failed_compulsory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students who have never failed a compulsory course, including those with no enrolments."""
    takes, course = read_tables(spark, data_dir, "takes", "course")
    compulsory = course.filter("course_type = 'Compulsory'")
    failures = lookup_join(
        takes.filter(col("grade") < PASS_MARK), compulsory, "course_id", "left_semi"
    )
    return filter_without_match(_read_students(spark, data_dir), failures, "student_id")


def students_only_compulsory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students with at least one enrolment and none in a course known to be non-compulsory."""
    takes, course = read_tables(spark, data_dir, "takes", "course")
    enrolments = lookup_join(takes, course, "course_id", "left")
    student_ids = keys_matching_only(
        enrolments, "student_id", col("course_type") == "Compulsory"
    )
    return _read_students(spark, data_dir).join(student_ids, "student_id", "left_semi")


def students_completing_compulsory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student-department pairs where the student has passed all of the department's compulsory courses."""
    takes, course = read_tables(spark, data_dir, "takes", "course")
    compulsory = course.filter("course_type = 'Compulsory'")
    passes = takes.filter(col("grade") >= PASS_MARK)
    completed = relational_divide(
        passes, compulsory, "student_id", "dept_name", "course_id"
    )
    return lookup_join(
        completed, _read_students(spark, data_dir), "student_id"
    ).selectExpr("student_id", "student_name", "dept_name", "n_items AS n_courses")


def enrolments_missing_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each direct prerequisite that a student had not passed by the year they first took a course."""
    takes, course = read_tables(spark, data_dir, "takes", "course")
    course_history = (
        takes.filter(
            "student_id IS NOT NULL AND course_id IS NOT NULL AND sec_year IS NOT NULL"
        )
        .groupBy("student_id", "course_id")
        .agg(
            F.min("sec_year").alias("first_year"),
            F.min(when(col("grade") >= PASS_MARK, col("sec_year"))).alias(
                "passed_year"
            ),
        )
    )
    prereqs = course.selectExpr(
        "course_id", "explode(array_distinct(array_compact(prereq_ids))) AS prereq_id"
    )
    required_prereqs = lookup_join(
        course_history.drop("passed_year"), prereqs, "course_id"
    )
    passed_years = course_history.selectExpr(
        "student_id", "course_id AS prereq_id", "passed_year"
    )
    return (
        lookup_join(required_prereqs, passed_years, ["student_id", "prereq_id"], "left")
        .filter("passed_year IS NULL OR passed_year > first_year")
        .select("student_id", "course_id", "first_year", "prereq_id", "passed_year")
    )


def classmates_of_student(
    spark: SparkSession,
    data_dir: str,
    *,
    student_id: int | None = None,
    keep_student: bool = False
) -> DataFrame:
    """Return students who share a course with the given student, along with the number of shared courses.

    ``student_id`` defaults to the enrolled student with the lowest id. That student is included in the result
    only if ``keep_student`` is true.
    """
    students = _read_students(spark, data_dir)
    takes = read_table(spark, data_dir, "takes")
    if student_id is None:
        student_id = (
            filter_with_match(students, takes, "student_id")
            .agg(F.min("student_id"))
            .first()[0]
        )
    peers = find_peers(
        takes, "student_id", "course_id", student_id, keep_anchor=keep_student
    )
    return students.join(peers, "student_id")


def _read_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student").select("student_id", "student_name")
