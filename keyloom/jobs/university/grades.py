"""Mean grade reports. Means include every graded row as entered and are compared using exact arithmetic."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from keyloom.functions.columns import Key
from keyloom.functions.parsing import parse_digits
from keyloom.functions.text import format_template
from keyloom.jobs.university import PASS_MARK
from keyloom.operators.groups import group_means
from keyloom.operators.joins import lookup_join
from keyloom.operators.ranking import ascending, with_position
from keyloom.operators.relationships import keys_matching_all
from keyloom.sources import read_table, read_tables

# Line template for the lowest-average report.
LOWEST_AVERAGE_TEMPLATE = "Nombre del estudiante: {student_name} cuyo id: {student_id} tiene una nota media de: {mean}"


def passing_students(
    spark: SparkSession, data_dir: str, *, above_dni: str = "10.000.000"
) -> DataFrame:
    """Return students with a passing mean whose identity number is lexicographically greater than ``above_dni``."""
    student, takes = read_tables(spark, data_dir, "student", "takes")
    passing_means = _compute_mean_grades(takes, "student_id").filter(
        col("total") >= PASS_MARK * col("count")
    )
    return (
        student.filter(col("dni") > above_dni)
        .join(passing_means, "student_id")
        .selectExpr("student_id", "dni", "mean AS mean_grade")
    )


def students_with_grade_spread(
    spark: SparkSession,
    data_dir: str,
    *,
    spread: Decimal | str = "1.1",
    wide_spread: Decimal | str = "1.2"
) -> DataFrame:
    """Return students whose maximum grade is at least ``spread`` times their mean, flagging wide spreads."""

    def meets_spread_threshold(factor: Decimal | str) -> Column:
        return col("max_grade") * col("count") >= col("total") * Decimal(str(factor))

    return (
        _compute_mean_grades(
            read_table(spark, data_dir, "takes"),
            "student_id",
            F.max("grade").alias("max_grade"),
        )
        .filter(isnotnull("student_id") & meets_spread_threshold(spread))
        .withColumn("wide_spread", meets_spread_threshold(wide_spread))
        .selectExpr("student_id", "max_grade", "mean AS mean_grade", "wide_spread")
    )


def lowest_average_students(
    spark: SparkSession, data_dir: str, *, year: int = 2023
) -> DataFrame:
    """Return students whose overall mean is at most the lowest group mean in ``year``, with a report line.

    Group means are computed per student, semester and section id. Only students in departments that offer
    both compulsory and elective courses are reported, and every qualifying student is included.
    """
    student, takes, course = read_tables(spark, data_dir, "student", "takes", "course")
    section_means = _compute_mean_grades(
        takes.filter(col("sec_year") == year), ["student_id", "semester", "sec_id"]
    )
    min_mean = section_means.agg(F.min("exact_mean")).scalar()
    candidates = student.join(
        _compute_mean_grades(takes, "student_id").filter(col("exact_mean") <= min_mean),
        "student_id",
    )

    course_type = col("course_type")
    eligible_depts = keys_matching_all(
        course, "dept_name", course_type == "Compulsory", course_type == "Elective"
    )
    report_line = format_template(
        LOWEST_AVERAGE_TEMPLATE, mean=expr("CAST(total / count AS decimal(5,2))")
    )
    return lookup_join(candidates, eligible_depts, "dept_name", "left_semi").select(
        "student_id",
        "student_name",
        col("mean").alias("mean_grade"),
        report_line.alias("line"),
    )


def section_means_numeric_order(
    spark: SparkSession, data_dir: str, *, above_number: int = 2, above_mean: int = 6
) -> DataFrame:
    """Rank section ids above ``above_number`` with a mean above ``above_mean``, numerically and lexicographically.

    Means are computed across all courses. Section ids are strings, so '10' sorts before '3' and '03' differs from '3'.
    Non-numeric ids are excluded.
    """
    sections = (
        _compute_mean_grades(read_table(spark, data_dir, "takes"), "sec_id")
        .withColumn("sec_number", parse_digits("sec_id", 4).cast("int"))
        .filter(
            (col("sec_number") > above_number)
            & (col("total") > above_mean * col("count"))
        )
        .selectExpr("sec_id", "sec_number", "mean AS mean_grade")
    )
    ranked_by_number = with_position(
        sections, ascending("sec_number", "sec_id"), "numeric_position"
    )
    return with_position(ranked_by_number, ascending("sec_id"), "text_position")


def _compute_mean_grades(takes: DataFrame, key: Key, *aggregates: Column) -> DataFrame:
    """Compute the mean grade per key.

    A precision of 8 leaves room for the sum of 10^15 grades while still letting Spark add them as unscaled longs.
    """
    return group_means(takes, key, col("grade").cast("decimal(8,1)"), *aggregates)
