"""Final grades derived from enrolments that contain regrades, retakes and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, struct

from keyloom.operators.joins import lookup_join, union_all
from keyloom.sources import read_tables
from keyloom.sources.schemas import SECTION_KEY
from keyloom.sources.warehouse import Warehouse, quarantine_table_name

GRADE_BOOK_TABLE = "grade_book"


def build_grade_book(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish ``grade_book`` with the final grade and responsible instructor for each student and course.

    The latest recorded grade is final, even if an earlier one was higher; timestamp ties go to the higher grade. The
    responsible instructor is the section's known instructor with the lowest id. Grades without one are quarantined.
    """
    takes, student, course, teaches, instructor = read_tables(
        spark, data_dir, "takes", "student", "course", "teaches", "instructor"
    )
    latest_grades = (
        takes.filter("grade IS NOT NULL")
        .groupBy("student_id", "course_id")
        .agg(
            F.max(
                struct("recorded_at", "grade", "sec_year", "semester", "sec_id")
            ).alias("last")
        )
        .select("student_id", "course_id", "last.*")
    )
    matched_grades = lookup_join(
        lookup_join(latest_grades, student, "student_id", "left_semi"),
        course,
        "course_id",
        "left_semi",
    )
    matched_teaches = lookup_join(teaches, instructor, "instructor_id", "left_semi")
    section_instructors = matched_teaches.groupBy(*SECTION_KEY).agg(
        F.min("instructor_id").alias("instructor_id")
    )
    grades = lookup_join(
        matched_grades, section_instructors, SECTION_KEY, "left"
    ).selectExpr(
        "student_id",
        "course_id",
        "grade",
        "date(recorded_at) AS graded_on",
        "instructor_id",
    )
    with Warehouse(spark, output_dir).transaction() as transaction:
        published, quarantined = transaction.stage_split(
            grades, isnotnull("instructor_id")
        )
        transaction.replace(GRADE_BOOK_TABLE, published)
        transaction.replace(quarantine_table_name(GRADE_BOOK_TABLE), quarantined)
    return union_all(
        transaction.read(name).withColumn("is_published", lit(name == GRADE_BOOK_TABLE))
        for name in (GRADE_BOOK_TABLE, quarantine_table_name(GRADE_BOOK_TABLE))
    )
