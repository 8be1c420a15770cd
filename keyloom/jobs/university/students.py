"""Student jobs: listing, search, type conversion, and matching by address or city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, size

from keyloom.functions.parsing import (
    number_between,
    parse_date,
    parse_decimal,
    parse_digits,
)
from keyloom.functions.text import char, varchar
from keyloom.integrity.conform import FAILED_COLUMNS, RAW, apply_conversions
from keyloom.operators.joins import lookup_join, union_all
from keyloom.operators.pairs import pairs_with_shared_key, tiled_join
from keyloom.operators.ranking import POSITION, ascending, descending, with_position
from keyloom.sources import read_table, read_tables
from keyloom.sources.warehouse import Warehouse, quarantine_table_name

# Shown in the directory when a student's phone is null.
NO_PHONE_PLACEHOLDER = "sin telefono"

TYPED_STUDENTS_TABLE = "student_typed"


def student_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all students numbered by name, then city descending, with a placeholder for null phone numbers."""
    students = read_table(spark, data_dir, "student").select(
        "student_id", "student_name", "city", "phone"
    )
    order = ascending("student_name") + descending("city") + ascending("student_id")
    return (
        with_position(students, order)
        .select(POSITION, *students.columns)
        .fillna(NO_PHONE_PLACEHOLDER, "phone")
    )


def student_search(
    spark: SparkSession,
    data_dir: str,
    *,
    area_code: str = "456",
    not_country: str = "XB",
    min_credits: int = 60,
    max_credits: int = 120,
) -> DataFrame:
    """Return students in ``area_code`` and outside ``not_country`` who have no adviser or have credits in range.

    A comparison on a null or unparseable value evaluates to null, so it never matches a student.
    """
    return (
        read_table(spark, data_dir, "student")
        .filter(col("phone").startswith(area_code) & (col("country_id") != not_country))
        .filter(
            isnull("instructor_id")
            | number_between("credits_earned", min_credits, max_credits)
        )
        .select("student_name", "dept_name")
    )


def conform_student_rows(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Convert raw student fields to their target types, listing the columns that fail conversion in ``problems``.

    Valid rows are published as ``student_typed``. Invalid rows are quarantined with their raw values.
    """
    conversions = {
        "student_name": varchar("student_name", 40),
        "country_id": char("country_id", 2),
        "dni": parse_digits("dni", 9),
        "enrolled_on": parse_date("enrolled_on"),
        "credits_earned": parse_decimal("credits_earned", 4, 1),
    }
    conformed = apply_conversions(read_table(spark, data_dir, "student"), conversions)
    with Warehouse(spark, output_dir).transaction() as transaction:
        valid, invalid = transaction.stage_split(conformed, size(FAILED_COLUMNS) == 0)
        transaction.replace(TYPED_STUDENTS_TABLE, valid.drop(FAILED_COLUMNS, RAW))
        transaction.replace(quarantine_table_name(TYPED_STUDENTS_TABLE), invalid)
    return union_all(map(transaction.read, (valid, invalid))).select(
        "student_id", *conversions, FAILED_COLUMNS
    )


def student_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students who share an address, with the household's id (its lowest student id) and size.

    This gives the same information as :func:`students_sharing_address` in one row per student, so the output stays
    small when thousands of students share a hall of residence or a placeholder address.
    """
    student = read_table(spark, data_dir, "student").select("student_id", "address")
    households = student.groupBy("address").agg(
        F.min("student_id").alias("household_id"), count("*").alias("household_size")
    )
    return lookup_join(
        student, households.filter("household_size > 1"), "address"
    ).drop("address")


def students_sharing_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of distinct students with exactly the same address, in both orders."""
    return pairs_with_shared_key(
        read_table(spark, data_dir, "student"), "student_id", "address"
    )


def same_city_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all instructor-student pairs who live in the same city."""
    instructor, student = read_tables(spark, data_dir, "instructor", "student")
    pairs = tiled_join(
        instructor.select("instructor_id", "city"),
        student.select("student_id", "city"),
        "city",
    )
    return pairs.select("instructor_id", "student_id", "city")
