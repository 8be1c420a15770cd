"""Master-detail report on instructors who work on long projects and advise no students."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, max_by

from keyloom.functions.text import format_template
from keyloom.operators.joins import lookup_join
from keyloom.operators.ranking import ascending, descending
from keyloom.operators.relationships import filter_with_match, filter_without_match
from keyloom.operators.reports import build_master_detail_report, publish_report
from keyloom.plans.lineage import snapshot_scope
from keyloom.sources import read_tables
from keyloom.sources.warehouse import Warehouse

# Templates for the report's master and detail lines.
INSTRUCTOR_LINE_TEMPLATE = (
    "INSTRUCTOR: {instructor_id} / {instructor_name} / {n_projects} / {total_payment}"
)
SECTION_LINE_TEMPLATE = "--SECTION: {dept_name} - {dept_building} - {course_id} - {title} - {sec_id} - {semester} - {sec_year}"


def instructor_project_report(
    spark: SparkSession,
    data_dir: str,
    *,
    longer_than: int = 1,
    output_dir: str | None = None
) -> DataFrame:
    """Publish ``project_report``, listing instructors on long projects who advise no students, and their sections.

    Each master line counts the instructor's projects longer than ``longer_than`` years and sums the latest
    requested payment for each. Detail lines list the sections they teach of prerequisite courses.
    """
    with snapshot_scope():
        lines = build_master_detail_report(
            _build_instructor_lines(spark, data_dir, longer_than),
            _build_section_lines(spark, data_dir),
            key="instructor_id",
            master_order=descending("instructor_name"),
            detail_order=descending("course_id") + ascending("line"),
        )
        return publish_report(
            Warehouse(spark, output_dir), "project_report", lines, ["line_no"]
        )


def _build_instructor_lines(
    spark: SparkSession, data_dir: str, longer_than: int
) -> DataFrame:
    instructor, participates, project, student = read_tables(
        spark, data_dir, "instructor", "participates", "project", "student"
    )
    project_totals = (
        lookup_join(
            participates,
            project.filter(col("pr_duration") > longer_than),
            "project_id",
            "left_semi",
        )
        .groupBy("project_id", "instructor_id")
        .agg(max_by("extra_payment", "request_id").alias("payment"))
        .groupBy("instructor_id")
        .agg(count("*").alias("n_projects"), F.sum("payment").alias("total_payment"))
    )
    return (
        filter_without_match(instructor, student, "instructor_id")
        .join(project_totals, "instructor_id")
        .select(
            "instructor_id",
            "instructor_name",
            format_template(INSTRUCTOR_LINE_TEMPLATE).alias("line"),
        )
    )


def _build_section_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    teaches, course, department = read_tables(
        spark, data_dir, "teaches", "course", "department"
    )
    prerequisites = filter_with_match(
        course, course.select(explode("prereq_ids").alias("course_id")), "course_id"
    )
    sections = lookup_join(
        teaches.distinct(),
        lookup_join(prerequisites, department, "dept_name"),
        "course_id",
    )
    return sections.select(
        "instructor_id",
        "course_id",
        format_template(SECTION_LINE_TEMPLATE).alias("line"),
    )
