"""Load the university tables with primary and foreign key constraints."""

from pyspark.sql import DataFrame, SparkSession

from keyloom.integrity.loading import summarize_load, reload_tables
from keyloom.integrity.rules import DataModel, ForeignKey, PrimaryKey, Table
from keyloom.sources import read_table
from keyloom.sources.schemas import ENROLMENT_KEY, SCHEMAS, SECTION_KEY
from keyloom.sources.warehouse import Warehouse

_DEPARTMENT_FK = ForeignKey("fk_department", "dept_name", "department")
_INSTRUCTOR_FK = ForeignKey("fk_instructor", "instructor_id", "instructor")
_PROJECT_FK = ForeignKey("fk_project", "project_id", "project")
_STUDENT_FK = ForeignKey("fk_student", "student_id", "student")
_COURSE_FK = ForeignKey("fk_course", "course_id", "course")

_RULES = {
    "department": [PrimaryKey("pk", "dept_name", unique_at_source=True)],
    "project": [PrimaryKey("pk", "project_id", unique_at_source=True)],
    "instructor": [
        PrimaryKey("pk", "instructor_id", unique_at_source=True),
        _DEPARTMENT_FK,
    ],
    "course": [PrimaryKey("pk", "course_id", unique_at_source=True), _DEPARTMENT_FK],
    "student": [
        PrimaryKey("pk", "student_id", unique_at_source=True),
        _DEPARTMENT_FK,
        _INSTRUCTOR_FK,
    ],
    "participates": [
        PrimaryKey("pk", ["project_id", "instructor_id"]),
        _PROJECT_FK,
        _INSTRUCTOR_FK,
    ],
    "teaches": [
        PrimaryKey("pk", ["instructor_id", *SECTION_KEY]),
        _INSTRUCTOR_FK,
        _COURSE_FK,
    ],
    "takes": [PrimaryKey("pk", ENROLMENT_KEY), _STUDENT_FK, _COURSE_FK],
}

UNIVERSITY_MODEL = DataModel(
    *(Table(name, SCHEMAS[name], rules) for name, rules in _RULES.items())
)


def load_university_schema(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reload the eight university tables, enforcing primary and foreign keys, and return row counts.

    Manager and prerequisite references, which may form cycles, are not validated here.
    """
    inputs = {
        table.name: read_table(spark, data_dir, table.name)
        for table in UNIVERSITY_MODEL
    }
    with Warehouse(spark, output_dir).transaction() as transaction:
        reload_tables(transaction, UNIVERSITY_MODEL, inputs)
    return summarize_load(transaction, UNIVERSITY_MODEL)
