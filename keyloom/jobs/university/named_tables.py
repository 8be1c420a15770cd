"""Register university tables in the session catalog so that SQL can query them by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from keyloom.integrity.rules import DataModel, ForeignKey, Table
from keyloom.operators.relationships import filter_without_match
from keyloom.sources import read_tables
from keyloom.sources.catalog import Buckets, Catalog
from keyloom.sources.folder import Folder
from keyloom.sources.schemas import SCHEMAS
from keyloom.sources.tables import table_path

STUDENTS = "campus_student"
ENROLMENTS = "campus_takes"
DEPARTMENTS = "campus_department"
COUNTER_COLUMN = "numinstructors"

STUDENT_RECORDS_MODEL = DataModel(
    Table(STUDENTS, SCHEMAS["student"]),
    Table(
        ENROLMENTS, SCHEMAS["takes"], [ForeignKey("fk_student", "student_id", STUDENTS)]
    ),
)

MEAN_GRADES_SQL = f"""
    SELECT student_id, student_name, coalesce(n_rows, 0) AS n_enrolments, mean_grade
    FROM {STUDENTS}
    LEFT JOIN (
        SELECT student_id, count(*) AS n_rows, try_divide(double(sum(grade)), count(grade)) AS mean_grade
        FROM {ENROLMENTS}
        GROUP BY student_id
    ) USING (student_id)"""


def create_named_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    n_buckets: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Create ``campus_student`` and ``campus_takes`` in the catalog and query each student's mean grade.

    Both tables keep every source row and overwrite existing tables of the same name. They are bucketed by
    ``student_id``, so this query and later joins or aggregations on that column avoid a shuffle. By default,
    ``n_buckets`` is derived from the size of ``takes``.
    """
    student, takes = read_tables(spark, data_dir, "student", "takes")
    if n_buckets:
        buckets = Buckets("student_id", n_buckets)
    else:
        buckets = Buckets.for_size(
            "student_id", Folder(spark, table_path(data_dir, "takes")).size()
        )
    Catalog(spark, output_dir).reload(
        STUDENT_RECORDS_MODEL, {STUDENTS: student, ENROLMENTS: takes}, buckets
    )
    return spark.sql(MEAN_GRADES_SQL)


def insert_after_column_default(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Add an instructor count column with default 0 to ``campus_department``, then insert missing departments.

    Adding the column rewrites no rows. Missing departments are inserted first from ``instructor``, with their count;
    then from ``student``, omitting the column so that the default applies; then from ``course``, with an explicit
    null. Each step is idempotent, so the job can be rerun after an interruption.
    """
    department, instructor, student, course = read_tables(
        spark, data_dir, "department", "instructor", "student", "course"
    )
    catalog = Catalog(spark, output_dir)
    if DEPARTMENTS in catalog.definitions():
        catalog.attach()
    else:
        catalog.reload(
            DataModel(Table(DEPARTMENTS, SCHEMAS["department"])),
            {DEPARTMENTS: department},
        )
    if COUNTER_COLUMN not in spark.table(DEPARTMENTS).columns:
        catalog.add_column(DEPARTMENTS, COUNTER_COLUMN, "bigint", default="0")

    for source_depts in (
        instructor.groupBy("dept_name").agg(count("*").alias(COUNTER_COLUMN)),
        student.select("dept_name").distinct(),
        course.select("dept_name")
        .distinct()
        .withColumn(COUNTER_COLUMN, lit(None).cast("bigint")),
    ):
        missing = filter_without_match(
            source_depts.filter("dept_name IS NOT NULL"),
            spark.table(DEPARTMENTS),
            "dept_name",
        )
        catalog.insert(DEPARTMENTS, missing)
    return spark.table(DEPARTMENTS)
