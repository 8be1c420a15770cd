"""Constraint-checked updates and deletes on enrolment records partitioned by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, least, lit

from keyloom.functions.logic import any_null, is_true
from keyloom.integrity.deleting import Purge, delete_if_valid
from keyloom.integrity.rules import Check, DataModel, ForeignKey, PrimaryKey, Table
from keyloom.integrity.updating import BROKEN_RULES, Update, update_if_valid
from keyloom.jobs.university import HIGHEST_GRADE, VALID_GRADE_CONDITION
from keyloom.operators.joins import union_all
from keyloom.operators.mutations import create_table_if_missing
from keyloom.plans.sizing import repartition_by_range
from keyloom.sources import read_table
from keyloom.sources.schemas import ENROLMENT_KEY, SCHEMAS
from keyloom.sources.warehouse import Warehouse

YEARLY_GRADES = Table(
    "yearly_grades",
    "student_id bigint, course_id string, sec_id string, semester string, sec_year int, grade decimal(3,1)",
    [PrimaryKey("pk", ENROLMENT_KEY), Check("ck_grade", VALID_GRADE_CONDITION)],
)

RETAINED_STUDENTS = "retained_student"
RETAINED_TAKES = "retained_takes"
RETENTION_MODEL = DataModel(
    Table(RETAINED_STUDENTS, SCHEMAS["student"], [PrimaryKey("pk", "student_id")]),
    Table(
        RETAINED_TAKES,
        SCHEMAS["takes"],
        [ForeignKey("fk_student", "student_id", RETAINED_STUDENTS)],
    ),
)


def validated_year_correction(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2024,
    output_dir: str | None = None,
) -> DataFrame:
    """Attempt three updates on one year's grades, committing each only if the primary key and grade check hold.

    ``yearly_grades`` is initialised with the highest valid grade for each complete enrolment key. The updates move the
    year's enrolments to the previous year, add one point to its grades, and add one point capped at the maximum grade.
    Other year partitions are not rewritten, and only the first update, which changes the key, scans one of them. The
    result lists the violated constraints and the resulting stored values for each update and enrolment.
    """
    warehouse = Warehouse(spark, output_dir)
    takes = read_table(spark, data_dir, "takes")
    keyed_grades = takes.filter(~any_null(ENROLMENT_KEY)).select(
        *ENROLMENT_KEY, "grade"
    )
    by_year = repartition_by_range(
        keyed_grades,
        ["sec_year", "student_id", "course_id", "sec_id", "semester"],
        takes.count(),
    )
    max_grades = by_year.groupBy(*ENROLMENT_KEY).agg(
        expr(f"max(grade) FILTER (WHERE {VALID_GRADE_CONDITION}) AS grade")
    )
    create_table_if_missing(
        warehouse, YEARLY_GRADES.name, max_grades, partition_by="sec_year", gather=False
    )

    in_year = col("sec_year") == year
    incremented_grade = col("grade") + 1
    corrections = [
        (in_year, {"sec_year": lit(year - 1)}),
        (in_year, {"grade": incremented_grade}),
        (
            in_year & isnotnull("grade"),
            {"grade": least(incremented_grade, lit(HIGHEST_GRADE))},
        ),
    ]
    results = []
    for update_no, (condition, assignments) in enumerate(corrections, start=1):
        update = Update(
            f"grade_correction_{update_no}_of_{year}",
            YEARLY_GRADES.name,
            condition,
            assignments,
        )
        result = update_if_valid(warehouse, DataModel(YEARLY_GRADES), update)
        results.append(
            result.select(
                lit(update_no).alias("update_no"),
                *max_grades.columns,
                BROKEN_RULES,
                "is_committed",
            )
        )
    return union_all(results)


def validated_student_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    before_year: int = 2020,
    output_dir: str | None = None,
) -> DataFrame:
    """Delete students with no enrolments in or after ``before_year``, without orphaning any enrolment.

    The first purge deletes only the students and is rolled back if any of them has an enrolment. The second also
    deletes the earlier years' enrolments in the same commit; later partitions are not rewritten. Students who have an
    enrolment with a null year are retained. The result lists the blocking foreign keys per purge and targeted student.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as transaction:
        if RETAINED_STUDENTS not in transaction:
            transaction.replace(
                RETAINED_STUDENTS, read_table(spark, data_dir, "student")
            )
            staged_takes = transaction.stage_partitioned(
                read_table(spark, data_dir, "takes"), "sec_year"
            )
            transaction.replace(RETAINED_TAKES, staged_takes)

    is_expired = is_true(col("sec_year") < before_year)
    active_ids = (
        warehouse.read(RETAINED_TAKES)
        .filter(~is_expired)
        .select("student_id")
        .distinct()
    )
    is_inactive = ~is_true(col("student_id").isin(active_ids))
    purges = [
        {RETAINED_STUDENTS: is_inactive},
        {RETAINED_STUDENTS: is_inactive, RETAINED_TAKES: is_expired},
    ]
    results = []
    output_cols = ("student_id", "student_name", BROKEN_RULES, "is_committed")
    for purge_no, conditions in enumerate(purges, start=1):
        rows_by_table = delete_if_valid(
            warehouse,
            RETENTION_MODEL,
            Purge(f"purge_{purge_no}_before_{before_year}", conditions),
        )
        results.append(
            rows_by_table[RETAINED_STUDENTS].select(
                lit(purge_no).alias("purge_no"), *output_cols
            )
        )
    return union_all(results)
