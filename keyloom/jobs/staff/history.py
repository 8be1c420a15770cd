"""Instructor history and point-in-time lookups built from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from keyloom.jobs.staff.roster import ROSTER_COLUMNS
from keyloom.operators.changes import filter_effective_changes
from keyloom.operators.history import as_of_join, row_versions
from keyloom.operators.joins import lookup_join
from keyloom.plans.lineage import snapshot_scope
from keyloom.sources import read_tables
from keyloom.sources.warehouse import Warehouse

HISTORY_TABLE = "instructor_history"


def build_instructor_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish ``instructor_history``, an SCD Type 2 table of every instructor version and its validity period.

    ``valid_from`` is null for versions that predate the feed, and ``valid_to`` is null for current versions.
    Reinserting a deleted instructor starts a new version, even if the values are unchanged.
    """
    instructor, changes = read_tables(
        spark, data_dir, "instructor", "instructor_changes"
    )
    with snapshot_scope(), Warehouse(spark, output_dir).transaction() as transaction:
        transaction.replace(
            HISTORY_TABLE,
            row_versions(instructor.select(*ROSTER_COLUMNS), changes, "instructor_id"),
        )
    return transaction.read(HISTORY_TABLE)


def staff_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instructor's employment status, department and salary as of each project request.

    This is the state that validation on arrival would have seen. ``change_id`` is the change then in effect, if any.
    """
    requests, instructor, changes = read_tables(
        spark, data_dir, "participates", "instructor", "instructor_changes"
    )
    requests_with_change = as_of_join(
        requests.select("request_id", "instructor_id", "requested_at").distinct(),
        filter_effective_changes(changes).select(
            "instructor_id", "changed_at", "change_id", "new_row"
        ),
        key="instructor_id",
        moment="requested_at",
        name="in_force",
    )
    initial_state = instructor.select(
        "instructor_id", struct(*ROSTER_COLUMNS[1:]).alias("first_row")
    )
    return (
        lookup_join(requests_with_change, initial_state, "instructor_id", "left")
        .withColumn("row", expr("if(in_force IS NULL, first_row, in_force.new_row)"))
        .selectExpr(
            "request_id",
            "instructor_id",
            "in_force.change_id",
            "row IS NOT NULL AS on_staff",
            "row.dept_name",
            "row.salary",
        )
    )
