"""Maintain the instructor roster from a CDC feed and diff roster snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from keyloom.functions.logic import first_matching_label
from keyloom.operators.changes import DELETE, diff_snapshots
from keyloom.operators.duplicates import latest_per_key
from keyloom.operators.joins import flag_matches, union_all
from keyloom.operators.merging import MergedTable, apply_changes
from keyloom.operators.replay import APPLIED, replay_changes
from keyloom.plans.lineage import snapshot_scope
from keyloom.sources import read_table, read_tables
from keyloom.sources.warehouse import Warehouse, quarantine_table_name
from keyloom.streaming.feeds import DEFAULT_BATCHES, MAX_BATCH_BYTES, stream_table
from keyloom.streaming.runner import run_stream

ROSTER_TABLE = "roster"
KEYED_ROSTER_TABLE = "keyed_roster"
REPLAYED_CHANGES_TABLE = "keyed_roster_changes"
ROSTER_COLUMNS = ("instructor_id", "instructor_name", "dept_name", "salary")


def merge_instructor_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the CDC feed's inserts, updates and deletes into ``roster`` and return the table.

    The change with the highest ``change_id`` wins for each instructor, so the merge is idempotent.
    """
    roster = MergedTable(ROSTER_TABLE, "instructor_id")
    warehouse = _init_roster_warehouse(roster, spark, data_dir, output_dir)
    with warehouse.transaction() as transaction:
        roster.merge(transaction, read_table(spark, data_dir, "instructor_changes"))
    return warehouse.read(ROSTER_TABLE)


def stream_merge_instructors(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream instructor changes into ``roster``, updating the stored table after every micro-batch.

    A late-arriving change never overwrites a newer one or restores a deleted instructor. Every batch rewrites the
    whole table, so use large batches for large tables.
    """
    roster = MergedTable(ROSTER_TABLE, "instructor_id")
    warehouse = _init_roster_warehouse(roster, spark, data_dir, output_dir)
    changes = stream_table(
        warehouse, data_dir, "instructor_changes", batches, max_batch_bytes
    )
    run_stream(warehouse, "merge_instructors", changes, roster.merge)
    return warehouse.read(ROSTER_TABLE)


def replay_staff_changes_under_keys(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Replay instructor changes in commit order, enforcing primary and foreign key constraints.

    A change is rejected if it inserts a duplicate key, targets a missing instructor, references an unknown department,
    or deletes an instructor who teaches, advises or heads a department. Rejected changes do not affect the state that
    later changes see. The final state is written to ``keyed_roster``, applied changes to ``keyed_roster_changes`` and
    rejected changes to its quarantine table. Returns each change's verdict and the instructor's row right after it.
    """
    instructor, change_feed, department, teaches, student = read_tables(
        spark,
        data_dir,
        "instructor",
        "instructor_changes",
        "department",
        "teaches",
        "student",
    )
    manager_ids = department.selectExpr("manager_id AS instructor_id")
    referenced_ids = union_all(
        table.select("instructor_id") for table in (teaches, student, manager_ids)
    ).distinct()
    changes = (
        change_feed.select("change_id", "instructor_id", "op", "new_row")
        .distinct()
        .select("*", "new_row.dept_name")
    )
    changes = flag_matches(changes, department, "dept_name", "is_known")
    changes = flag_matches(changes, referenced_ids, "instructor_id", "is_referenced")
    rejection_rules = {
        "unknown_department": (col("op") != DELETE)
        & isnotnull("dept_name")
        & ~col("is_known"),
        "still_referenced": (col("op") == DELETE) & col("is_referenced"),
    }

    initial_roster = instructor.select(*ROSTER_COLUMNS)
    with snapshot_scope(), Warehouse(spark, output_dir).transaction() as transaction:
        replayed = replay_changes(
            initial_roster,
            changes,
            "instructor_id",
            first_matching_label(rejection_rules),
        )
        applied, rejected = transaction.stage_split(replayed, col("verdict") == APPLIED)
        final_roster = apply_changes(
            initial_roster, transaction.read(applied), "instructor_id"
        )
        transaction.replace(KEYED_ROSTER_TABLE, final_roster.select(*ROSTER_COLUMNS))
        transaction.replace(REPLAYED_CHANGES_TABLE, applied)
        transaction.replace(quarantine_table_name(REPLAYED_CHANGES_TABLE), rejected)
    return union_all(map(transaction.read, (applied, rejected))).selectExpr(
        "change_id",
        "instructor_id",
        "verdict",
        "row_after IS NOT NULL AS on_staff",
        "row_after.*",
    )


def diff_instructor_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's net changes by diffing the initial roster against each instructor's latest state."""
    instructor, changes = read_tables(
        spark, data_dir, "instructor", "instructor_changes"
    )
    initial_roster = instructor.select(*ROSTER_COLUMNS)
    latest_changes = latest_per_key(
        changes.select("instructor_id", "change_id", "new_row"),
        "instructor_id",
        "change_id",
    )
    unchanged = initial_roster.join(latest_changes, "instructor_id", "left_anti")
    final_roster = unchanged.unionByName(
        latest_changes.filter("new_row IS NOT NULL").select(
            "instructor_id", "new_row.*"
        )
    )
    return compare_rosters(initial_roster, final_roster)


def compare_rosters(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two roster snapshots into inserts, updates and deletes, with before and after images."""
    changes = diff_snapshots(
        old.select(*ROSTER_COLUMNS), new.select(*ROSTER_COLUMNS), "instructor_id"
    )
    column_aliases = {
        "instructor_name": "name",
        "dept_name": "dept_name",
        "salary": "salary",
    }
    image_columns = (
        col(f"{side}_row.{column}").alias(f"{side}_{alias}")
        for side in ("old", "new")
        for column, alias in column_aliases.items()
    )
    return changes.select("instructor_id", "op", *image_columns)


def _init_roster_warehouse(
    roster: MergedTable, spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as transaction:
        roster.create_if_missing(
            transaction,
            read_table(spark, data_dir, "instructor").select(*ROSTER_COLUMNS),
        )
    return warehouse
