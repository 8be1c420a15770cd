"""Incremental instructor counts per department, equivalent to a set-based ``AFTER`` trigger on staff changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from keyloom.jobs.staff.roster import ROSTER_COLUMNS
from keyloom.operators.changes import apply_count_deltas, compute_count_deltas
from keyloom.operators.merging import apply_changes
from keyloom.operators.mutations import add_column
from keyloom.sources import read_tables
from keyloom.sources.warehouse import Transaction, Warehouse
from keyloom.streaming.feeds import (
    DEFAULT_BATCHES,
    MAX_BATCH_BYTES,
    deduplicate_batch,
    stream_table,
    with_seen_key_markers,
)
from keyloom.streaming.runner import run_stream

COUNTER_COLUMN = "numinstructors"
BACKFILL_TABLE = "department_backfill"
COUNTED_CHANGES_TABLE = "department_counted_changes"
LIVE_COUNTS_TABLE = "instructor_counts"


def maintain_instructor_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish ``department`` with an instructor counter that tracks hires, transfers and departures.

    The counter is backfilled once, when the column is added. Later runs read only the change feed and skip
    changes already processed, so the job is safe to rerun after an interruption or when new changes arrive.
    """
    department, instructor, changes = read_tables(
        spark, data_dir, "department", "instructor", "instructor_changes"
    )
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as transaction:
        current_departments = transaction.read_or("department", department)
        if COUNTER_COLUMN not in current_departments.columns:
            backfilled = transaction.stage(
                _backfill_counter(current_departments, instructor)
            )
            transaction.replace("department", backfilled)
            transaction.replace(
                BACKFILL_TABLE, backfilled.select("dept_name", COUNTER_COLUMN)
            )
            transaction.drop(COUNTED_CHANGES_TABLE)

    with warehouse.transaction() as transaction:
        dept_changes = _select_department_changes(changes).distinct()
        if COUNTED_CHANGES_TABLE in transaction:
            dept_changes = dept_changes.join(
                transaction.read(COUNTED_CHANGES_TABLE), "change_id", "left_anti"
            )
        new_changes = transaction.stage(dept_changes)
        transaction.replace(
            "department",
            _apply_count_deltas(
                transaction.read("department"), transaction.read(new_changes)
            ),
        )
        transaction.append(COUNTED_CHANGES_TABLE, new_changes)

    initial_counts = transaction.read(BACKFILL_TABLE).withColumnRenamed(
        COUNTER_COLUMN, "initial_count"
    )
    return initial_counts.join(
        transaction.read("department").select("dept_name", COUNTER_COLUMN), "dept_name"
    )


def stream_instructor_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    state_stores: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each department's head count to ``instructor_counts`` after every micro-batch of staff changes.

    Each change is counted exactly once, regardless of late arrival, duplicate delivery or job restarts.
    """
    department, instructor = read_tables(spark, data_dir, "department", "instructor")
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as backfill_transaction:
        if LIVE_COUNTS_TABLE not in backfill_transaction:
            backfill_transaction.replace(
                LIVE_COUNTS_TABLE,
                _backfill_counter(department.select("dept_name"), instructor),
            )

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        dept_changes = deduplicate_batch(batch, "change_id")
        transaction.replace(
            LIVE_COUNTS_TABLE,
            _apply_count_deltas(transaction.read(LIVE_COUNTS_TABLE), dept_changes),
        )

    changes = stream_table(
        warehouse, data_dir, "instructor_changes", batches, max_batch_bytes
    )
    stream = with_seen_key_markers(_select_department_changes(changes), "change_id")
    run_stream(warehouse, "instructor_counts", stream, process_batch, state_stores)
    return warehouse.read(LIVE_COUNTS_TABLE)


def reconcile_instructor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's counter with a full recount after all changes and report the ``drift``.

    The counter relies on each change's before image, so it drifts when a change is lost or corrupted.
    """
    department, instructor, changes = read_tables(
        spark, data_dir, "department", "instructor", "instructor_changes"
    )
    incremental_counts = _apply_count_deltas(
        _backfill_counter(department.select("dept_name"), instructor),
        _select_department_changes(changes).distinct(),
    )
    current_staff = apply_changes(
        instructor.select(*ROSTER_COLUMNS), changes, "instructor_id"
    )
    comparison = _backfill_counter(incremental_counts, current_staff, "recount")
    return comparison.withColumn("drift", col(COUNTER_COLUMN) - col("recount"))


def _backfill_counter(
    department: DataFrame, staff: DataFrame, counter_column: str = COUNTER_COLUMN
) -> DataFrame:
    staff_counts = staff.groupBy("dept_name").agg(count("*").alias("delta"))
    return apply_count_deltas(
        add_column(department, counter_column, "bigint", default=0),
        staff_counts,
        "dept_name",
        counter_column,
    )


def _select_department_changes(changes: DataFrame) -> DataFrame:
    """Prune the before and after images to ``dept_name`` to reduce shuffle size."""
    images = (
        struct(f"{image}.dept_name").alias(image) for image in ("old_row", "new_row")
    )
    return changes.select("change_id", "op", *images)


def _apply_count_deltas(department: DataFrame, dept_changes: DataFrame) -> DataFrame:
    return apply_count_deltas(
        department,
        compute_count_deltas(dept_changes, "dept_name"),
        "dept_name",
        COUNTER_COLUMN,
    )
