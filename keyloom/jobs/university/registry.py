"""Enrolment write jobs: inserts, deletes, atomic grade sheet commits and streaming ingestion."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    rank,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from keyloom.functions.columns import serialize_key
from keyloom.functions.logic import any_null, is_true
from keyloom.integrity.loading import create_table, insert_rows
from keyloom.integrity.rules import Check, ForeignKey, NotNull, PrimaryKey, Table
from keyloom.integrity.screening import BROKEN_RULE
from keyloom.jobs.university import PASS_MARK, VALID_GRADE_CONDITION
from keyloom.operators.bloom import bloom_semi_join
from keyloom.operators.joins import flag_matches, lookup_join, union_all
from keyloom.operators.mutations import delete_from_table, create_table_if_missing
from keyloom.plans.lineage import Snapshot, snapshot_scope
from keyloom.plans.sizing import ROWS_PER_TASK, spread
from keyloom.sources import read_table, read_tables
from keyloom.sources.schemas import ENROLMENT_KEY, SCHEMAS, SECTION_KEY
from keyloom.sources.warehouse import Transaction, Warehouse, quarantine_table_name
from keyloom.streaming.feeds import (
    DEFAULT_BATCHES,
    MAX_BATCH_BYTES,
    SEEN_BEFORE,
    stream_table,
    with_seen_key_markers,
)
from keyloom.streaming.runner import run_stream

_KEY_NOT_NULL = NotNull("null_key", ENROLMENT_KEY)
_ENROLMENT_PK = PrimaryKey("repeated_key", ENROLMENT_KEY)

KEYED_ENROLMENTS = Table("takes", SCHEMAS["takes"], [_KEY_NOT_NULL, _ENROLMENT_PK])
STREAMED_ENROLMENTS = Table(
    "streamed_takes",
    SCHEMAS["takes"],
    [
        _KEY_NOT_NULL,
        ForeignKey("unknown_student", "student_id", "student"),
        ForeignKey("unknown_course", "course_id", "course"),
        Check("bad_grade", VALID_GRADE_CONDITION),
        _ENROLMENT_PK,
    ],
)

GRADES_TABLE = "grades"

# A larger sheet would skew the task that processes it.
_MAX_WHOLE_SHEET_ROWS = ROWS_PER_TASK // 10
_MAX_FILTER_BYTES = 8 << 20


def insert_new_enrolments(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = "2024-01-01 00:00:00",
    output_dir: str | None = None,
) -> DataFrame:
    """Append enrolments recorded at or after ``since`` to the stored ``takes`` table and return the inserted rows.

    The first run creates the table from the earlier rows as is. The remaining rows, including those with a null
    timestamp, go through :func:`append_enrolments`, so the job is idempotent.
    """
    takes = read_table(spark, data_dir, "takes")
    is_historical = col("recorded_at") < lit(since).cast("timestamp_ntz")
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as transaction:
        if KEYED_ENROLMENTS.name not in transaction:
            create_table(transaction, KEYED_ENROLMENTS, takes.filter(is_historical))
    return append_enrolments(
        warehouse, takes.filter(~is_historical | isnull("recorded_at"))
    )


def append_enrolments(
    warehouse: Warehouse,
    batch: DataFrame,
    *,
    by_name: bool = True,
    batch_name: str | None = None,
) -> DataFrame:
    """Append a batch to ``takes``, matching columns by name or position, and return the inserted rows.

    A row is quarantined if a value does not fit its column type, or if its key contains a null or already exists.
    Duplicate keys within the batch are resolved by earliest ``recorded_at``, then lowest grade. A replayed batch is
    skipped entirely. Batches are identified by ``batch_name``, which defaults to a checksum of the rows.
    """
    table_name = KEYED_ENROLMENTS.name
    batch_name = batch_name or _compute_checksum(batch)
    with warehouse.transaction() as transaction:
        if transaction.has_mark(table_name, batch_name):
            return transaction.read(table_name).filter("false")
        transaction.mark(table_name, batch_name)
        return insert_rows(
            transaction,
            KEYED_ENROLMENTS,
            batch,
            by_name=by_name,
            prefer=["recorded_at", "grade"],
        )


def delete_failed_enrolments(
    spark: SparkSession,
    data_dir: str,
    *,
    before_year: int = 2020,
    output_dir: str | None = None,
) -> DataFrame:
    """Delete failed enrolments before ``before_year`` from ``takes``. Rows with a null grade or year are kept.

    The first run partitions the table by year. A delete then scans only the earlier partitions and rewrites only those
    that contain matching rows.
    """
    warehouse = Warehouse(spark, output_dir)
    create_table_if_missing(
        warehouse,
        "takes",
        read_table(spark, data_dir, "takes"),
        partition_by="sec_year",
    )
    with warehouse.transaction() as transaction:
        delete_from_table(
            transaction,
            "takes",
            (col("grade") < PASS_MARK) & (col("sec_year") < before_year),
        )
    return transaction.read("takes")


def commit_grade_sheets(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish each section's grade sheet atomically and return the commit status of each sheet.

    A valid sheet has a complete section key, a known course, known and unique students, and grades within range.
    Exact duplicate rows count as one. In a single commit, valid sheets are written to ``grades`` and the rest to its
    quarantine table. The statuses are read back from these two tables.

    Rows are shuffled once, by sheet. Only the rows of skewed sheets are shuffled again, to keep them distributed.
    """
    takes, student, course = read_tables(spark, data_dir, "takes", "student", "course")
    with snapshot_scope(), Warehouse(spark, output_dir).transaction() as transaction:
        flagged_rows = _flag_committed_rows(
            takes, _validate_sheets(takes, student, course)
        )
        committed, rolled_back = transaction.stage_split(
            flagged_rows, col("is_committed")
        )
        transaction.replace(GRADES_TABLE, committed.drop("is_committed"))
        transaction.replace(
            quarantine_table_name(GRADES_TABLE), rolled_back.drop("is_committed")
        )
    return (
        union_all(map(transaction.read, (committed, rolled_back)))
        .groupBy(*SECTION_KEY)
        .agg(
            count("*").alias("n_rows"),
            bool_and("is_committed").alias("is_committed"),
            count_if("is_committed").alias("rows_published"),
        )
    )


def stream_validate_enrolments(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    state_stores: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream enrolments into ``streamed_takes``, quarantine invalid rows, and count rows by year and outcome.

    The state store holds every key reserved so far and marks those that a micro-batch repeats, so duplicates are
    detected however late they arrive, without reading the target table. Each key is shuffled twice: for the state
    lookup and for deduplication within the batch. The source student and course tables are assumed to be static.
    """
    warehouse = Warehouse(spark, output_dir)
    table = STREAMED_ENROLMENTS
    source_stream = stream_table(warehouse, data_dir, "takes", batches, max_batch_bytes)

    def load_batch(transaction: Transaction, batch: DataFrame) -> None:
        materialized = Snapshot(batch).rows
        rows = materialized.filter(isnull(SEEN_BEFORE)).drop(SEEN_BEFORE)
        seen_keys = materialized.filter(SEEN_BEFORE)
        read_parent = partial(read_table, spark, data_dir)
        insert_rows(
            transaction,
            table,
            rows,
            read_parent=read_parent,
            taken_keys=seen_keys.select(*ENROLMENT_KEY),
        )

    # A row with an invalid grade does not reserve its key. Other violations depend only on the key, so they apply to
    # every row with that key.
    reserves_key = ~any_null(ENROLMENT_KEY) & ~is_true(~expr(VALID_GRADE_CONDITION))
    stream = with_seen_key_markers(source_stream, ENROLMENT_KEY, reserves_key)
    run_stream(warehouse, "validate_enrolments", stream, load_batch, state_stores)
    version = warehouse.version()
    loaded = version.read(table.name).selectExpr("sec_year", "'loaded' AS verdict")
    quarantined = version.read(quarantine_table_name(table.name)).select(
        "sec_year", BROKEN_RULE
    )
    return (
        loaded.union(quarantined)
        .groupBy("sec_year", "verdict")
        .agg(count("*").alias("n_rows"))
    )


def _compute_checksum(rows: DataFrame) -> str:
    n_rows, hash_sum = rows.agg(
        count("*"), F.sum(xxhash64(to_json(struct("*"))).cast("decimal(28,0)"))
    ).first()
    return f"{n_rows} rows with checksum {hash_sum}"


def _validate_sheets(
    takes: DataFrame, student: DataFrame, course: DataFrame
) -> DataFrame:
    """Return each sheet's ``n_rows`` (including duplicates) and ``is_sound`` (passes all checks except uniqueness).

    Only distinct student ids are joined to ``student``; the unmatched ids are then joined back to find their sheets.
    """
    unmatched_ids = lookup_join(
        takes.select("student_id").distinct(), student, "student_id", "left_anti"
    )
    orphan_rows = bloom_semi_join(takes, unmatched_ids, "student_id", _MAX_FILTER_BYTES)
    is_invalid = isnull("student_id") | is_true(~expr(VALID_GRADE_CONDITION))
    row_checks = [
        takes.select(
            *SECTION_KEY, lit(1).alias("n_rows"), is_invalid.alias("is_faulty")
        ),
        orphan_rows.select(
            *SECTION_KEY, lit(0).alias("n_rows"), lit(True).alias("is_faulty")
        ),
    ]
    sheets = (
        union_all(row_checks)
        .groupBy(*SECTION_KEY)
        .agg(F.sum("n_rows").alias("n_rows"), bool_or("is_faulty").alias("has_fault"))
    )
    is_valid = (~col("has_fault") & col("known_course") & ~any_null(SECTION_KEY)).alias(
        "is_sound"
    )
    return flag_matches(sheets, course, "course_id", "known_course").select(
        *SECTION_KEY, "n_rows", is_valid
    )


def _flag_committed_rows(takes: DataFrame, validated_sheets: DataFrame) -> DataFrame:
    """Return distinct rows with ``is_committed``, which is true if their sheet is valid with no duplicate student."""
    sheets = Snapshot(validated_sheets, n_rows=F.sum("n_rows"), largest=F.max("n_rows"))
    n_rows = sheets.measures["n_rows"] or 0
    max_sheet_rows = sheets.measures["largest"] or 0
    if max_sheet_rows <= _MAX_WHOLE_SHEET_ROWS:
        rows = _flag_duplicates_by_sheet(takes, sheets.rows, n_rows)
    else:
        skewed_sheets = Snapshot(
            sheets.rows.filter(col("n_rows") > _MAX_WHOLE_SHEET_ROWS)
        ).rows
        unskewed_rows = lookup_join(
            takes, skewed_sheets, SECTION_KEY, "left_anti", null_safe=True
        )
        rows = union_all(
            [
                _flag_duplicates_by_sheet(unskewed_rows, sheets.rows, n_rows),
                _flag_duplicates_in_skewed_sheets(takes, skewed_sheets),
            ]
        )
    return rows.select(
        *takes.columns, (col("is_sound") & ~col("has_repeat")).alias("is_committed")
    )


def _flag_duplicates_by_sheet(
    takes: DataFrame, sheets: DataFrame, n_rows: int
) -> DataFrame:
    """Return distinct rows with their sheet's columns and ``has_repeat``, using one shuffle and one sort."""
    sheet_key = serialize_key(SECTION_KEY).alias("sheet")
    entry_cols = takes.drop(*SECTION_KEY).columns
    sheet_window = Window.partitionBy("sheet")
    ordered_window = sheet_window.orderBy(
        "student_id", *(name for name in entry_cols if name != "student_id")
    )
    rows = (
        spread(takes.select(sheet_key, *entry_cols), "sheet", n_rows)
        .withColumns(
            {
                "is_copy": row_number().over(ordered_window)
                > rank().over(ordered_window),
                "is_repeat": is_true(
                    lag("student_id").over(ordered_window) == col("student_id")
                ),
            }
        )
        .filter("NOT is_copy")
        .withColumn("has_repeat", bool_or("is_repeat").over(sheet_window))
    )

    # Unlike lookup_join, a plain join preserves the window partitioning.
    return rows.join(sheets.select(sheet_key, "*"), "sheet").drop(
        "sheet", "is_copy", "is_repeat"
    )


def _flag_duplicates_in_skewed_sheets(takes: DataFrame, sheets: DataFrame) -> DataFrame:
    """Like :func:`_flag_duplicates_by_sheet` for the given sheets only, keeping their rows distributed across tasks."""
    rows = lookup_join(
        takes, sheets, SECTION_KEY, "left_semi", null_safe=True
    ).distinct()
    sheets_with_duplicates = (
        rows.groupBy(*ENROLMENT_KEY)
        .count()
        .filter("count > 1")
        .select(*SECTION_KEY)
        .distinct()
    )
    flagged_sheets = Snapshot(
        flag_matches(sheets, sheets_with_duplicates, SECTION_KEY, "has_repeat")
    )
    return lookup_join(rows, flagged_sheets.rows, SECTION_KEY, null_safe=True)
