"""Validate project requests against the instructor's salary as of the request time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from keyloom.jobs.staff.projects import REJECTION_CODE, REJECTION_MESSAGE, SALARY_LIMIT
from keyloom.operators.admission import AdmissionRule, ReferenceRequirement
from keyloom.operators.changes import filter_effective_changes
from keyloom.operators.joins import lookup_join
from keyloom.plans.lineage import Snapshot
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
from keyloom.streaming.standing import IN_FORCE, TemporalAdmissionRule

TIMED_REQUESTS_TABLE = "timed_requests"

_DELIVERY_KEY = ("feed", "id")
_RESULT_COLUMNS = (
    "request_id",
    "project_id",
    "instructor_id",
    "salary",
    "admitted",
    "error_code",
    "error_message",
)


def admit_at_current_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each distinct request: the project must be active and the point-in-time salary below the limit.

    The salary comes from the instructor's latest change as of the request time, falling back to the initial snapshot.
    A deleted instructor has no salary, so their requests are rejected.
    """
    requests, changes = read_tables(
        spark, data_dir, "participates", "instructor_changes"
    )
    return (
        _build_salary_rule(spark, data_dir)
        .judge(requests.distinct(), _extract_salary_events(changes))
        .select(*_RESULT_COLUMNS)
    )


def stream_admit_at_current_salary(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    state_stores: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate requests like :func:`admit_at_current_salary`, streaming both requests and instructor changes.

    Admitted requests are written to ``timed_requests`` and rejected ones to its quarantine table. A late-arriving
    change corrects the verdict of any request it precedes, with no limit on lateness. Both tables are committed
    atomically, so a request is always in exactly one. Streaming state holds the ids of both feeds to deduplicate
    redelivered records.
    """
    warehouse = Warehouse(spark, output_dir)
    rule = _build_salary_rule(spark, data_dir)
    requests, changes = (
        stream_table(warehouse, data_dir, table_name, batches, max_batch_bytes)
        for table_name in ("participates", "instructor_changes")
    )
    combined_stream = requests.selectExpr(
        "'requests' AS feed", "request_id AS id", "struct(*) AS request"
    ).unionByName(
        _extract_salary_events(changes).selectExpr(
            "'changes' AS feed", "change_id AS id", "struct(*) AS event"
        ),
        allowMissingColumns=True,
    )

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        new_rows = Snapshot(deduplicate_batch(batch, _DELIVERY_KEY)).rows
        rule.apply(
            transaction,
            *(
                new_rows.filter(isnotnull(column)).select(f"{column}.*")
                for column in ("request", "event")
            ),
        )

    run_stream(
        warehouse,
        "admit_at_current_salary",
        with_seen_key_markers(combined_stream, _DELIVERY_KEY),
        process_batch,
        state_stores,
    )
    return rule.verdicts(warehouse.version()).select(*_RESULT_COLUMNS)


def _extract_salary_events(changes: DataFrame) -> DataFrame:
    return filter_effective_changes(changes).select(
        "instructor_id", "changed_at", "change_id", "new_row.salary"
    )


def _build_salary_rule(spark: SparkSession, data_dir: str) -> TemporalAdmissionRule:
    project, instructor = read_tables(spark, data_dir, "project", "instructor")
    active_project_requirement = ReferenceRequirement(
        project.filter("pr_status = 'Active'"), "project_id"
    )
    admission_rule = AdmissionRule(
        [active_project_requirement],
        REJECTION_CODE,
        REJECTION_MESSAGE,
        [col("salary") < SALARY_LIMIT],
    )

    def validate_requests(requests: DataFrame) -> DataFrame:
        with_salary = lookup_join(
            requests,
            instructor.select("instructor_id", "salary"),
            "instructor_id",
            "left",
        )
        return admission_rule.vet(
            with_salary.withColumn(
                "salary", expr(f"if({IN_FORCE} IS NULL, salary, {IN_FORCE}.salary)")
            )
        )

    return TemporalAdmissionRule(
        TIMED_REQUESTS_TABLE,
        "request_id",
        "instructor_id",
        "requested_at",
        validate_requests,
    )
