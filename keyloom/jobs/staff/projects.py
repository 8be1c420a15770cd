"""Project updates and validation of participation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from keyloom.operators.admission import AdmissionRule, ReferenceRequirement
from keyloom.operators.joins import union_all
from keyloom.operators.mutations import create_table_if_missing, update_table
from keyloom.sources import read_table
from keyloom.sources.warehouse import (
    Transaction,
    Version,
    Warehouse,
    quarantine_table_name,
)
from keyloom.streaming.feeds import (
    DEFAULT_BATCHES,
    MAX_BATCH_BYTES,
    deduplicate_batch,
    stream_table,
    with_seen_key_markers,
)
from keyloom.streaming.runner import run_stream

SALARY_LIMIT = 70_000

# Application error code and message for rejected requests.
REJECTION_CODE = -20001
REJECTION_MESSAGE = "No se permite la participación en este proyecto"

# Each job keeps its own table of admitted requests, so that all three can share a warehouse.
REQUESTS_TABLE = "requests"
STREAMED_REQUESTS_TABLE = "streamed_requests"
UPSERTED_REQUESTS_TABLE = "participation_requests"
PARTICIPATION_TABLE = "participation"


def admit_participations(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate each request once: the project must be active and the instructor's salary below the limit.

    Projects and salaries are read from the warehouse, falling back to the source tables. Admitted requests
    are appended to ``requests`` and rejected ones, with the error, to ``requests_rejected``. With
    ``strict``, any rejection raises :class:`~keyloom.errors.ChangeRefused` before anything is written.
    """
    warehouse = Warehouse(spark, output_dir)
    rule = _build_participation_rule(warehouse.version(), data_dir)
    requests = read_table(spark, data_dir, "participates")
    if strict:
        rule.require_all(requests)
    with warehouse.transaction() as transaction:
        _validate_and_append(
            transaction,
            REQUESTS_TABLE,
            rule,
            _filter_unprocessed_requests(transaction, REQUESTS_TABLE, requests),
        )
    return _read_validation_results(transaction, REQUESTS_TABLE)


def stream_admit_participations(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    state_stores: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Vet requests as they arrive, like :func:`admit_participations`, into ``streamed_requests``.

    Each request gets one verdict, however late or often it is delivered and however often the job restarts.
    """
    warehouse = Warehouse(spark, output_dir)
    rule = _build_participation_rule(warehouse.version(), data_dir)
    requests = stream_table(
        warehouse, data_dir, "participates", batches, max_batch_bytes
    )

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        _validate_and_append(
            transaction,
            STREAMED_REQUESTS_TABLE,
            rule,
            deduplicate_batch(batch, "request_id"),
        )

    run_stream(
        warehouse,
        "admit_participations",
        with_seen_key_markers(requests, "request_id"),
        process_batch,
        state_stores,
    )
    return _read_validation_results(warehouse.version(), STREAMED_REQUESTS_TABLE)


def upsert_admitted_participations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert admitted requests into ``participation``, keeping the latest payment per project and instructor.

    Requests are validated as in :func:`admit_participations`. The validation results are committed atomically
    with the upsert, so a previously processed request is neither applied nor counted again.
    """
    warehouse = Warehouse(spark, output_dir)
    rule = _build_participation_rule(warehouse.version(), data_dir)
    requests = read_table(spark, data_dir, "participates")
    with warehouse.transaction() as transaction:
        new_requests = _filter_unprocessed_requests(
            transaction, UPSERTED_REQUESTS_TABLE, requests
        )
        participations = _validate_and_append(
            transaction, UPSERTED_REQUESTS_TABLE, rule, new_requests
        ).selectExpr(
            "project_id",
            "instructor_id",
            "extra_payment",
            "request_id AS last_request_id",
            "1L AS n_requests",
        )
        if PARTICIPATION_TABLE in transaction:
            participations = participations.unionByName(
                transaction.read(PARTICIPATION_TABLE)
            )
        merged = participations.groupBy("project_id", "instructor_id").agg(
            max_by("extra_payment", "last_request_id").alias("extra_payment"),
            F.max("last_request_id").alias("last_request_id"),
            F.sum("n_requests").alias("n_requests"),
        )
        transaction.replace(PARTICIPATION_TABLE, merged)
    return transaction.read(PARTICIPATION_TABLE)


def update_projects_where(
    spark: SparkSession,
    data_dir: str,
    *,
    longest: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Activate short planned or paused projects and publish ``project``. Paused ones are also extended by a year.

    The first run partitions the table by duration, so that longer projects are neither read nor rewritten.
    """
    status = col("pr_status")
    duration = col("pr_duration")
    can_start = status.isin("Planned", "Paused") & duration.between(1, longest)
    assignments = {
        "pr_status": lit("Active"),
        "pr_duration": duration + (status == "Paused").cast("int"),
    }
    warehouse = Warehouse(spark, output_dir)
    create_table_if_missing(
        warehouse,
        "project",
        read_table(spark, data_dir, "project"),
        partition_by="pr_duration",
    )
    with warehouse.transaction() as transaction:
        return update_table(transaction, "project", can_start, assignments)


def _build_participation_rule(version: Version, data_dir: str) -> AdmissionRule:
    project, instructor = version.read_or_sources(data_dir, "project", "instructor")
    requirements = [
        ReferenceRequirement(project.filter("pr_status = 'Active'"), "project_id"),
        ReferenceRequirement(
            instructor.filter(col("salary") < SALARY_LIMIT), "instructor_id"
        ),
    ]
    return AdmissionRule(requirements, REJECTION_CODE, REJECTION_MESSAGE)


def _filter_unprocessed_requests(
    version: Version, table: str, requests: DataFrame
) -> DataFrame:
    deduplicated = requests.distinct()
    return (
        deduplicated.join(
            _read_validation_results(version, table), "request_id", "left_anti"
        )
        if table in version
        else deduplicated
    )


def _validate_and_append(
    transaction: Transaction, table: str, rule: AdmissionRule, requests: DataFrame
) -> DataFrame:
    """Append admitted requests to ``table`` and rejected ones to its quarantine table, and return the admitted ones."""
    admitted, rejected = transaction.stage_split(rule.vet(requests), col("admitted"))
    transaction.append(table, admitted)
    transaction.append(quarantine_table_name(table), rejected)
    return transaction.read(admitted)


def _read_validation_results(version: Version, table: str) -> DataFrame:
    return union_all(map(version.read, (table, quarantine_table_name(table)))).select(
        "request_id",
        "project_id",
        "instructor_id",
        "admitted",
        "error_code",
        "error_message",
    )
