"""Tests for streaming jobs that process new files as they arrive in a source directory."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamWriter

from keyloom.errors import KeyloomError, SourceChanged
from keyloom.jobs import find_jobs
from keyloom.sources.warehouse import Transaction
from tests.awkward_tables import write_parquet_file, write_tables
from tests.comparing import as_multiset, values

SOURCE_TABLE_BY_JOB = {
    "stream_admit_participations": "participates",
    "stream_admit_at_current_salary": "instructor_changes",
    "stream_instructor_counts": "instructor_changes",
    "stream_merge_instructors": "instructor_changes",
    "stream_validate_enrolments": "takes",
}


def test_stream_raises_when_checkpoint_is_missing(spark, awkward_dir, warehouse):
    with warehouse.transaction() as transaction:
        transaction.mark_batch("admit_participations", 0)
    with pytest.raises(KeyloomError, match="is missing"):
        find_jobs()["stream_admit_participations"](
            spark, awkward_dir, output_dir=warehouse.folder.root
        )


def test_single_file_source_is_read_in_batches_and_session_is_restored(
    spark, awkward_dir, warehouse
):
    original_conf = spark.conf.getAll
    find_jobs()["stream_instructor_counts"](
        spark, awkward_dir, batches=4, output_dir=warehouse.folder.root
    )
    assert warehouse.version().last_batch("instructor_counts") == 3
    assert spark.conf.getAll == original_conf and spark.streams.active == []


def test_modified_single_file_source_raises(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path / "data", {"participates": [(1,)]})
    job = find_jobs()["stream_admit_participations"]
    assert job(spark, data_dir, output_dir=output_dir).count() == 1
    write_parquet_file(
        Path(data_dir, "participates.parquet"), "participates", [(1,), (2,)]
    )
    with pytest.raises(SourceChanged):
        job(spark, data_dir, output_dir=output_dir)


def test_batches_respect_byte_limit_and_single_stateful_operator_deduplicates_ids(
    spark, tmp_path, warehouse
):
    for table in ("project", "instructor"):
        write_parquet_file(tmp_path / f"{table}.parquet", table, [])
    files = [
        tmp_path / "participates.parquet" / f"{index}.parquet" for index in range(4)
    ]
    for index, file in enumerate(files):
        write_parquet_file(file, "participates", [(index,), (7,)])

    job_kwargs = {
        "batches": 1,
        "max_batch_bytes": files[0].stat().st_size * 5 // 2,
        "output_dir": warehouse.folder.root,
    }
    result_df = find_jobs()["stream_admit_participations"](
        spark, str(tmp_path), state_stores=3, **job_kwargs
    )
    assert (
        values(result_df) == [0, 1, 2, 3, 7]
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )
    assert warehouse.version().last_batch("admit_participations") == 1

    checkpoint_dir = warehouse.folder.path("streams/admit_participations")
    assert set(
        as_multiset(
            spark.read.load(checkpoint_dir, "state-metadata").select(
                "operatorId", "numPartitions"
            )
        )
    ) == {(0, 3)}
    state_df = spark.read.load(checkpoint_dir, "statestore")
    assert state_df.schema["key"].dataType.names == ["request_id"] and values(
        state_df.select("key.*")
    ) == [0, 1, 2, 3, 7]
    assert [data_type for _, data_type in state_df.select("value.*").dtypes] == [
        "timestamp"
    ] * 2


def test_state_store_count_uses_spark_default_instead_of_core_count(
    spark, awkward_dir, output_dir, configure, monkeypatch
):
    def fake_start(writer):
        raise RuntimeError(f"{spark.conf.get('spark.sql.shuffle.partitions')} stores")

    configure({"spark.sql.shuffle.partitions": "8"})
    spark.conf.unset("spark.sql.shuffle.partitions")
    monkeypatch.setattr(DataStreamWriter, "start", fake_start)
    with pytest.raises(RuntimeError, match="200 stores"):
        find_jobs()["stream_admit_participations"](
            spark, awkward_dir, output_dir=output_dir
        )


def test_micro_batches_do_not_read_stored_enrolments(
    spark, awkward_dir, output_dir, monkeypatch
):
    original_read, tables_read = Transaction.read, []
    monkeypatch.setattr(
        Transaction,
        "read",
        lambda self, table: tables_read.append(table) or original_read(self, table),
    )
    find_jobs()["stream_validate_enrolments"](spark, awkward_dir, output_dir=output_dir)
    assert tables_read and "streamed_takes" not in tables_read
