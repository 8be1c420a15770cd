"""Tests for atomic warehouse commits and the storage of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from keyloom.errors import ConcurrentCommit, KeyloomError, UnknownTable
from keyloom.plans.lineage import (
    Snapshot,
    leaves_only_result,
    scratch_folder,
    shared_folder,
    snapshot_scope,
)
from keyloom.sources.folder import Folder
from keyloom.sources.warehouse import Warehouse
from tests.comparing import values


@pytest.fixture
def publish(warehouse, frame):
    def replace_table(table: str, numbers: list[int]) -> None:
        with warehouse.transaction() as transaction:
            transaction.replace(table, frame("x int", numbers))

    return replace_table


def test_transaction_is_invisible_to_readers_until_commit(
    spark, frame, warehouse, output_dir, publish
):
    publish("a", [1])
    reader = Warehouse(spark, output_dir)
    pre_commit_df = reader.read("a")
    with warehouse.transaction() as transaction:
        transaction.replace("a", transaction.read("a").selectExpr("x + 1 AS x"))
        transaction.append("b", frame("x int", [7]))
        assert values(transaction.read("a")) == [2]
        assert values(reader.read("a")) == [1] and "b" not in reader.version()
    assert values(reader.read("a")) == [2] and values(reader.read("b")) == [7]
    assert values(pre_commit_df) == values(reader.version(1).read("a")) == [1]


def test_failed_transaction_rolls_back_only_its_own_files(
    frame, warehouse, output_dir, publish
):
    publish("a", [1])
    paths_before = sorted(Path(output_dir).rglob("*"))
    with pytest.raises(
        Exception, match="on purpose"
    ), warehouse.transaction() as transaction:
        transaction.drop("a")
        transaction.replace("b", frame("x int", [2]))
        transaction.replace(
            "c",
            frame("x int", [3])
            .repartition(2)
            .filter(raise_error("on purpose").isNull()),
        )
    assert warehouse.version().table_names() == ["a"]
    assert [
        path
        for path in sorted(Path(output_dir).rglob("*"))
        if path in paths_before or path.is_file()
    ] == paths_before


def test_commit_removes_unreferenced_staged_files(frame, warehouse, output_dir):
    with warehouse.transaction() as transaction:
        transaction.replace("a", frame("x int", [1, 2]))
        matching, _ = transaction.stage_split(transaction.read("a"), col("x") > 1)
        transaction.replace("a", matching)
    assert values(warehouse.read("a")) == [2]
    assert len(list(Path(output_dir, "data").iterdir())) == 1


def test_second_concurrent_commit_is_rejected(frame, warehouse, publish):
    with pytest.raises(ConcurrentCommit), warehouse.transaction() as stale_transaction:
        stale_transaction.replace("a", frame("x int", [1]))
        publish("a", [2])
    assert values(warehouse.read("a")) == [2]


def test_noop_transaction_does_not_create_version(warehouse):
    with warehouse.transaction() as transaction:
        transaction.drop("never there")
    assert warehouse.version().number == 0
    with pytest.raises(UnknownTable):
        warehouse.read("never there")


def test_append_keeps_existing_files_and_enforces_schema(frame, warehouse, publish):
    publish("a", [1])
    with warehouse.transaction() as transaction:
        transaction.append("a", frame("x int", [1, 2]))
        with pytest.raises(ValueError, match="holds"):
            transaction.append("a", frame("x string", ["3"]))
    assert values(warehouse.read("a")) == [1, 1, 2]
    assert warehouse.superseded_paths() == []


def test_stage_split_treats_null_as_false_and_allows_empty_side(frame, warehouse):
    with warehouse.transaction() as transaction:
        matching, non_matching = transaction.stage_split(
            frame("x int", [1, None]), col("x") > 5
        )
        assert values(transaction.read(matching)) == [] and values(
            transaction.read(non_matching)
        ) == [1, None]


def test_superseded_paths_are_listed_but_not_deleted(warehouse, publish):
    for table in "abaa":
        publish(table, [1])
    v1_paths, v3_paths = (warehouse.version(number).paths("a") for number in (1, 3))
    assert warehouse.superseded_paths() == sorted(v1_paths + v3_paths)
    assert warehouse.superseded_paths(keep_versions=2) == v1_paths
    assert Path(v1_paths[0]).exists()


def test_snapshot_is_written_to_shared_folder_and_collects_metrics(spark):
    snapshot = Snapshot(spark.range(5), highest=F.max("id"))
    assert snapshot.path.startswith(shared_folder(spark))
    assert (snapshot.count, snapshot.measures["highest"], values(snapshot.rows)) == (
        5,
        4,
        [0, 1, 2, 3, 4],
    )
    snapshot.discard()
    assert not Folder(spark, snapshot.path).exists()


def test_snapshot_scope_deletes_only_snapshots_created_inside_it(spark):
    outer_snapshot = Snapshot(spark.range(1))
    with snapshot_scope():
        inner_snapshot = Snapshot(outer_snapshot.rows)
    assert (
        Folder(spark, outer_snapshot.path).exists()
        and not Folder(spark, inner_snapshot.path).exists()
    )


def test_decorated_operator_cleans_up_intermediate_snapshots(spark):
    @leaves_only_result
    def double_ids(df):
        return Snapshot(df).rows.selectExpr("2 * id AS id")

    entries_before = set(scratch_folder(spark).names_in(""))
    assert values(double_ids(spark.range(3))) == [0, 2, 4]
    assert len(set(scratch_folder(spark).names_in("")) - entries_before) == 1


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_never_falls_back_to_local_path_on_cluster():
    local_conf = {"spark.sql.warehouse.dir": "file:/home/spark-warehouse"}
    assert (
        shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert (
        shared_folder(
            make_stub_session("yarn", {"spark.sql.warehouse.dir": "hdfs:///tables"})
        )
        == "hdfs:///tables"
    )
    assert (
        shared_folder(make_stub_session("local[2]", local_conf))
        == "file:/home/spark-warehouse"
    )
    with pytest.raises(KeyloomError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", local_conf))
