"""Tests for mutations of partitioned tables: partition pruning, file rewrites and rollback on interruption."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from keyloom.jobs import find_jobs
from keyloom.operators.mutations import (
    delete_from_table,
    delete_and_insert,
    create_table_if_missing,
    update_table,
)
from keyloom.sources.warehouse import Version, Warehouse
from tests.comparing import as_dict, executed_plan

SCHEMA = "id int, year int, note string"
ROWS = {1: (2019, "a"), 2: (2019, None), 3: (2020, "a"), 4: (-1, ""), 5: (None, "a")}


@pytest.fixture
def stored(spark, frame, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path / "data" / "odd name é"))
    create_table_if_missing(
        warehouse,
        "t",
        frame(SCHEMA, [(key, *row) for key, row in ROWS.items()]),
        partition_by="year",
    )
    return warehouse


def rewritten_years(warehouse: Warehouse) -> list[str]:
    removed_paths = set(warehouse.version(1).paths("t")) - set(
        warehouse.version().paths("t")
    )
    return sorted(path.rsplit("=")[-1] for path in removed_paths)


def test_cross_partition_update_rewrites_only_source_partition(stored):
    with stored.transaction() as transaction:
        audit_df = update_table(
            transaction, "t", expr("year = 2019 AND note = 'a'"), {"year": lit(2020)}
        )
    assert as_dict(stored.read("t")) == ROWS | {1: (2020, "a")} and rewritten_years(
        stored
    ) == ["2019"]
    assert as_dict(audit_df.select("id", "updated")) == {key: key == 1 for key in ROWS}
    assert as_dict(stored.version(1).read("t")) == ROWS


def test_delete_can_empty_null_partition_and_skips_commit_when_nothing_matches(stored):
    for _ in range(2):
        with stored.transaction() as transaction:
            delete_from_table(transaction, "t", col("id") == 5)
        assert stored.version().number == 2 and as_dict(stored.read("t")).keys() == {
            1,
            2,
            3,
            4,
        }
    assert len(rewritten_years(stored)) == 1 and len(stored.version().paths("t")) == 3


def test_delete_and_insert_replaces_rows_in_one_write(frame, stored):
    with stored.transaction() as transaction:
        delete_and_insert(
            transaction,
            "t",
            frame("id int", [1, 9]),
            frame(SCHEMA, [(1, 7, "b")]),
            col("year") > 0,
        )
    assert as_dict(stored.read("t")) == ROWS | {1: (7, "b")} and rewritten_years(
        stored
    ) == ["2019"]


def test_interrupted_transaction_rolls_back_without_orphan_files(stored):
    files_before = sorted(Path(stored.folder.root).rglob("*"))
    with pytest.raises(KeyboardInterrupt), stored.transaction() as transaction:
        delete_from_table(transaction, "t", col("note") == "a")
        raise KeyboardInterrupt
    assert (
        as_dict(stored.read("t")) == ROWS
        and sorted(Path(stored.folder.root).rglob("*")) == files_before
    )


def test_string_partition_column_is_rejected(frame, warehouse):
    with pytest.raises(ValueError, match="read back as null"):
        create_table_if_missing(warehouse, "t", frame(SCHEMA, []), partition_by="note")


@pytest.mark.parametrize(
    "name, pruning",
    [
        ("delete_failed_enrolments", r"sec_year#\d+ < 2020"),
        ("update_projects_where", r"pr_duration#\d+ <= 3"),
        ("update_price_by_city", r"city_group#\d+L = \d+"),
        ("update_listed_price", r"city_group#\d+L = \d+"),
    ],
)
def test_job_prunes_partitions_and_rewrites_only_matching_ones(
    spark, awkward_dir, warehouse, monkeypatch, name, pruning
):
    plans = []
    original_files_holding = Version.files_holding

    def spy_files_holding(version, table, filter_rows):
        plans.append(executed_plan(filter_rows(version.read(table))))
        return original_files_holding(version, table, filter_rows)

    monkeypatch.setattr(Version, "files_holding", spy_files_holding)
    find_jobs()[name](spark, awkward_dir, output_dir=warehouse.folder.root)
    (plan,), (table,) = plans, warehouse.version().table_names()
    assert re.search(rf"PartitionFilters: \[[^\]]*{pruning}", plan)
    paths_before, paths_after = (
        set(warehouse.version(number).paths(table)) for number in (1, 2)
    )
    assert paths_before & paths_after and paths_before - paths_after
