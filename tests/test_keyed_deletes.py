"""Tests for deletes under foreign key constraints, verified against the stored tables. All names are fictitious."""

import pytest
from pyspark.sql.functions import expr

from keyloom.integrity.deleting import Purge, delete_if_valid
from keyloom.integrity.rules import DataModel, ForeignKey, Table
from keyloom.jobs.university.records import (
    RETAINED_STUDENTS,
    RETAINED_TAKES,
    validated_student_purge,
)
from keyloom.sources.warehouse import Transaction
from tests.awkward_tables import write_tables
from tests.comparing import values

MODEL = DataModel(
    Table("person", "id int, boss int", [ForeignKey("fk", {"boss": "id"}, "person")]),
    Table(
        "task", "id int, owner bigint", [ForeignKey("fk", {"owner": "id"}, "person")]
    ),
)
TABLES = {
    "person": [(1, None), (2, 1), (3, 4), (4, 3)],
    "task": [(11, 1), (12, 2), (13, None), (14, 99)],
}

# Delete conditions per table, and the foreign keys that would still reference each matched row.
CASES = {
    "children in both tables": ({"person": "id = 1"}, {1: ["person.fk", "task.fk"]}),
    "a loop goes at once, and unknown stays": ({"person": "boss > 1"}, {3: [], 4: []}),
    "a parent with its child": (
        {"person": "id = 2", "task": "owner = 2"},
        {2: [], 12: []},
    ),
    "one needed row keeps both tables": (
        {"task": "owner = 2", "person": "id < 3"},
        {1: ["task.fk"], 2: [], 12: []},
    ),
}


@pytest.fixture
def purge(frame, warehouse):
    with warehouse.transaction() as transaction:
        for table in MODEL:
            transaction.replace(
                table.name, frame(table.columns, TABLES[table.name]).coalesce(1)
            )

    def run_purge(conditions: dict[str, str]) -> list:
        expressions = {
            table: expr(condition) for table, condition in conditions.items()
        }
        audit_dfs = delete_if_valid(warehouse, MODEL, Purge("purge", expressions))
        return [row for audit_df in audit_dfs.values() for row in audit_df.collect()]

    return run_purge


def deleted_ids(warehouse) -> set[int]:
    remaining_df = warehouse.read("person").union(warehouse.read("task")).select("id")
    return {row[0] for rows in TABLES.values() for row in rows} - set(
        values(remaining_df)
    )


@pytest.mark.parametrize("conditions, needed_by", CASES.values(), ids=CASES)
def test_delete_commits_only_if_it_creates_no_orphans(
    purge, warehouse, conditions, needed_by
):
    audit_rows = purge(conditions)
    is_valid = not any(needed_by.values())
    assert {row.id: row.broken_rules for row in audit_rows} == needed_by
    assert [row.is_committed for row in audit_rows] == [is_valid] * len(needed_by)
    assert deleted_ids(warehouse) == (set(needed_by) if is_valid else set())


def test_purge_is_atomic_and_idempotent(purge, warehouse, monkeypatch):
    def interrupt_commit(_: Transaction) -> None:
        raise InterruptedError

    conditions = {"person": "id = 2", "task": "owner = 2"}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "commit", interrupt_commit)
        purge(conditions)
    assert deleted_ids(warehouse) == set()
    assert purge(conditions) == purge(conditions)
    assert deleted_ids(warehouse) == {2, 12} and warehouse.version().number == 2


def test_student_purge_deletes_old_enrolments_without_rewriting_later_partitions(
    spark, tmp_path, warehouse
):
    takes = [
        (key, "C", "1", "Fall", year)
        for key, year in [(1, 2019), (2, 2019), (2, 2020), (3, None), (9, 2021)]
    ]
    data_dir = write_tables(
        tmp_path / "data", {"student": [(key,) for key in range(1, 5)], "takes": takes}
    )
    audit_df = validated_student_purge(
        spark, data_dir, output_dir=warehouse.folder.root
    ).drop("student_name")

    rejected_rows = [(1, 1, ["retained_takes.fk_student"], False), (1, 4, [], False)]
    assert sorted(audit_df.collect()) == [
        *rejected_rows,
        (2, 1, [], True),
        (2, 4, [], True),
    ]
    assert values(warehouse.read(RETAINED_STUDENTS)) == [2, 3] and values(
        warehouse.read(RETAINED_TAKES)
    ) == [2, 3, 9]
    untouched_paths = [
        path
        for path in warehouse.version(1).paths(RETAINED_TAKES)
        if not path.endswith("=2019")
    ]
    assert warehouse.version().paths(RETAINED_TAKES) == untouched_paths
