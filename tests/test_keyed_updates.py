"""Tests for updates under primary, unique and foreign keys, verified against the stored tables. All names are fictitious."""

import pytest
from pyspark.sql.functions import expr, lit

from keyloom.integrity.rules import (
    Check,
    DataModel,
    ForeignKey,
    PrimaryKey,
    Table,
    Unique,
)
from keyloom.integrity.updating import Update, update_if_valid
from keyloom.jobs import find_jobs
from keyloom.operators.joins import union_all
from keyloom.operators.mutations import create_table_if_missing
from keyloom.sources.warehouse import Transaction
from tests.awkward_tables import write_tables
from tests.comparing import as_dict, as_multiset, count_shuffled_rows, values

MODEL = DataModel(
    Table("team", "name string", [PrimaryKey("pk", "name")]),
    Table(
        "person",
        "id int, nick string, team string, boss int",
        [
            PrimaryKey("pk", "id"),
            Check("ck_id", "id > 0"),
            Unique("uq_nick", ["nick", "team"]),
            ForeignKey("fk_team", {"team": "name"}, "team"),
            ForeignKey("fk_boss", {"boss": "id"}, "person"),
        ],
    ),
    Table("task", "owner bigint", [ForeignKey("fk_owner", {"owner": "id"}, "person")]),
)
TABLES = {
    "team": ["A", "B"],
    "person": [
        (1, "x", "A", None),
        (2, "x", "B", 1),
        (3, None, None, None),
        (4, "y", None, None),
    ],
    "task": [2, 2, None],
}

# Update condition, column assignments, and the rules each row would violate after the update.
CASES = {
    "a repeated key blames its untouched holder too": (
        "id = 4",
        {"id": "3"},
        {3: ("pk",), 4: ("pk",)},
    ),
    "a null key": ("id = 4", {"id": "NULL"}, {4: ("pk",)}),
    "a composite value that is taken": (
        "id = 2",
        {"team": "'A'"},
        {1: ("uq_nick",), 2: ("uq_nick",)},
    ),
    "an unknown parent": ("id = 3", {"team": "'a'"}, {3: ("fk_team",)}),
    "orphans in both tables": (
        "id < 3",
        {"id": "-id"},
        {1: ("ck_id", "fk_boss"), 2: ("ck_id", "fk_owner")},
    ),
    "swapped keys": ("id IN (2, 3)", {"id": "5 - id"}, {}),
    "a reference that follows its key": (
        "id < 3",
        {"id": "if(id = 1, 9, id)", "boss": "boss + 8"},
        {},
    ),
    "all-null values": ("id > 1", {"nick": "NULL", "team": "NULL"}, {}),
}


@pytest.fixture
def attempt(frame, warehouse):
    with warehouse.transaction() as transaction:
        for table in MODEL:
            transaction.replace(
                table.name, frame(table.columns, TABLES[table.name]).coalesce(1)
            )

    def run_update(
        condition: str, assignments: dict[str, str], model: DataModel = MODEL
    ):
        expressions = {column: expr(value) for column, value in assignments.items()}
        return update_if_valid(
            warehouse, model, Update(condition, "person", expr(condition), expressions)
        )

    return run_update


@pytest.mark.parametrize("condition, assignments, broken", CASES.values(), ids=CASES)
def test_update_commits_only_if_all_constraints_hold(
    attempt, warehouse, condition, assignments, broken
):
    before_df = warehouse.read("person")
    audit_rows = attempt(condition, assignments).collect()
    assert {
        row.id: tuple(row.broken_rules) for row in audit_rows if row.broken_rules
    } == broken
    assert [row.is_committed for row in audit_rows] == [not broken] * 4

    updated_df = before_df.selectExpr(
        *(
            f"if({condition}, {assignments.get(name, name)}, {name})"
            for name in before_df.columns
        )
    )
    assert (
        set(as_multiset(warehouse.read("person")))
        == set(as_multiset(before_df if broken else updated_df))
        == {row[:4] for row in audit_rows}
    )


def test_unaffected_or_disabled_foreign_keys_do_not_read_related_tables(
    attempt, warehouse, monkeypatch
):
    original_read, tables_read = Transaction.read, []
    monkeypatch.setattr(
        Transaction,
        "read",
        lambda self, table: tables_read.append(table) or original_read(self, table),
    )
    attempt("id = 4", {"nick": "'z'"})
    for _ in range(2):
        attempt("id > 1", {"id": "id + 10"}, MODEL.disable_rule("task", "fk_owner"))
    assert "task" not in tables_read and "team" not in tables_read
    assert values(warehouse.read("person")) == [1, 12, 13, 14]


def test_only_last_course_update_is_committed(spark, tmp_path, warehouse):
    courses = [("C1", "a", "D"), ("C12", "b", "D", "Free"), ("E7", None, None, "Free")]
    invalid_courses = [
        ("X", "twice", "D", "Free"),
        ("Y", "twice", "nowhere"),
        ("Z", "c", "nowhere"),
    ]
    tables = {
        "department": [("D",)],
        "course": courses + invalid_courses,
        "takes": [(1, "C12"), (1, "X"), (1, None)],
    }
    job = find_jobs()["validated_course_key_update"]
    audit_rows = job(
        spark, write_tables(tmp_path / "data", tables), output_dir=warehouse.folder.root
    ).collect()

    assert {row[:2]: row.broken_rules for row in audit_rows if row.broken_rules} == {
        (1, "C1"): ["pk"],
        (1, "C12"): ["pk", "fk_takes"],
        (2, "C12"): ["uq"],
        (2, "E7"): ["uq"],
        (3, "C12"): ["fk_department"],
        (3, "E7"): ["fk_department"],
        (4, "C12"): ["fk_takes"],
    }
    assert len(audit_rows) == 15 and {
        row.update_no for row in audit_rows if row.is_committed
    } == {5}
    stored_df = warehouse.read("keyed_course").select("course_id", "title", "dept_name")
    assert as_dict(stored_df) == {
        "C1": ("a", "D"),
        "C12": ("b", "D"),
        "F-E7": (None, None),
    }
    assert values(warehouse.read("keyed_takes").select("course_id")) == ["C12"]


def test_update_enforces_keys_across_partitions_and_rewrites_only_matched_partition(
    frame, warehouse
):
    marks = Table(
        "marks",
        "id int, year int, mark int",
        [Unique("uq", ["id", "year"]), Check("ck", "mark <= 10")],
    )
    rows = [(1, 2023, 5), (3, 2023, 5), (1, 2024, 7), (2, 2024, 9), (1, None, 2)]
    create_table_if_missing(
        warehouse, "marks", frame(marks.columns, rows), partition_by="year"
    )
    files_before = warehouse.version().files("marks")

    def update_and_get_violations(name: str, condition: str, **assignments: str) -> set:
        update = Update(
            name,
            "marks",
            expr(condition),
            {column: expr(value) for column, value in assignments.items()},
        )
        audit_rows = update_if_valid(warehouse, DataModel(marks), update).collect()
        assert len(audit_rows) == len(rows)
        return {
            (row.id, row.year, *row.broken_rules)
            for row in audit_rows
            if row.broken_rules
        }

    unique_violations = {(1, 2023, "uq"), (1, 2024, "uq")}
    assert (
        update_and_get_violations("back", "year = 2024", year="2023")
        == unique_violations
    )
    assert (
        update_and_get_violations("nothing", "year = 1999", mark="11") == set()
        and warehouse.version().files("marks") == files_before
    )
    assert (
        update_and_get_violations(
            "on", "year = 2024", year="year + id - 1", mark="mark + 1.4"
        )
        == set()
    )
    assert (
        update_and_get_violations("back", "year = 2024", year="2023")
        == unique_violations
    )

    files_after = warehouse.version().files("marks")
    assert (files_after.schema, files_after.partition_by) == (
        files_before.schema,
        "year",
    )
    assert [
        name.rsplit("=")[-1]
        for name in files_before.folders
        if name not in files_after.folders
    ] == ["2024"]
    assert as_multiset(warehouse.read("marks")) == dict.fromkeys(
        [*rows[:2], (1, 2024, 8), (2, 2025, 10), rows[4]], 1
    )


def test_rejected_cross_partition_update_shuffles_only_affected_partitions(
    spark, warehouse, as_if_large
):
    model = DataModel(
        Table("marks", "id bigint, year int", [Unique("uq", ["id", "year"])])
    )
    id_range_by_year = {1: (0, 5000), None: (0, 10), 3: (9, 20)}
    year_dfs = [
        spark.range(*id_range).withColumn("year", lit(year).cast("int"))
        for year, id_range in id_range_by_year.items()
    ]
    existing_duplicate_df = year_dfs[1].filter("id = 0")
    create_table_if_missing(
        warehouse,
        "marks",
        union_all([*year_dfs, existing_duplicate_df]),
        partition_by="year",
    )

    update = Update("move", "marks", expr("year = 3"), {"year": lit(None)})
    audit_rows, n_shuffled = count_shuffled_rows(
        spark, lambda: update_if_valid(warehouse, model, update).collect()
    )
    assert {(row.id, row.year) for row in audit_rows if row.broken_rules} == {
        (9, None),
        (9, 3),
    }
    assert len(audit_rows) == 5022 and not any(row.is_committed for row in audit_rows)
    assert 0 < n_shuffled < 500
