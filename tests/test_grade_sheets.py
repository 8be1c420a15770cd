"""Test grade sheet validation on edge-case rows, along with its shuffle volume and skew handling."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from keyloom.jobs import get_equivalent_sql
from keyloom.jobs.university import registry
from keyloom.jobs.university.registry import commit_grade_sheets
from keyloom.plans import sizing
from keyloom.sources import read_tables
from tests.awkward_tables import write_tables
from tests.comparing import (
    assert_matches_sql,
    as_multiset,
    partition_sizes,
    count_shuffled_rows,
)


@pytest.fixture(params=[0, 2, 1000], ids=["all split", "some split", "all whole"])
def any_sheet_limit(request, monkeypatch):
    monkeypatch.setattr(registry, "_MAX_WHOLE_SHEET_ROWS", request.param)


def test_edge_case_verdicts_do_not_depend_on_sheet_splitting(
    spark, tmp_path, warehouse, as_if_large, any_sheet_limit
):
    grade = Decimal(5)
    timestamp = datetime(2024, 1, 1, 12)
    sheets = {
        ("C", "copies"): [(1, grade), (1, grade), (2,), (2,)],
        ("C", "entered twice"): [(1, grade), (1, grade, timestamp), (2, grade)],
        ("C", "stranger"): [(1, grade), (9, grade)],
        ("C", "nobody"): [(None,), (None,), (1,)],
        ("C", None): [(1, grade), (1, grade), (2, grade)],
        ("C", "\\N"): [(1, grade)],
        ("C", "a|b"): [(1, grade)],
        ("C|a", "b"): [(1, Decimal(6))],
        ("listed twice", "1"): [(1, grade), (1, grade), (2, grade)],
        ("listed twice", None): [(1, grade)],
        (None, None): [(None,)],
    }
    takes = [
        (student, *sheet, "Fall", 2024, *rest)
        for sheet, rows in sheets.items()
        for student, *rest in rows
    ]
    tables = {
        "takes": takes,
        "student": [(1,), (2,), (2,)],
        "course": [("C",), ("C|a",), *[("listed twice",)] * 2],
    }
    verdicts = commit_grade_sheets(
        spark, write_tables(tmp_path / "data", tables), output_dir=warehouse.folder.root
    )

    committed = {
        ("C", "copies"): 2,
        ("C", "\\N"): 1,
        ("C", "a|b"): 1,
        ("C|a", "b"): 1,
        ("listed twice", "1"): 4,
    }
    rejected = {
        ("C", "entered twice"): 3,
        ("C", "stranger"): 2,
        ("C", "nobody"): 2,
        ("C", None): 2,
    }
    rejected |= {("listed twice", None): 2, (None, None): 1}
    assert (
        as_multiset(warehouse.read("grades").select("course_id", "sec_id")) == committed
    )
    assert (
        as_multiset(warehouse.read("grades_rejected").select("course_id", "sec_id"))
        == rejected
    )
    assert as_multiset(verdicts.drop("semester", "sec_year")) == Counter(
        [(*sheet, n, True, n) for sheet, n in committed.items()]
        + [(*sheet, n, False, 0) for sheet, n in rejected.items()]
    )


def test_rows_of_normal_sized_sheets_are_shuffled_once(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    takes = [
        (student, "C", str(sheet), "Fall", 2024)
        for sheet in range(60)
        for student in range(50)
    ]
    tables = {
        "takes": [*takes, (99, "C", "0", "Fall", 2024)],
        "student": [(n,) for n in range(50)],
        "course": [("C",)],
    }
    data_dir = write_tables(tmp_path, tables)
    verdicts, n_shuffled = count_shuffled_rows(
        spark, lambda: commit_grade_sheets(spark, data_dir)
    )
    assert (
        assert_matches_sql(verdicts, get_equivalent_sql(commit_grade_sheets), data_dir)
        == 60
    )
    assert len(takes) < n_shuffled < 1.5 * len(takes)


def test_skewed_sheet_is_split_across_partitions(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(registry, "_MAX_WHOLE_SHEET_ROWS", 30)
    rows = [
        (n, "C", "crowded" if n % 3 == 0 else str(n // 10), "Fall", 2024)
        for n in range(3000)
    ]
    tables = {"takes": rows, "student": [(n,) for n in range(3000)], "course": [("C",)]}
    takes, student, course = read_tables(spark, write_tables(tmp_path, tables), *tables)
    sizes = partition_sizes(
        registry._flag_committed_rows(
            takes, registry._validate_sheets(takes, student, course)
        )
    )
    assert sum(sizes) == 3000 and max(sizes) < 500
