"""Tests for ANY, ALL and NOT IN against DuckDB, including sets that are empty or contain nulls or duplicates."""

import duckdb
import pytest

from keyloom.operators.quantifiers import compare_all, compare_any, not_in
from tests.comparing import as_dict, values

VALUES = [1, 2, 3, 4, 5, None]
SETS = [[], [None], [3], [3, 3], [2, 4], [3, None], [2, 4, None]]


def evaluate_in_duckdb(conditions: list[str], members: list) -> dict:
    columns = ", ".join(
        f"x {condition} (SELECT unnest($members::INT[]))" for condition in conditions
    )
    with duckdb.connect() as connection:
        query = f"SELECT x, {columns} FROM (SELECT unnest($candidates::INT[]) AS x)"
        rows = connection.execute(
            query, {"members": members, "candidates": VALUES}
        ).fetchall()
    return {row[0]: row[1:] for row in rows}


@pytest.mark.parametrize("members", SETS, ids=str)
def test_any_and_all_follow_sql_three_valued_logic(frame, members):
    members_df = frame("member int", members)
    conditions = {
        f"{op} ANY": compare_any("x", op, members_df)
        for op in ["<", "<=", ">", ">=", "<>"]
    }
    conditions |= {
        f"{op} ALL": compare_all("x", op, members_df)
        for op in ["<", "<=", ">", ">=", "="]
    }
    assert as_dict(
        frame("x int", VALUES).select("x", *conditions.values())
    ) == evaluate_in_duckdb(list(conditions), members)


@pytest.mark.parametrize("members", SETS, ids=str)
def test_not_in(frame, members):
    expected = [
        value
        for value, (is_not_in,) in evaluate_in_duckdb(["NOT IN"], members).items()
        if is_not_in
    ]
    actual = values(not_in(frame("x int", VALUES), "x", frame("member int", members)))
    assert actual == [value for value in VALUES if value in expected]


def test_invalid_arguments_raise_value_error(frame):
    with pytest.raises(ValueError, match="ANY supports"):
        compare_any("x", "=", frame("a int", []))
    with pytest.raises(ValueError, match="ALL supports"):
        compare_all("x", "<>", frame("a int", []))
    with pytest.raises(ValueError, match="one column"):
        compare_all("x", ">", frame("a int, b int", []))
