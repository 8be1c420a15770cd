"""Tests for updates, deletes, admission rules, snapshot diffs, incremental counts and CDC merges."""

from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from keyloom.errors import ChangeRefused
from keyloom.jobs.staff.roster import compare_rosters
from keyloom.operators.admission import AdmissionRule, ReferenceRequirement
from keyloom.operators.changes import (
    apply_count_deltas,
    check_continuity,
    compute_count_deltas,
    diff_snapshots,
)
from keyloom.operators.merging import MergedTable, apply_changes
from keyloom.operators.mutations import (
    add_column,
    delete_where,
    plan_restricted_delete,
    apply_migration_once,
    update_matching,
    update_table,
    update_where,
)
from tests.comparing import as_dict, as_multiset, values

ROW_SCHEMA = "id int, team string"
CHANGE_SCHEMA = "change_id bigint, op string, id int, old_row struct<team: string>, new_row struct<team: string>"
SNAPSHOTS = st.dictionaries(
    st.integers(0, 12), st.sampled_from(["a", "b", "A", None]), min_size=4
)


def test_update_where_uses_original_values_and_skips_rows_with_null_condition(frame):
    df = frame("a int, b int", [(1, 2), (5, 2), (None, 2)])
    swapped_df = update_where(df, col("a") < col("b"), {"a": col("b"), "b": col("a")})
    assert as_multiset(swapped_df) == {
        (2, 1, True): 1,
        (5, 2, False): 1,
        (None, 2, False): 1,
    }
    with pytest.raises(ValueError, match="no column c"):
        update_where(df, lit(True), {"c": lit(1)})


def test_update_matching_updates_row_once_for_duplicate_keys(frame):
    df = frame("id int, x int", [(1, 0), (2, 0), (None, 0)])
    keys_df = frame("id int", [1, 1, 1, None])
    updated_df = update_matching(df, keys_df, "id", {"x": col("x") + 10})
    assert as_dict(updated_df) == {1: (10, True), 2: (0, False), None: (0, False)}


def test_delete_where_keeps_duplicates_and_rows_with_null_condition(frame):
    assert values(delete_where(frame("x int", [1, 7, 7, None]), col("x") < 5)) == [
        7,
        7,
        None,
    ]


def test_restricted_delete_lists_each_referencing_table_once_in_order(frame):
    referencing_dfs = {
        "sales": frame("ref int", [1, 1, None]),
        "offers": frame("other int", [2, 1, 9]),
    }
    delete_plan_df = plan_restricted_delete(
        frame("id int", [1, 2, 3]), "id", referencing_dfs
    )
    assert as_dict(delete_plan_df) == {
        1: (False, ("sales", "offers")),
        2: (False, ("offers",)),
        3: (True, ()),
    }


def test_add_column(frame):
    df = add_column(frame("id int", [1]), "n", "bigint", default=0)
    assert df.dtypes == [("id", "int"), ("n", "bigint")] and as_dict(df) == {1: 0}
    with pytest.raises(ValueError, match="already has"):
        add_column(df, "N", "int")


def test_named_migration_is_applied_once_and_later_updates_build_on_it(
    frame, warehouse
):
    def double_values(df):
        return update_where(df, col("x") > 1, {"x": col("x") * 2})

    initial_df = frame("x int", [1, 2])
    for name, expected in [("first", 4), ("first", 4), ("second", 8), ("first", 8)]:
        assert values(
            apply_migration_once(warehouse, "t", initial_df, double_values, name)
        ) == [1, expected]
        assert as_multiset(warehouse.read("t")) == {(1,): 1, (expected,): 1}
    for expected in (16, 32):
        with warehouse.transaction() as transaction:
            updated_df = update_table(
                transaction, "t", col("x") > 1, {"x": col("x") * 2}
            )
        assert as_dict(updated_df) == {1: False, expected: True}
        assert as_multiset(warehouse.read("t")) == {(1,): 1, (expected,): 1}


def test_admission_rule_enforces_all_requirements(frame):
    requirements = [
        ReferenceRequirement(frame("a int", [1]), "a"),
        ReferenceRequirement(frame("id int", [2]), {"b": "id"}),
    ]
    rule = AdmissionRule(requirements, -1, "no")
    changes_df = frame("n int, a int, b int", [(1, 1, 2), (2, 1, 3), (3, None, 2)])
    rejected = (False, -1, "no")
    assert as_dict(rule.vet(changes_df).drop("a", "b")) == {
        1: (True, None, None),
        2: rejected,
        3: rejected,
    }
    rule.require_all(changes_df.filter("n = 1"))
    with pytest.raises(ChangeRefused):
        rule.require_all(changes_df)


@given(SNAPSHOTS, SNAPSHOTS)
def test_applying_snapshot_diff_reproduces_new_snapshot_and_counts(frame, old, new):
    old_df = frame(ROW_SCHEMA, old.items())
    changes_df = diff_snapshots(
        old_df, frame(ROW_SCHEMA, new.items()), "id"
    ).withColumn("change_id", lit(1))
    assert values(changes_df) == sorted({key for key, _ in old.items() ^ new.items()})
    assert as_dict(apply_changes(old_df, changes_df, "id").select("id", "team")) == new

    old_counts_df = frame(
        "team string, n bigint",
        [(team, list(old.values()).count(team)) for team in "abz"],
    )
    new_counts_df = apply_count_deltas(
        old_counts_df, compute_count_deltas(changes_df, "team"), "team", "n"
    )
    assert as_dict(new_counts_df) == {
        team: list(new.values()).count(team) for team in "abz"
    }


def test_compare_rosters_uses_null_safe_equality(frame):
    schema = "instructor_id int, instructor_name string, dept_name string, salary int"
    old_df = frame(
        schema, [(1, None, None, None), (2, "a", None, 1), (3, None, None, None)]
    )
    new_df = frame(schema, [(1, None, None, None), (2, "a", "d", 1), (4, "b", "d", 2)])
    assert as_dict(compare_rosters(old_df, new_df)) == {
        2: ("update", "a", None, 1, "a", "d", 1),
        3: ("delete", *[None] * 6),
        4: ("insert", None, None, None, "b", "d", 2),
    }


def test_check_continuity_detects_each_violation_type(frame):
    changes = [
        (1, "update", 1, ("a",), ("b",)),
        (1, "update", 1, ("a",), ("b",)),
        (2, "update", 1, ("a",), ("c",)),
        (3, "insert", 1, None, ("d",)),
        (4, "delete", 2, (None,), None),
        (5, "insert", 2, None, ("e",)),
    ]
    result_df = check_continuity(
        frame(ROW_SCHEMA, [(1, "a")]), frame(CHANGE_SCHEMA, changes), "id"
    )
    assert as_dict(result_df.drop("id")) == {
        1: (None, "ok"),
        2: (1, "image_differs"),
        3: (2, "row_was_present"),
        4: (None, "row_was_absent"),
        5: (4, "ok"),
    }


CHANGE_BATCHES = [
    [
        (1, "update", 1, None, ("late",)),
        (2, "insert", 4, None, ("brief",)),
        (3, "delete", 2, None, None),
    ],
    [
        (4, "delete", 1, None, None),
        (5, "delete", 4, None, None),
        (9, "update", 3, None, None),
    ],
    [
        (6, "insert", 2, None, (None,)),
        (1, "update", 1, None, ("late",)),
        (8, "upsert", 3, None, ("odd",)),
    ],
]


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_merge_result_is_independent_of_batch_order(frame, warehouse, order):
    table = MergedTable("t", "id")
    for batch_index in order:
        with warehouse.transaction() as transaction:
            table.create_if_missing(
                transaction, frame(ROW_SCHEMA, [(1, "a"), (2, "b"), (3, "c")])
            )
            table.merge(transaction, frame(CHANGE_SCHEMA, CHANGE_BATCHES[batch_index]))
    assert as_dict(warehouse.read("t")) == {2: (None, 6), 3: ("c", None)}


def test_large_table_is_up_to_date_after_each_small_batch(spark, frame, warehouse):
    table = MergedTable("t", "id")
    with warehouse.transaction() as transaction:
        table.create_if_missing(
            transaction,
            spark.range(30_000).selectExpr("int(id)", "md5(string(id)) AS team"),
        )

    for batch_index, expected_rows, n_rows in [
        (0, {1: ("late", 1), 4: ("brief", 2)}, 29_999),
        (1, {}, 29_997),
    ]:
        with warehouse.transaction() as transaction:
            table.merge(transaction, frame(CHANGE_SCHEMA, CHANGE_BATCHES[batch_index]))
        stored_df = warehouse.read("t")
        assert (
            as_dict(stored_df.filter("id IN (1, 2, 4)")) == expected_rows
            and stored_df.count() == n_rows
        )
