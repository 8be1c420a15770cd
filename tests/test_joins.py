"""Tests for lookup, natural, inequality, tiled, self and cross joins."""

from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from keyloom.operators.joins import (
    flag_matches,
    lookup_join,
    natural_join,
    aggregate_less_than_join,
)
from keyloom.operators.pairs import pairs_with_shared_key, tiled_join, cross_join
from tests.comparing import as_dict, as_multiset, executed_plan

SMALL_VALUES = st.lists(st.none() | st.integers(-9, 9), max_size=40)


@pytest.mark.parametrize(
    "how, expected",
    [
        ("inner", {(1, "one"): 2}),
        ("left", {(1, "one"): 2, (2, None): 1, (None, None): 1}),
        ("left_semi", {(1,): 2}),
        ("left_anti", {(2,): 1, (None,): 1}),
    ],
)
def test_lookup_join_with_different_key_names_and_types(
    frame, as_if_large, how, expected
):
    df = frame("ref int", [1, 1, 2, None])
    lookup_df = frame("id bigint, name string", [(1, "one"), (None, "none")])
    assert as_multiset(lookup_join(df, lookup_df, {"ref": "id"}, how)) == expected


def test_null_keys_match_only_when_null_safe(frame):
    df = frame("id int", [1, 2, None])
    lookup_df = frame("id int", [1, None])
    assert as_dict(flag_matches(df, lookup_df, "id", "found")) == {
        1: True,
        2: False,
        None: False,
    }
    assert as_dict(flag_matches(df, lookup_df, "id", "found", null_safe=True)) == {
        1: True,
        2: False,
        None: True,
    }


def test_natural_join_matches_all_common_columns_case_insensitively(frame):
    left_df = frame("a int, b int, x int", [(1, 1, 10), (1, 2, 20), (1, None, 30)])
    joined_df = natural_join(
        left_df, frame("B int, A int, y int", [(1, 1, 7), (None, 1, 8)])
    )
    assert joined_df.columns == ["a", "b", "x", "y"]
    assert as_multiset(joined_df) == {(1, 1, 10, 7): 1}
    with pytest.raises(ValueError, match="share no column"):
        natural_join(left_df, frame("z int", [1]))


@given(SMALL_VALUES, SMALL_VALUES)
@example(list(range(40)), [3, 3, 38])
def test_aggregate_less_than_join_matches_brute_force(
    frame, as_if_large, left_values, right_values
):
    summary_df = aggregate_less_than_join(
        frame("id int, x int", enumerate(left_values)),
        frame("x int", right_values),
        "x",
    )
    expected = {}
    for index, value in enumerate(left_values):
        if smaller_values := [
            other
            for other in right_values
            if None not in (other, value) and other < value
        ]:
            expected[index] = (value, len(smaller_values), max(smaller_values))
    assert as_dict(summary_df) == expected


@pytest.mark.parametrize("tile_rows", [1, 4, 1000])
def test_tiled_join_emits_each_pair_once(frame, tile_rows):
    left = [*enumerate("aaaaaaaaabbcccccc"), (0, "a"), (90, None)]
    right = [*enumerate("aaaaabbbbbbbdddddd"), (90, None)]
    pairs_df = tiled_join(
        frame("l int, key string", left),
        frame("r int, key string", right),
        "key",
        tile_rows,
    )
    expected = Counter(
        (key, left_id, right_id)
        for left_id, key in left
        for right_id, right_key in right
        if key and key == right_key
    )
    assert as_multiset(pairs_df) == expected


def test_pairs_with_shared_key_ignores_duplicates_and_nulls(frame):
    df = frame(
        "id int, home string",
        [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (3, "A"), (4, None), (5, None)],
    )
    assert as_multiset(pairs_with_shared_key(df, "id", "home")) == {
        (1, 2, "a"): 1,
        (2, 1, "a"): 1,
    }
    assert as_multiset(pairs_with_shared_key(df, "id", "home", both_orders=False)) == {
        (1, 2, "a"): 1
    }


@pytest.mark.parametrize("short_list_rows", [0, 100])
def test_cross_join_result_is_independent_of_size_threshold(frame, short_list_rows):
    joined_df = cross_join(
        frame("x int", [1, 1, None]), frame("y string", ["a", None]), short_list_rows
    )
    assert as_multiset(joined_df) == {
        (1, "a"): 2,
        (1, None): 2,
        (None, "a"): 1,
        (None, None): 1,
    }
    assert "NestedLoop" not in executed_plan(
        joined_df
    ) and "Cartesian" not in executed_plan(joined_df)
