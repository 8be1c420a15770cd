"""Tests for group extremes and averages, relationship filters, and deduplication."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from keyloom.operators.duplicates import latest_per_key, flag_first_per_key
from keyloom.operators.groups import group_means, is_above_average, is_max, is_min
from keyloom.operators.relationships import (
    keys_matching_all,
    filter_with_match,
    keys_matching_except,
    relational_divide,
    filter_without_match,
    keys_matching_only,
    find_peers,
    filter_multi_valued_keys,
)
from tests.comparing import as_dict, as_multiset, values

PURCHASES = {
    1: ["red", "red"],
    2: ["red", "white"],
    3: ["white"],
    4: ["red", None],
    5: [None],
}


@pytest.fixture
def purchases(frame):
    return frame(
        "buyer int, colour string",
        [(buyer, colour) for buyer, colours in PURCHASES.items() for colour in colours],
    )


def test_extremes_keep_all_ties_and_skip_nulls(frame):
    df = frame("id int, x int", enumerate([3, 1, 3, None, 1, 2]))
    assert values(df.filter(is_max(df, "x"))) == [0, 2]
    assert values(df.filter(is_min(df, "x"))) == [1, 4]
    assert values(df.filter(is_above_average(df, "x"))) == [0, 2]


def test_group_means_tie_only_when_exactly_equal(frame):
    base, cent = Decimal(10**15), Decimal("0.01")
    offsets_by_key = {1: [cent, 0, 0], 2: [cent, cent, 0, 0, 0, 0], 3: [cent, 0, 0, 0]}
    rows = [
        (key, base + offset)
        for key, offsets in offsets_by_key.items()
        for offset in offsets
    ] + [(4, None)]
    means_df = group_means(frame("key int, x decimal(18,2)", rows), "key", "x")
    assert values(means_df) == [1, 2, 3]
    assert values(means_df.filter(is_max(means_df, "exact_mean"))) == [1, 2]


def test_semi_and_anti_joins_are_complementary(frame):
    buyers_df = frame("id int", [1, 2, 3])
    sales_df = frame("buyer int", [1, 1, None, 9])
    assert values(filter_with_match(buyers_df, sales_df, {"id": "buyer"})) == [1]
    assert values(filter_without_match(buyers_df, sales_df, {"id": "buyer"})) == [2, 3]


def test_null_condition_is_neither_a_match_nor_a_mismatch(purchases):
    is_red = col("colour") == "red"
    is_white = col("colour") == "white"
    assert values(keys_matching_all(purchases, "buyer", is_red, is_white)) == [2]
    assert values(keys_matching_except(purchases, "buyer", is_red, is_white)) == [1, 4]
    assert values(keys_matching_only(purchases, "buyer", is_red)) == [1, 4, 5]


def test_relational_divide_counts_only_distinct_required_items(frame):
    required_df = frame(
        "kit string, item int", [("a", 1), ("a", 2), ("a", 2), ("b", 1)]
    )
    owned_df = frame(
        "owner int, item int", [(1, 1), (1, 2), (2, 1), (2, 1), (2, 7), (2, None)]
    )
    assert as_multiset(
        relational_divide(owned_df, required_df, "owner", "kit", "item")
    ) == {(1, "a", 2): 1, (1, "b", 1): 1, (2, "b", 1): 1}


def test_peers_share_non_null_values(purchases):
    assert as_dict(find_peers(purchases, "buyer", "colour", 4)) == {1: 1, 2: 1}
    assert as_dict(find_peers(purchases, "buyer", "colour", 2, keep_anchor=True)) == {
        1: 1,
        2: 2,
        3: 1,
        4: 1,
    }
    assert as_dict(find_peers(purchases, "buyer", "colour", 99)) == {}


def test_multi_valued_keys_require_two_distinct_non_null_values(purchases):
    assert as_multiset(filter_multi_valued_keys(purchases, "buyer", "colour")) == {
        (2, "red"): 1,
        (2, "white"): 1,
    }


def test_latest_per_key_preserves_nulls_in_latest_row(frame):
    df = frame(
        "x string, key int, version int",
        [("old", 1, 1), (None, 1, 2), (None, 1, 2), ("only", None, 5)],
    )
    assert as_multiset(latest_per_key(df, "key", "version")) == {
        (None, 1, 2): 1,
        ("only", None, 5): 1,
    }


@pytest.mark.parametrize("salted", [False, True])
def test_flag_first_per_key_flags_exactly_one_duplicate(frame, salted):
    df = frame(
        "key int, x int", [(1, 5), (1, 3)] * 10 + [(None, 1)] * 2 + [(2, 9)]
    ).repartition(4)
    assert as_multiset(
        flag_first_per_key(df, "key", [col("x")], "first", salted=salted)
    ) == {
        (1, 3, True): 1,
        (1, 3, False): 9,
        (1, 5, False): 10,
        (None, 1, True): 1,
        (None, 1, False): 1,
        (2, 9, True): 1,
    }
