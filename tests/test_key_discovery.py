"""Tests for relationship cardinality and minimal key discovery, checked by brute force over all subsets of sides."""

from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from keyloom.integrity import discovery
from keyloom.integrity.discovery import describe_relationship
from tests.comparing import count_scanned_rows, count_shuffled_rows

PAIRS = list(product(range(3), repeat=2))
TRIPLES = {
    ("N:N:N", "abc"): list(product(range(2), repeat=3)),
    ("N:N:1", "ab"): [(a, b, a * b) for a, b in PAIRS],
    ("N:1:1", "ab ac"): [(a, b, b + a // 2) for a, b in PAIRS],
    ("N:1:1", "a"): [(a, 0, 0) for a in range(3)],
    ("1:1:1", "ab ac bc"): [(a, b, (a + b) % 3) for a, b in PAIRS],
    ("1:1:1", "a b c"): [],
}


@pytest.mark.parametrize("kind, keys", TRIPLES)
def test_cardinality_detection_ignores_duplicates_and_nulls(frame, kind, keys):
    df = frame(
        "x int, y int, z int", TRIPLES[kind, keys] * 2 + [(0, 0, None), (None, 0, 9)]
    )
    profile = describe_relationship(df, {"a": "x", "b": "y", "c": "z"}).first()
    assert (profile.kind, " ".join(map("".join, profile.minimal_keys))) == (kind, keys)


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 2, 3, None])] * 5),
        min_size=6,
        max_size=25,
    )
)
def test_four_way_relationship_keys_match_brute_force(frame, rows):
    tuples = {(*row[:3], row[3:]) for row in rows if None not in row}

    def max_group_size(sides: str) -> int:
        return max(
            Counter(
                tuple(record["abcd".index(side)] for side in sides) for record in tuples
            ).values(),
            default=0,
        )

    superkeys = [
        set(sides)
        for size in range(1, 5)
        for sides in combinations("abcd", size)
        if max_group_size(sides) <= 1
    ]
    df = frame("b int, a int, c int, d int, e int", rows)
    profile = describe_relationship(
        df, {"a": "b", "b": "a", "c": "c", "d": ["d", "e"]}
    ).first()
    assert profile.minimal_keys == sorted(
        sorted(key) for key in superkeys if not any(other < key for other in superkeys)
    )
    assert profile[:5] == (
        len(tuples),
        *(max_group_size("abcd".replace(side, "")) for side in "abcd"),
    )


def test_subsets_of_non_unique_keys_are_pruned(frame, monkeypatch):
    tested_keys = []
    original_largest_groups = discovery._largest_groups
    monkeypatch.setattr(
        discovery,
        "_largest_groups",
        lambda df, candidates: tested_keys.extend(candidates)
        or original_largest_groups(df, candidates),
    )
    describe_relationship(
        frame("a int, b int, c int", TRIPLES["N:1:1", "ab ac"]),
        {side: side for side in "abc"},
    )
    assert ["".join(sorted(sides)) for sides in tested_keys] == ["ab", "ac", "bc", "a"]


@pytest.mark.parametrize("sides", ["abc", "cba"])
def test_triples_with_an_unskewed_side_are_shuffled_only_twice(spark, sides):
    df = spark.range(6000).selectExpr("id DIV 3 AS a", "id DIV 2 AS b", "id % 2 AS c")
    profile, n_shuffled = count_shuffled_rows(
        spark, lambda: describe_relationship(df, dict(zip(sides, sides))).first()
    )
    assert (profile.n_tuples, profile.max_a, profile.max_b, profile.max_c) == (
        6000,
        1,
        2,
        2,
    )
    assert [set(key) for key in profile.minimal_keys] == [set("bc")]
    assert 6000 < n_shuffled < 2.5 * 6000


@pytest.mark.parametrize(
    "crowded, dealt_by", [("", ["a"]), ("a", ["b"]), ("ab", ["c"]), ("abc", [])]
)
def test_triples_are_scanned_at_most_three_times_regardless_of_skew(
    spark, monkeypatch, crowded, dealt_by
):
    partition_keys = []
    original_spread = discovery.spread
    monkeypatch.setattr(
        discovery,
        "spread",
        lambda df, key, n_rows: partition_keys.append(key)
        or original_spread(df, key, n_rows),
    )

    # In the second half of the rows, every triple is duplicated and each skewed side holds a single hot key.
    digit_exprs = {"a": "id % 40", "b": "id DIV 40 % 40", "c": "id DIV 1600"}
    side_exprs = [
        f"if(id < 40000, {expr}, {-1 if side in crowded else 'id DIV 2'}) AS {side}"
        for side, expr in digit_exprs.items()
    ]
    df = (
        spark.range(80_000)
        .selectExpr(*side_exprs)
        .union(spark.sql("SELECT 0, NULL, 99"))
    )
    profile, n_scanned = count_scanned_rows(
        spark, lambda: describe_relationship(df, dict(zip("abc", "abc"))).first()
    )

    triples = {row for row in map(tuple, df.collect()) if None not in row}
    max_group_sizes = [
        max(Counter(row[:side] + row[side + 1 :] for row in triples).values())
        for side in range(3)
    ]
    assert profile[:4] == (len(triples), *max_group_sizes) and profile.minimal_keys == [
        list("abc")
    ]
    assert partition_keys == dealt_by
    assert n_scanned < 3 * 80_000
