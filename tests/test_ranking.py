"""Tests for row positions, pagination and tie handling, checked against a sorted Python list."""

import random
from datetime import datetime

import pytest

from keyloom.operators import ranking
from keyloom.operators.ranking import (
    ascending,
    prune_to_rank_range,
    descending,
    page_with_ties,
    take_pages,
    top_k,
    top_k_with_ties,
    with_position,
)
from keyloom.plans.lineage import Snapshot
from tests.comparing import as_dict, executed_plan, values

# Already sorted by score descending with nulls last, then by id.
SCORES = [9, 9, 7, 5, 5, 5, 5, 2, None, None, None]
SCORE_ORDERING = descending("score") + ascending("id")


@pytest.fixture
def scores(frame, as_if_large):
    return frame("id int, score int", reversed(list(enumerate(SCORES, start=1))))


@pytest.fixture(params=["heap", "distributed sort"])
def either_strategy(request, monkeypatch):
    if request.param == "distributed sort":
        monkeypatch.setattr(ranking, "SHORT_PREFIX_ROWS", 0)


def test_with_position_sorts_by_code_point_with_nulls_last(frame, as_if_large):
    words = ["", " a", "B", "Z", "a", "a ", "é", "Ａ", "😀"]
    df = frame("word string", [None, *reversed(words)])
    for order, expected in (
        (ascending("word"), words),
        (descending("word"), words[::-1]),
    ):
        assert as_dict(with_position(df, order)) == {
            word: n for n, word in enumerate([*expected, None], start=1)
        }


@pytest.mark.parametrize("k", [0, 1, 3, 4, 9, 50])
def test_top_k_with_ties_keeps_ties_at_cutoff_with_same_rank(
    scores, either_strategy, k
):
    ranks = {
        row_id: SCORES.index(score) + 1 for row_id, score in enumerate(SCORES, start=1)
    }
    expected = {row_id: rank for row_id, rank in ranks.items() if rank <= k}
    assert (
        as_dict(top_k_with_ties(scores, descending("score"), k).select("id", "rank"))
        == expected
    )


def test_take_pages_ignores_ties_and_allows_overlapping_or_partial_pages(
    scores, either_strategy
):
    pages_df = take_pages(scores, SCORE_ORDERING, [(3, 2), (4, 1), (9, 5), (40, 2)])
    assert as_dict(pages_df.select("list_position", "id")) == {
        4: 4,
        5: 5,
        10: 10,
        11: 11,
    }


@pytest.mark.parametrize(
    "offset, size, expected",
    [
        (1, 1, [2]),
        (1, 3, range(2, 8)),
        (4, 1, [5, 6, 7]),
        (7, 2, range(8, 12)),
        (11, 1, []),
    ],
)
def test_page_with_ties_extends_only_end_of_page(scores, offset, size, expected):
    page_df = page_with_ties(
        scores, descending("score"), offset, size, then_by=ascending("id")
    )
    assert as_dict(page_df.select("list_position", "id")) == {
        position: position for position in expected
    }


def test_top_k_drops_ties_beyond_limit(scores):
    assert values(top_k(scores, SCORE_ORDERING, 4)) == [1, 2, 3, 4]


@pytest.mark.parametrize("offset, size", [(-1, 1), (0, 0)])
def test_take_pages_rejects_invalid_offset_or_size(scores, offset, size):
    with pytest.raises(ValueError, match="a page needs"):
        take_pages(scores, SCORE_ORDERING, [(offset, size)])


def test_deep_page_sorts_only_pruned_range_and_pushes_down_bounds(
    spark, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    snapshot = Snapshot(
        spark.range(600_000)
        .selectExpr("id * 7919 % 600000 AS id")
        .selectExpr("id DIV 7 AS score", "id")
    )
    written_dfs = []
    sort_counts = []
    original_sort = ranking.with_position
    monkeypatch.setattr(
        ranking, "Snapshot", lambda df: written_dfs.append(df) or Snapshot(df)
    )
    monkeypatch.setattr(
        ranking,
        "with_position",
        lambda df, by: sort_counts.append(df.count()) or original_sort(df, by),
    )

    page_df = page_with_ties(
        snapshot.rows, ascending("score"), 350_003, 10, then_by=ascending("id")
    )
    assert as_dict(page_df.select("list_position", "id")) == {
        index + 1: index for index in range(350_003, 350_014)
    }
    assert 0 < max(sort_counts) < 5000 and len(written_dfs) == 2
    plan = executed_plan(written_dfs[0])
    assert (
        "Exchange" not in plan
        and "GreaterThan(score," in plan
        and "LessThan(score," in plan
    )


@pytest.mark.parametrize("margin", [4, -2])
def test_range_pruning_is_exact_with_nulls_ties_and_inaccurate_sample_bounds(
    frame, monkeypatch, margin
):
    monkeypatch.setattr(ranking, "SAMPLE_ROWS", 200)
    monkeypatch.setattr(ranking, "BRACKET_MARGIN", margin)

    # Each list is already in the sort order used for its column.
    scores = [float("nan"), 1.5, -2.0, None]
    names = ["", "a", "é", None]
    times = [*(datetime(2024, 1, 1, microsecond=micros) for micros in range(30)), None]
    rng = random.Random(5)
    ranks = sorted(
        (rng.randrange(4), rng.randrange(4), rng.randrange(31)) for _ in range(1500)
    )
    rows = [
        (scores[score], names[name], times[time], [score, name, time])
        for score, name, time in ranks
    ]
    df = frame(
        "score double, name string, time timestamp_ntz, ranks array<int>",
        rng.sample(rows, len(rows)),
    )

    for offset in (700, 1495):
        page_df = take_pages(
            df, descending("score") + ascending("name", "time"), [(offset, 9)]
        )
        assert as_dict(page_df.select("list_position", "ranks")) == dict(
            enumerate(ranks[offset:][:9], start=offset + 1)
        )


def test_range_pruning_keeps_all_tied_rows_and_handles_distant_pages(spark):
    df = spark.range(60_000).selectExpr("id", "least(id, 100) AS score")
    pruned_df, n_before = prune_to_rank_range(df, ascending("score"), 30_000, 30_001)
    assert (pruned_df.count(), n_before) == (59_900, 100)
    pages_df = take_pages(df, ascending("id"), [(50_000, 1), (0, 1), (70_000, 1)])
    assert as_dict(pages_df.select("list_position", "id")) == {1: 0, 50_001: 50_000}
