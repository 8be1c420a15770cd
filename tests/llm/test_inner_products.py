"""Test the pruned top-k inner product search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from keyloom.jobs import get_equivalent_sql
from keyloom.llm.inner_products import (
    MAX_TILE_COMPONENTS,
    MIN_TILE_ROWS,
    quantise,
    tile_rows,
    top_inner_products,
)
from keyloom.llm.jobs import nearest_embeddings
from tests.comparing import as_dict, assert_matches_sql, as_multiset

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


@pytest.mark.parametrize(
    "spread, shard_rows", [(40, 300), (1, 1000)], ids=["lengths differ", "many ties"]
)
def test_pruned_search_matches_brute_force(frame, spread, shard_rows):
    rng = np.random.default_rng(spread)
    matrix = rng.integers(-1, 2, (900, 5)) * rng.integers(1, spread + 1, (900, 1))
    matrix[:20], matrix[20:25] = matrix[0], 0
    scores = matrix @ matrix.T
    expected = {
        (query, rank, neighbour, scores[query, neighbour]): 1
        for query in range(60)
        for rank, neighbour in enumerate(
            sorted(set(range(900)) - {query}, key=lambda i: (-scores[query, i], i))[:4],
            1,
        )
    }
    vectors = frame(VECTOR_SCHEMA, enumerate(matrix.tolist()))
    queries = vectors.filter("vec_id < 60").toDF("query_id", "vector")
    actual = top_inner_products(
        queries, vectors, 4, skip_own_id=True, shard_rows=shard_rows, block_rows=5
    )
    assert as_multiset(actual) == expected


def test_tile_size_scales_with_input_up_to_task_limit():
    assert tile_rows(0, 0, 200) == tile_rows(100_000, 64, 200) == MIN_TILE_ROWS
    assert tile_rows(4_000_000, 64, 200) == 20_000
    assert tile_rows(10**9, 64, 200) * 64 == MAX_TILE_COMPONENTS


def test_batched_search_of_large_block_matches_brute_force(frame):
    rng = np.random.default_rng(7)
    query_matrix = rng.integers(-9, 10, (20_000, 3))
    corpus_matrix = rng.integers(-9, 10, (40, 3))
    scores = query_matrix @ corpus_matrix.T
    queries = frame(
        "query_id bigint, vector array<bigint>", enumerate(query_matrix.tolist())
    )
    actual = top_inner_products(
        queries,
        frame(VECTOR_SCHEMA, enumerate(corpus_matrix.tolist())),
        1,
        shard_rows=15,
        block_rows=30_000,
    )
    assert as_dict(actual) == {
        query: (1, row.argmax(), row.max()) for query, row in enumerate(scores)
    }


def test_ignores_invalid_and_duplicate_rows_and_pads_short_vectors(frame):
    rows = [
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [-1]),
        (3, []),
        (4, None),
        (5, [None, 9]),
        (None, [9, 9]),
    ]
    vectors = frame(VECTOR_SCHEMA, rows).withColumns(
        dict.fromkeys(["length", "shard", "score"], lit("extra"))
    )
    queries = frame(
        "query_id int, vector array<int>", [(1, [1, 1, 1]), (1, [1, 1, 1]), (2, None)]
    )
    assert as_multiset(top_inner_products(queries, vectors, 5)) == {
        (1, 1, 1, 5): 1,
        (1, 2, 3, 0): 1,
        (1, 3, 2, -1): 1,
    }


def test_ranks_vectors_with_same_id_separately_and_raises_on_overflow(frame):
    vectors = frame(VECTOR_SCHEMA, [(1, [2]), (1, [2**40])])
    small_query, overflow_query = (
        frame("query_id int, vector array<bigint>", [(0, [component])])
        for component in (1, 2**40)
    )
    assert as_multiset(top_inner_products(small_query, vectors, 5)) == {
        (0, 1, 1, 2**40): 1,
        (0, 2, 1, 2): 1,
    }
    with pytest.raises(Exception, match="doesn't fit a bigint"):
        top_inner_products(overflow_query, vectors, 5)


def test_only_finite_vectors_are_quantised(frame):
    rows = enumerate([[0.5, -0.001], [], None, [None, 1.0], [math.nan], [-math.inf]])
    quantised = as_dict(
        frame("id int, embedding array<float>", rows).select(
            "id", quantise("embedding", 256)
        )
    )
    assert quantised == {0: (128, -1), 1: (), 2: None, 3: None, 4: None, 5: None}


def test_sample_neighbours_match_sql(spark, sample_dir):
    assert (
        assert_matches_sql(
            nearest_embeddings(spark, sample_dir),
            get_equivalent_sql(nearest_embeddings),
            sample_dir,
        )
        > 0
    )
