"""Exact top-k maximum inner product search, pruned by norms and rotated partial products (Li et al., 2017).

Vectors are sorted by descending norm and partitioned into shards, and queries are partitioned into blocks. Each task
searches one cell, a (block, shard) pair, and stops early once the Cauchy-Schwarz bound ``|q| |v|`` falls below every
query's threshold, its k-th best score so far. Until then, it computes each product only over the shard's leading
singular directions and bounds the remainder by the two residual norms. Candidates that can still reach the threshold
are scored exactly in integer arithmetic.

The shard with the largest norms is searched first. Its scores are used to prune the other shards, and a block is never
sent to a shard whose norms are all too small. Neither queries nor vectors are broadcast, so both can be arbitrarily
large. Each shard is shuffled once per block and each block once per shard, so their sizes scale with the input as far
as memory allows.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    transform,
    try_divide,
    when,
    xxhash64,
)

from keyloom.functions.columns import ColumnOrName
from keyloom.operators.joins import lookup_join
from keyloom.operators.ranking import ascending, descending, with_position
from keyloom.plans.lineage import Snapshot, leaves_only_result
from keyloom.plans.skew import shuffle_partitions

# Size limits for a tile (a shard or block). The minimum row count takes precedence over the component limit.
MIN_TILE_ROWS = 8192
MAX_TILE_COMPONENTS = 1 << 21

_QUERY_BATCH_SIZE = 8192
_VECTOR_BATCH_SIZE = 256
_MAX_BATCH_COMPONENTS = 1 << 20

# Keep enough leading singular directions to cover this fraction of the sum of the singular values.
_SINGULAR_VALUE_FRACTION = 0.8

# Upper bounds are padded by this fraction of ``|q| |v|``, which far exceeds any floating-point rounding error.
_BOUND_TOLERANCE = 1e-9


def quantise(vector: ColumnOrName, scale: float) -> Column:
    """Quantise each component to ``floor(scale * x)``. Return null if any component is null, NaN or infinite."""
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    return when(
        is_finite,
        transform(vector, lambda component: floor(component.cast("double") * scale)),
    )


def tile_rows(n_rows: int, n_dims: int, n_tasks: int) -> int:
    """Return the number of rows per shard or block: as many as fit in a task without leaving other tasks idle."""
    return max(
        MIN_TILE_ROWS, min(n_rows // n_tasks, MAX_TILE_COMPONENTS // max(n_dims, 1))
    )


@leaves_only_result
def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    shard_rows: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Return up to ``k`` vectors per query, ranked by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` must have a ``query_id``, ``vectors`` a ``vec_id``, and both an integer array ``vector``; other columns
    are ignored. Ties go to the smaller ``vec_id``. ``skip_own_id`` excludes the vector with the same id as the query.
    Shard and block sizes default to :func:`tile_rows` and don't affect the result.

    Rows with a null id, vector or component are dropped, and duplicate rows count once. Different vectors with the
    same ``vec_id`` are ranked separately. Shorter and empty vectors are zero-padded. If either input is empty, so is
    the result. A score that overflows ``bigint`` raises an error.
    """
    if any(size is not None and size < 1 for size in (k, shard_rows, block_rows)):
        raise ValueError("k and the sizes of shards and blocks must be at least 1")
    max_dims = coalesce(F.max(F.size("vector")), lit(0))
    valid_queries = Snapshot(_filter_valid_vectors(queries, "query_id"), width=max_dims)

    # Identical vectors tie for every query, so only the first k + 1 duplicates can ever be returned.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = (
        _filter_valid_vectors(vectors, "vec_id")
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )
    sorted_vectors = with_position(
        candidates, descending("length") + ascending("vec_id"), "position"
    )

    n_vectors, n_dims = sorted_vectors.agg(count("*"), max_dims).first()
    n_dims = max(n_dims, valid_queries.measures["width"])
    n_tasks = shuffle_partitions(vectors.sparkSession)
    shard_rows = shard_rows or tile_rows(n_vectors, n_dims, n_tasks)
    block_rows = block_rows or tile_rows(valid_queries.count, n_dims, n_tasks)
    blocks = valid_queries.rows.withColumn(
        "block", pmod(xxhash64("query_id"), lit(valid_queries.count // block_rows + 1))
    )
    shards = sorted_vectors.withColumn(
        "shard", expr(f"(position - 1) DIV {shard_rows}")
    )

    def search_cells(queries_with_thresholds: DataFrame, cells: DataFrame) -> DataFrame:
        cells = Snapshot(cells).rows
        query_groups = lookup_join(queries_with_thresholds, cells, "block").groupBy(
            "block", "shard"
        )
        vector_groups = lookup_join(
            shards, cells.withColumnRenamed("block", "for_block"), "shard"
        ).groupBy("for_block", "shard")
        return query_groups.cogroup(vector_groups).applyInArrow(
            lambda block, shard: _search_cell(block, shard, k, skip_own_id),
            "query_id bigint, vec_id bigint, score bigint",
        )

    initial_cells = blocks.selectExpr("block", "0L AS shard").distinct()
    initial_hits = Snapshot(
        _select_top_k(
            search_cells(blocks.withColumn("floor", lit(-math.inf)), initial_cells), k
        )
    ).rows
    thresholds = initial_hits.filter(col("rank") == k).selectExpr(
        "query_id", "double(score) AS floor"
    )
    queries_with_thresholds = Snapshot(
        blocks.join(thresholds, "query_id", "left").fillna(-math.inf, "floor")
    ).rows
    remaining_hits = search_cells(
        queries_with_thresholds, _find_candidate_cells(queries_with_thresholds, shards)
    )
    return _select_top_k(initial_hits.drop("rank").union(remaining_hits), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Drop duplicates and rows with a null id, vector or component, and add the L2 norm as ``length``."""
    return (
        df.select(col(id_column).cast("bigint"), col("vector").cast("array<bigint>"))
        .filter(isnotnull(id_column) & forall("vector", isnotnull))
        .distinct()
        .withColumn(
            "length",
            expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"),
        )
    )


def _find_candidate_cells(queries: DataFrame, shards: DataFrame) -> DataFrame:
    """Pair each block with the shards after the first whose maximum norm could reach one of its query thresholds."""
    max_norms = Snapshot(shards.groupBy("shard").agg(F.max("length").alias("longest")))
    required_norm = when(col("floor") > 0, try_divide("floor", "length")).otherwise(0.0)
    required_norms = queries.groupBy("block").agg(F.min(required_norm).alias("needed"))
    cells = required_norms.selectExpr(
        "*", f"explode(sequence(1L, {max(max_norms.count - 1, 1)}L)) AS shard"
    )
    is_candidate = col("longest") * (1 + _BOUND_TOLERANCE) >= col("needed")
    return (
        cells.join(max_norms.rows, "shard")
        .filter(is_candidate)
        .select("block", "shard")
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)


class _Tile(NamedTuple):
    """A block or shard as NumPy arrays, including the ``terms`` from :func:`_compute_bound_terms`."""

    ids: np.ndarray
    lengths: np.ndarray
    vectors: np.ndarray
    terms: np.ndarray


def _search_cell(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return the top ``k`` hits in a shard for each query in a block, among those at or above the query's threshold."""
    shard = shard.sort_by([("length", "descending")])
    queries, vectors = _to_matrices(block["vector"], shard["vector"])
    directions = _compute_principal_directions(vectors)
    query_tile, vector_tile = (
        _Tile(
            table[id_column].to_numpy(),
            table["length"].to_numpy(),
            matrix,
            _compute_bound_terms(matrix, directions),
        )
        for table, id_column, matrix in (
            (block, "query_id", queries),
            (shard, "vec_id", vectors),
        )
    )
    thresholds = block["floor"].to_numpy().copy()
    hits = [np.empty((3, 0), np.int64)]
    for start in range(0, len(thresholds), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        hits.append(
            _scan_shard(
                _Tile(*(array[batch] for array in query_tile)),
                thresholds[batch],
                vector_tile,
                k,
                skip_own_id,
            )
        )
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(hits))))


def _scan_shard(
    query_tile: _Tile,
    thresholds: np.ndarray,
    vector_tile: _Tile,
    k: int,
    skip_own_id: bool,
) -> np.ndarray:
    """Scan a shard, updating ``thresholds`` in place. Return a 3 x n array of query ids, vector ids and scores."""
    hits = np.empty((3, 0), np.int64)
    for start in range(0, len(vector_tile.ids), _VECTOR_BATCH_SIZE):
        active_queries = np.flatnonzero(
            query_tile.lengths * vector_tile.lengths[start] * (1 + _BOUND_TOLERANCE)
            >= thresholds
        )
        if not len(active_queries):
            break
        upper_bounds = (
            query_tile.terms[active_queries]
            @ vector_tile.terms[start : start + _VECTOR_BATCH_SIZE].T
        )
        query_idx, vector_idx = np.nonzero(
            upper_bounds >= thresholds[active_queries, None]
        )
        query_idx = active_queries[query_idx]
        vector_idx = vector_idx + start
        if skip_own_id:
            ids_differ = query_tile.ids[query_idx] != vector_tile.ids[vector_idx]
            query_idx = query_idx[ids_differ]
            vector_idx = vector_idx[ids_differ]
        scores = _compute_exact_scores(
            query_tile.vectors, vector_tile.vectors, query_idx, vector_idx
        )

        hits = np.hstack(
            [
                hits,
                np.stack([query_idx, vector_tile.ids[vector_idx], scores])[
                    :, scores >= thresholds[query_idx]
                ],
            ]
        )
        hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) + 1
        thresholds[hits[0, ranks == k]] = hits[2, ranks == k]
        hits = hits[:, ranks <= k]
    return np.stack([query_tile.ids[hits[0]], hits[1], hits[2]])


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert Arrow list columns to matrices, zero-padded to the same width."""
    sizes = [pc.list_value_length(column).to_numpy() for column in columns]
    n_dims = max(size.max(initial=1) for size in sizes)
    matrices = [np.zeros((len(size), n_dims), np.int64) for size in sizes]
    for matrix, size, column in zip(matrices, sizes, columns):
        matrix[np.arange(n_dims) < size[:, None]] = pc.list_flatten(column).to_numpy()
    return matrices


def _compute_principal_directions(vectors: np.ndarray) -> np.ndarray:
    _, singular_values, directions = np.linalg.svd(
        vectors.astype(float), full_matrices=False
    )
    return directions[
        : np.searchsorted(
            np.cumsum(singular_values), _SINGULAR_VALUE_FRACTION * singular_values.sum()
        )
        + 1
    ]


def _compute_bound_terms(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return rows whose inner product is an upper bound: partial product + product of residual norms + tolerance."""
    projected = vectors @ directions.T
    residual_norms = np.linalg.norm(vectors - projected @ directions, axis=1)
    return np.column_stack(
        [
            projected,
            residual_norms,
            math.sqrt(_BOUND_TOLERANCE) * np.linalg.norm(vectors, axis=1),
        ]
    )


def _compute_exact_scores(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(query_idx), np.int64)
    batch_size = max(_MAX_BATCH_COMPONENTS // queries.shape[1], 1)
    for start in range(0, len(query_idx), batch_size):
        pairs = (
            queries[query_idx[start : start + batch_size]],
            vectors[vector_idx[start : start + batch_size]],
        )
        if np.abs(np.einsum("ij,ij->i", *pairs, dtype=float)).max() >= 2.0**63:
            raise OverflowError("an inner product doesn't fit a bigint")
        scores[start : start + batch_size] = np.einsum("ij,ij->i", *pairs)
    return scores
