"""Row numbering, pagination and top-k with ties. Nulls sort last in both directions; strings sort by code point.

Pagination avoids a full table sort: rows are first pruned to a range between two quantiles, and only that is sorted.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    from_json,
    lit,
    row_number,
    struct,
    to_json,
)

from keyloom.functions.logic import any_of, is_true
from keyloom.operators.joins import lookup_join, union_all
from keyloom.plans.lineage import Snapshot
from keyloom.plans.skew import shuffle_partitions
from keyloom.plans.slices import (
    INDEX_IN_SLICE,
    aggregate_preceding_slices,
    index_in_partition,
    sort_into_slices,
)

POSITION = "list_position"

# Up to this k, top-k is computed per partition and then merged; a larger k uses a distributed sort.
SHORT_PREFIX_ROWS = 10_000

# Per-partition results are merged in two stages, so the final task never receives more rows than this.
_MAX_FINAL_MERGE_ROWS = 1_000_000

# Target sample size for quantile estimation, and the margin around the requested positions in standard deviations.
SAMPLE_ROWS = 10_000
BRACKET_MARGIN = 4

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class SortKey:
    """A column name and its sort direction."""

    name: str
    descending: bool = False

    def column(self) -> Column:
        """Return the sort expression, with nulls last."""
        return (
            desc_nulls_last(self.name) if self.descending else asc_nulls_last(self.name)
        )


SortOrder = Sequence[SortKey]


def ascending(*names: str) -> list[SortKey]:
    """Return ascending sort keys for the given columns. Combine sort orders with ``+``."""
    return [SortKey(name) for name in names]


def descending(*names: str) -> list[SortKey]:
    """Return descending sort keys for the given columns. Combine sort orders with ``+``."""
    return [SortKey(name, descending=True) for name in names]


def sort_columns(order: SortOrder) -> list[Column]:
    """Convert a sort order to column expressions for ``orderBy``."""
    return [key.column() for key in order]


def with_position(rows: DataFrame, order: SortOrder, name: str = POSITION) -> DataFrame:
    """Add a global 1-based row number, computed in parallel. Tied rows get consecutive numbers."""
    sliced_df = sort_into_slices(rows, sort_columns(order))
    slice_start = aggregate_preceding_slices(sliced_df, count("*"), operator.add, 1)
    return sliced_df.select(
        *rows.columns, (slice_start + col(INDEX_IN_SLICE)).alias(name)
    )


def prune_to_rank_range(
    rows: DataFrame, order: SortOrder, first: int, last: int
) -> tuple[DataFrame, int]:
    """Return a small superset of positions ``first`` to ``last``, with all ties, and the count of rows before it.

    The rows are not shuffled. Each pass estimates two bounds from sample quantiles, materializes the rows between them
    and counts the rows below. The counts validate the bounds, which are widened and retried on a miss, so the result is
    exact for any sample. Each pass keeps about 5% of the rows or less. The first pass scans ``rows`` up to four times,
    with the bounds pushed down to the scan.
    """
    n_rows = rows.count()
    n_before = 0
    margin = BRACKET_MARGIN
    while n_rows > max(SAMPLE_ROWS, 4 * (last - first + 1)):
        low, high = _estimate_bounds(
            rows, order, first - n_before, last - n_before, SAMPLE_ROWS / n_rows, margin
        )
        low_cond = _is_within_bound(order, low, is_upper=False)
        high_cond = _is_within_bound(order, high, is_upper=True)
        n_skipped = n_before + (
            0 if low is None else rows.filter(~is_true(low_cond)).count()
        )
        in_range = Snapshot(rows.filter(low_cond & high_cond))
        if n_skipped >= first or (
            high is not None and n_skipped + in_range.count < last
        ):
            in_range.discard()
            margin = 2 * abs(margin) + 1
        elif 2 * in_range.count > n_rows:
            # Stop pruning: no bound can separate tied rows.
            return in_range.rows, n_skipped
        else:
            rows = in_range.rows
            n_rows = in_range.count
            n_before = n_skipped
    return rows, n_before


def top_k(rows: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows with their :data:`POSITION`. End ``order`` with a unique key to break ties."""
    if k < 0:
        raise ValueError(f"cannot take {k} rows")
    if k > SHORT_PREFIX_ROWS:
        return with_position(prune_to_rank_range(rows, order, 1, k)[0], order).filter(
            col(POSITION) <= k
        )
    sort_cols = sort_columns(order)
    position = row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
    candidates_df = rows.sortWithinPartitions(*sort_cols).filter(
        index_in_partition() < k
    )
    n_merge_partitions = min(
        shuffle_partitions(rows.sparkSession), _MAX_FINAL_MERGE_ROWS // max(k, 1)
    )
    return (
        candidates_df.repartition(n_merge_partitions)
        .orderBy(*sort_cols)
        .limit(k)
        .withColumn(POSITION, position)
    )


def top_k_with_ties(
    rows: DataFrame, order: SortOrder, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows plus all rows tied with the last one. Ties share a rank, as in SQL ``RANK``.

    Only the sort key values of the first ``k`` rows are ranked. A lookup join then selects the matching
    rows, of which there may be any number.
    """
    key_cols = [key.name for key in order]
    ranks_df = (
        top_k(rows.select(*key_cols), order, k)
        .groupBy(*key_cols)
        .agg(F.min(POSITION).alias(rank))
    )
    return lookup_join(rows, ranks_df, key_cols, null_safe=True)


def take_pages(
    rows: DataFrame, order: SortOrder, pages: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return the rows of one or more pages, each given as (offset, size), with their :data:`POSITION`.

    Nearby pages share a single :func:`prune_to_rank_range` call.
    """
    spans: list[list[int]] = []
    for offset, size in sorted(pages):
        _validate_page(offset, size)
        if not spans or offset > spans[-1][1] + SHORT_PREFIX_ROWS:
            spans.append([offset + 1, offset])
        spans[-1][1] = max(spans[-1][1], offset + size)

    def rank_span(first: int, last: int) -> DataFrame:
        pruned_df, n_before = prune_to_rank_range(rows, order, first, last)
        return top_k(pruned_df, order, last - n_before).withColumn(
            POSITION, col(POSITION) + n_before
        )

    is_requested = any_of(
        col(POSITION).between(offset + 1, offset + size) for offset, size in pages
    )
    return union_all(
        rank_span(*span).filter(col(POSITION) >= span[0]) for span in spans
    ).filter(is_requested)


def page_with_ties(
    rows: DataFrame, order: SortOrder, offset: int, size: int, then_by: SortOrder = ()
) -> DataFrame:
    """Return one page plus all later rows tied with its last row, with their :data:`POSITION`.

    Only ``order`` defines ties. ``then_by`` sorts tied rows, and so determines which ones the offset skips.
    """
    _validate_page(offset, size)
    pruned_df, n_before = prune_to_rank_range(rows, order, offset + 1, offset + size)
    top_df = top_k_with_ties(pruned_df, order, offset + size - n_before, "_rank").drop(
        "_rank"
    )
    numbered_df = with_position(top_df, [*order, *then_by]).withColumn(
        POSITION, col(POSITION) + n_before
    )
    return numbered_df.filter(col(POSITION) > offset)


def _estimate_bounds(
    rows: DataFrame,
    order: SortOrder,
    first: int,
    last: int,
    fraction: float,
    margin: float,
) -> list[Column | None]:
    """Return lower and upper bounds, as constant structs, that very likely enclose the positions. None is unbounded."""
    low_index = (
        math.floor(first * fraction - margin * math.sqrt(first * fraction + 1)) - 1
    )
    high_index = math.ceil(last * fraction + margin * math.sqrt(last * fraction + 1))
    sample_df = rows.select(*dict.fromkeys(key.name for key in order)).sample(
        fraction, seed=0
    )
    head_df = sample_df.orderBy(*sort_columns(order)).limit(
        min(max(high_index, 0) + 1, 2 * SAMPLE_ROWS)
    )
    json_rows = [
        json_row
        for (json_row,) in head_df.select(
            to_json(struct("*"), _LOSSLESS_JSON_OPTIONS)
        ).collect()
    ]
    return [
        (
            from_json(lit(json_rows[i]), sample_df.schema, _LOSSLESS_JSON_OPTIONS)
            if 0 <= i < len(json_rows)
            else None
        )
        for i in (min(low_index, len(json_rows) - 1), high_index)
    ]


def _is_within_bound(order: SortOrder, bound: Column | None, is_upper: bool) -> Column:
    """Build a predicate for rows within an inclusive bound, using comparisons that can be pushed down to Parquet."""
    predicate = lit(True)
    for key in reversed(order if bound is not None else []):
        value, limit = col(key.name), bound[key.name]
        earlier, later = (value, limit) if is_upper else (limit, value)
        in_order = earlier > later if key.descending else earlier < later
        predicate = (
            in_order
            | (earlier.isNotNull() & later.isNull())
            | (value.eqNullSafe(limit) & predicate)
        )
    return predicate


def _validate_page(offset: int, size: int) -> None:
    if offset < 0 or size < 1:
        raise ValueError(
            f"a page needs an offset from 0 and a size from 1, not {offset} and {size}"
        )
