"""Discover the candidate keys of an n-ary relationship from its data.

A set of sides is a key if it uniquely identifies each distinct tuple. Every superset of a key is also a key, so the
search runs from the largest sets down and only tests those whose supersets all passed. The deduplication shuffle
partitions by a side without hot keys, if there is one, which also yields the group sizes for the largest sets that
contain that side. The remaining sets of each size are tested in a single grouping sets aggregation, with partial
aggregation in each task before the shuffle.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from keyloom.functions.columns import Key, get_key_columns
from keyloom.functions.logic import any_null
from keyloom.plans.lineage import Snapshot, snapshot_scope
from keyloom.plans.sizing import spread
from keyloom.plans.skew import MIN_HOT_KEY_ROWS, has_hot_key, shuffle_partitions

Sides = frozenset[str]

# Large enough to sample about 30 rows of the smallest hot key.
_PROBE_SAMPLE_FRACTION = 30 / MIN_HOT_KEY_ROWS


def describe_relationship(rows: DataFrame, sides: Mapping[str, Key]) -> DataFrame:
    """Return a one-row profile of the distinct tuples that contain no nulls. Each named side has one or more columns.

    ``n_tuples`` is the tuple count, and ``max_<side>`` is the maximum number of values of that side per combination of
    the other sides. ``kind``, such as ``N:N:1``, has an N for each side whose maximum exceeds 1. ``minimal_keys`` is
    the sorted list of keys that contain no smaller key, each as a list of sides. If there are no tuples, all counts
    are 0 and each side is a key.

    The input is read twice, so materialize it first if it is expensive to compute.
    """
    if len(sides) < 2:
        raise ValueError("a relationship has at least two sides")
    all_sides = frozenset(sides)
    non_null_df = rows.filter(
        ~any_null([name for key in sides.values() for name in get_key_columns(key)])
    )
    with snapshot_scope():
        tuples = _deduplicate_tuples(
            non_null_df.select(*(_pack_key_columns(*side) for side in sides.items()))
        )
        max_group_sizes, keys = {}, {all_sides}
        for size in range(len(sides) - 1, 0, -1):
            subsets = map(frozenset, combinations(sides, size))
            candidates = [
                subset
                for subset in subsets
                if all(subset | {side} in keys for side in all_sides - subset)
            ]
            max_group_sizes |= _largest_groups(tuples, candidates)
            keys.update(subset for subset in candidates if max_group_sizes[subset] <= 1)

    max_per_side = {side: max_group_sizes[all_sides - {side}] for side in sides}
    minimal_keys = sorted(
        [side for side in sides if side in key]
        for key in keys
        if not any(other < key for other in keys)
    )
    return rows.sparkSession.range(1, numPartitions=1).select(
        lit(tuples.count).cast("bigint").alias("n_tuples"),
        *(
            lit(count).cast("bigint").alias(f"max_{side}")
            for side, count in max_per_side.items()
        ),
        lit(
            ":".join("N" if count > 1 else "1" for count in max_per_side.values())
        ).alias("kind"),
        lit(minimal_keys).alias("minimal_keys"),
    )


def _pack_key_columns(side: str, key: Key) -> Column:
    names = get_key_columns(key)
    return (col(names[0]) if len(names) == 1 else struct(*names)).alias(side)


def _size_column_name(sides: Sides) -> str:
    return f"_size_{sorted(sides)}"


def _deduplicate_tuples(rows: DataFrame) -> Snapshot:
    """Return a snapshot of the distinct tuples.

    Its measures are the maximum group sizes of the sets that omit one side and can be grouped within a partition.
    A single sample determines which side to partition by and how many partitions to use. Neither affects the result.
    """
    sides = rows.columns
    sample = Snapshot(rows.sample(_PROBE_SAMPLE_FRACTION, seed=0))
    estimated_rows = round(sample.count / _PROBE_SAMPLE_FRACTION)
    hot_key_threshold = max(
        MIN_HOT_KEY_ROWS, estimated_rows // shuffle_partitions(rows.sparkSession)
    )
    sample_threshold = round(hot_key_threshold * _PROBE_SAMPLE_FRACTION)
    partition_side = next(
        (
            side
            for side in sides
            if not has_hot_key(sample.rows, side, sample_threshold)
        ),
        None,
    )
    if partition_side is None:
        return Snapshot(rows.distinct())
    local_subsets = [
        subset
        for subset in combinations(sides, len(sides) - 1)
        if partition_side in subset
    ]
    sizes = {
        _size_column_name(frozenset(subset)): F.count("*").over(
            Window.partitionBy(*subset)
        )
        for subset in local_subsets
    }
    tuples = spread(rows, partition_side, estimated_rows).distinct().withColumns(sizes)
    return Snapshot(tuples, **{name: F.max(name) for name in sizes})


def _largest_groups(tuples: Snapshot, candidates: Sequence[Sides]) -> dict[Sides, int]:
    """Return the maximum group size for each set of sides. Only one value per set is collected to the driver."""
    precomputed = [
        subset for subset in candidates if _size_column_name(subset) in tuples.measures
    ]
    sizes = {
        subset: tuples.measures[_size_column_name(subset)] or 0
        for subset in precomputed
    }
    return sizes | _compute_max_group_sizes(
        tuples.rows, [subset for subset in candidates if subset not in sizes]
    )


def _compute_max_group_sizes(
    tuples: DataFrame, candidates: Sequence[Sides]
) -> dict[Sides, int]:
    if not candidates:
        return {}
    columns = sorted(frozenset().union(*candidates))
    groups_df = tuples.groupingSets(
        [sorted(subset) for subset in candidates], *columns
    ).agg(F.count("*").alias("_size"))

    # The tuples contain no nulls, so a group's non-null columns identify its grouping set.
    max_rows = groups_df.groupBy(*map(isnotnull, columns)).agg(F.max("_size")).collect()
    sizes = {
        frozenset(side for side, is_grouped in zip(columns, flags) if is_grouped): size
        for *flags, size in max_rows
    }
    return {subset: sizes.get(subset, 0) for subset in candidates}
