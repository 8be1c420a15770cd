"""Operators for parent-child hierarchies, in which each row references at most one parent row.

Keys must be unique and non-null. Parent references may be null, point to a missing row, or form cycles.

Operators that traverse to arbitrary depth use pointer doubling: after iteration k, every row points to its 2^k-th
ancestor. A chain of a million levels takes about twenty iterations, each over one row per node, and
ancestor-descendant pairs are never materialised.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from keyloom.operators.joins import flag_matches, lookup_join
from keyloom.plans.lineage import Snapshot

# Metrics summed over each subtree: row count, non-null value count, and sum of values.
_METRIC_COLUMNS = ("size", "n_values", "total")


def with_parent(
    rows: DataFrame, key: str, parent: str, how: str = "inner", **columns: str
) -> DataFrame:
    """Add columns from each row's parent, given as ``new_name="column"``. Only a ``left`` join keeps parentless rows."""
    parents = rows.select(
        key, *(col(column).alias(name) for name, column in columns.items())
    )
    return lookup_join(rows, parents, {parent: key}, how)


def child_counts(
    rows: DataFrame, key: str, parent: str, name: str = "n_children"
) -> DataFrame:
    """Return the rows that have children, with their number of direct children."""
    return rows.join(
        rows.groupBy(col(parent).alias(key)).agg(count("*").alias(name)), key
    )


def trace_chains(rows: DataFrame, key: str, parent: str) -> DataFrame:
    """Resolve the root ancestor and depth of every row.

    Returns the key, ``chain_status``, ``top_id`` and ``chain_depth``. The status is ``complete`` if the root's parent
    is null, ``broken`` if it references a missing row, and ``loop``, with null root and depth, if the chain hits a cycle.
    """
    nodes = rows.select(col(key).alias("node"), col(parent).alias("parent"))
    has_parent = col("has_parent")
    initial_state = flag_matches(nodes, nodes, {"parent": "node"}, "has_parent").select(
        "node",
        when(has_parent, col("parent")).otherwise(col("node")).alias("reached"),
        has_parent.cast("bigint").alias("steps"),
        when(isnull("parent"), "complete").when(~has_parent, "broken").alias("status"),
    )

    # If an iteration resolves no new chains, all remaining chains lead into cycles.
    state = Snapshot(initial_state, ended=count("status"))
    prev_resolved_count = 0
    while prev_resolved_count < state.measures["ended"] < state.count:
        prev_state = state
        prev_resolved_count = state.measures["ended"]
        state = Snapshot(
            _extend_ancestor_chains(prev_state.rows), ended=count("status")
        )
        prev_state.discard()

    has_root = isnotnull("status")
    return state.rows.select(
        col("node").alias(key),
        coalesce("status", lit("loop")).alias("chain_status"),
        when(has_root, col("reached")).alias("top_id"),
        when(has_root, col("steps")).cast("int").alias("chain_depth"),
    )


def _extend_ancestor_chains(state: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the pointer, distance and status of its current ancestor."""
    ancestor_state = state.selectExpr(
        "node", "reached AS further", "steps AS more", "status AS outcome"
    )
    extended = lookup_join(
        state.filter("status IS NULL"), ancestor_state, {"reached": "node"}
    ).selectExpr(
        "node", "further AS reached", "steps + more AS steps", "outcome AS status"
    )
    return state.filter("status IS NOT NULL").unionByName(extended)


def descendant_totals(rows: DataFrame, key: str, parent: str, value: str) -> DataFrame:
    """Compute ``n_descendants`` and ``total``, the sum of their non-null values, for every row with descendants.

    Each descendant is counted once, and no row is its own descendant. For a row on a cycle, every other row that leads
    into the cycle is a descendant. Values should be integers or decimals, as the row's own value is subtracted at the end.
    """
    nodes = rows.select(
        col(key).alias("node"), col(parent).alias("ancestor"), col(value).alias("own")
    )
    state = _aggregate_subtrees(nodes)

    # Every node that leads into a cycle now points to a cycle member, which holds the cycle's minimum key.
    cycle_members = state.filter("is_ancestor").selectExpr(
        "node", "own", "lowest AS loop"
    )
    cycle_totals = (
        state.groupBy(col("ancestor").alias("node"))
        .agg(
            count("*").alias("size"),
            count("own").alias("n_values"),
            F.sum("own").alias("total"),
        )
        .join(cycle_members, "node")
        .groupBy("loop")
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    )
    member_totals = lookup_join(cycle_members, cycle_totals, "loop").drop("loop")
    subtrees = (
        state.filter("NOT is_ancestor")
        .select("node", "own", *_METRIC_COLUMNS)
        .unionByName(member_totals)
    )

    has_descendant_values = col("n_values") > isnotnull("own").cast("bigint")
    return subtrees.filter("size > 1").select(
        col("node").alias(key),
        (col("size") - 1).alias("n_descendants"),
        when(has_descendant_values, col("total") - coalesce("own", lit(0))).alias(
            "total"
        ),
    )


def _aggregate_subtrees(nodes: DataFrame) -> DataFrame:
    """Run pointer doubling until the metrics of every node not on a cycle cover its whole subtree, itself included.

    The set of nodes that are still some node's 2^k-th ancestor shrinks with every iteration until only cycle
    members remain. Their ``lowest`` converges once the minimum key has propagated around the whole cycle.
    """
    rows = nodes.selectExpr(
        "*",
        "node AS lowest",
        "1L AS size",
        "bigint(own IS NOT NULL) AS n_values",
        "own AS total",
    )
    prev_state = None
    while True:
        state = Snapshot(
            _run_doubling_step(rows),
            ancestors=count_if("is_ancestor"),
            lowered=count_if(col("is_ancestor") & col("lowered")),
        )
        n_ancestors = state.measures["ancestors"]
        only_cycles_remain = (
            prev_state is not None and n_ancestors == prev_state.measures["ancestors"]
        )
        if prev_state is not None:
            prev_state.discard()
        if n_ancestors == 0 or (only_cycles_remain and state.measures["lowered"] == 0):
            return state.rows
        prev_state, rows = state, state.rows


def _run_doubling_step(state: DataFrame) -> DataFrame:
    """Add each node's metrics to its current ancestor, then advance its pointer to that ancestor's ancestor."""
    descendant_metrics = (
        state.filter("ancestor IS NOT NULL")
        .groupBy(col("ancestor").alias("node"))
        .agg(*(F.sum(name).alias(f"{name}_below") for name in _METRIC_COLUMNS))
    )
    ancestor_state = state.selectExpr(
        "node", "ancestor AS further", "lowest AS lowest_ahead"
    )
    return lookup_join(
        state.join(descendant_metrics, "node", "left"),
        ancestor_state,
        {"ancestor": "node"},
        "left",
    ).selectExpr(
        "node",
        "own",
        "further AS ancestor",
        "least(lowest, lowest_ahead) AS lowest",
        "lowest_ahead < lowest AS lowered",
        "size_below IS NOT NULL AS is_ancestor",
        "size + coalesce(size_below, 0) AS size",
        "n_values + coalesce(n_values_below, 0) AS n_values",
        "coalesce(total, 0) + coalesce(total_below, 0) AS total",
    )
