"""Test the graph operators against a breadth-first search in plain Python."""

import random

import pytest

from keyloom.operators import graph
from keyloom.operators.graph import (
    connected_components,
    with_edge_roles,
    hops_from,
    transitive_closure,
)
from keyloom.plans.lineage import Snapshot, scratch_folder
from tests.comparing import as_dict, as_multiset

EDGE_SCHEMA = "src bigint, dst bigint"


def random_edges(seed: int, nodes: int, edges: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(edges)]


GRAPHS = {
    "no edges": [],
    "loops and repeats": [(0, 0), (0, 1), (0, 1), (1, 0), (5, 5)],
    "ring with a shortcut": [*((node, (node + 1) % 14) for node in range(14)), (4, 11)],
    "paths with one-way steps": [
        (0, 7),
        (7, 0),
        (7, 8),
        (8, 9),
        (9, 8),
        (10, 9),
        (2, 3),
        (3, 4),
        (4, 3),
        (4, 2),
    ],
    "sparse": random_edges(3, nodes=45, edges=55),
    "bushy": random_edges(4, nodes=45, edges=200),
}


def reference_distances(sources, edges: list[tuple], first: int = 0) -> dict:
    distances, frontier = {}, set(sources)
    while frontier:
        distances |= dict.fromkeys(frontier, first)
        frontier, first = {
            dst for src, dst in edges if src in frontier
        } - distances.keys(), first + 1
    return distances


@pytest.mark.parametrize("passes_per_leap", [2, 100])
@pytest.mark.parametrize("name", GRAPHS)
def test_hops_match_bfs_with_and_without_shortcutting(frame, name, passes_per_leap):
    distances = hops_from(
        frame("node bigint", [0, 0, 2]),
        frame(EDGE_SCHEMA, GRAPHS[name]),
        passes_per_leap,
    )
    assert as_dict(distances) == reference_distances([0, 2], GRAPHS[name])


@pytest.fixture
def writes(monkeypatch) -> list:
    """Return a list that records one entry per snapshot written."""
    calls, original_init = [], Snapshot.__init__
    monkeypatch.setattr(
        Snapshot,
        "__init__",
        lambda *args, **kwargs: calls.append(original_init(*args, **kwargs)),
    )
    return calls


def test_only_edges_of_non_branching_paths_are_traced(frame, monkeypatch):
    edge_counts = []
    original_trace = graph.trace_chains
    monkeypatch.setattr(
        graph,
        "trace_chains",
        lambda df, *args: edge_counts.append(df.count()) or original_trace(df, *args),
    )
    edges = [
        *((src, dst) for src in range(10) for dst in range(10)),
        (9, 10),
        (10, 11),
        (11, 12),
    ]
    assert as_dict(
        hops_from(frame("node bigint", [0]), frame(EDGE_SCHEMA, edges))
    ) == reference_distances([0], edges)
    assert edge_counts == [3]


@pytest.mark.parametrize("two_way, start", [(False, 0), (True, 0), (True, 2000)])
def test_long_chain_writes_few_snapshots_and_cleans_up_intermediates(
    spark, frame, writes, two_way, start
):
    chain = spark.range(2000).selectExpr("id AS src", "id + 1 AS dst")
    edges = chain.union(chain.select("dst", "src")) if two_way else chain
    initial_tables = set(scratch_folder(spark).names_in(""))
    assert as_dict(hops_from(frame("node bigint", [start]), edges)) == {
        node: abs(node - start) for node in range(2001)
    }
    assert (
        len(writes) <= 20
        and len(set(scratch_folder(spark).names_in("")) - initial_tables) == 1
    )


def test_deep_tree_is_traversed_in_one_shortcutting_step(spark, frame, writes):
    tree_edges = spark.range(300).selectExpr(
        "id AS src", "explode(array(id + 1, -id - 1)) AS dst"
    )
    assert as_dict(hops_from(frame("node bigint", [0]), tree_edges, 3)) == {
        node: abs(node) for node in range(-300, 301)
    }
    assert len(writes) <= 22


@pytest.mark.parametrize("name", GRAPHS)
def test_transitive_closure(frame, name):
    edges = GRAPHS[name]
    expected = {
        (start, end, hops): 1
        for start in {src for src, _ in edges}
        for end, hops in reference_distances(
            [dst for src, dst in edges if src == start], edges, first=1
        ).items()
    }
    assert (
        as_multiset(transitive_closure(frame(EDGE_SCHEMA, [*edges, (0, None)])))
        == expected
    )


@pytest.mark.parametrize("name", GRAPHS)
def test_components_ignore_direction_and_dangling_edges(frame, name):
    nodes = range(40)
    undirected_edges = [
        edge
        for src, dst in GRAPHS[name]
        if src in nodes and dst in nodes
        for edge in ((src, dst), (dst, src))
    ]
    expected = {
        node: (
            min(component := reference_distances([node], undirected_edges)),
            len(component),
        )
        for node in nodes
    }
    assert (
        as_dict(
            connected_components(
                frame("node bigint", nodes), frame(EDGE_SCHEMA, GRAPHS[name])
            )
        )
        == expected
    )


def test_long_chain_is_one_component(spark):
    chain = spark.range(1999).selectExpr("id AS src", "id + 1 AS dst")
    components = connected_components(spark.range(2000).toDF("node"), chain)
    assert as_multiset(components.select("component", "size")) == {(0, 2000): 2000}


def test_edge_roles(frame):
    roles = with_edge_roles(
        frame("node bigint", range(4)), frame(EDGE_SCHEMA, [(0, 1), (0, 9), (2, 2)])
    )
    assert as_dict(roles) == {
        0: (True, False),
        1: (False, True),
        2: (True, True),
        3: (False, False),
    }
