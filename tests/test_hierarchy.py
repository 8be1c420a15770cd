"""Tests for ancestor chains and subtree totals, checked against a plain Python traversal."""

import random

import pytest

from keyloom.operators import hierarchy
from keyloom.operators.hierarchy import (
    child_counts,
    descendant_totals,
    trace_chains,
    with_parent,
)
from keyloom.plans.lineage import Snapshot
from tests.comparing import as_dict


def random_parents(seed: int) -> dict:
    rng = random.Random(seed)
    return {
        node: rng.choice([None, 999, *rng.choices(range(80), k=30)])
        for node in range(80)
    }


HIERARCHIES = {
    "only tops": {1: None, 2: 7},
    "only a loop of one": {1: 1},
    "chain that ends on a power of two": {
        node: node - 1 if node else None for node in range(17)
    },
    "long loop with a short tail": {
        **{node: (node + 1) % 21 for node in range(21)},
        30: 4,
    },
    "short loop with a long tail": {**{node: node + 1 for node in range(22)}, 22: 20},
    "two loops that doubling splits": {0: 1, 1: 2, 2: 3, 3: 0, 4: 5, 5: 4, 6: 5},
    "random": random_parents(1),
}


def ancestor_path(node, parents: dict) -> list:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_trace_chains(frame, shape):
    parents, expected = HIERARCHIES[shape], {}
    for node in parents:
        *path_to_root, root = ancestor_path(node, parents)
        status = "complete" if parents[root] is None else "broken"
        expected[node] = (
            ("loop", None, None)
            if parents[root] in parents
            else (status, root, len(path_to_root))
        )
    assert (
        as_dict(trace_chains(frame("id int, up int", parents.items()), "id", "up"))
        == expected
    )


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_descendant_totals(frame, shape):
    parents, expected = HIERARCHIES[shape], {}
    pay = {node: node - 7 if node % 3 else None for node in parents}
    for node in parents:
        if descendants := [
            other for other in parents if node in ancestor_path(other, parents)[1:]
        ]:
            non_null_pay = [
                pay[other] for other in descendants if pay[other] is not None
            ]
            expected[node] = (
                len(descendants),
                sum(non_null_pay) if non_null_pay else None,
            )
    df = frame(
        "id int, up int, pay int",
        [(node, parents[node], pay[node]) for node in parents],
    )
    assert as_dict(descendant_totals(df, "id", "up", "pay")) == expected


def test_iteration_count_is_logarithmic_in_depth(spark, monkeypatch):
    snapshot_calls = []
    monkeypatch.setattr(
        hierarchy,
        "Snapshot",
        lambda df, **metrics: snapshot_calls.append(1) or Snapshot(df, **metrics),
    )
    chain_df = spark.range(3000).selectExpr(
        "id", "nullif(id - 1, -1) AS up", "1 AS pay"
    )
    assert as_dict(trace_chains(chain_df, "id", "up"))[2999] == ("complete", 0, 2999)
    assert as_dict(descendant_totals(chain_df, "id", "up", "pay"))[0] == (2999, 2999)
    assert len(snapshot_calls) <= 2 * 14


def test_direct_parents_and_children(frame):
    df = frame(
        "id int, up int, name string",
        [(1, 1, "a"), (2, 1, "b"), (3, 9, "c"), (4, None, "d")],
    )
    assert as_dict(with_parent(df, "id", "up", boss="name").select("id", "boss")) == {
        1: "a",
        2: "a",
    }
    assert as_dict(child_counts(df, "id", "up").select("id", "n_children")) == {1: 2}
