"""Directed graphs represented as two DataFrames: nodes with a ``node`` column, and edges from ``src`` to ``dst``.

Traversals have no depth limit. Each iteration is checkpointed, so losing an executor only recomputes part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
)

from keyloom.operators.hierarchy import trace_chains
from keyloom.operators.joins import lookup_join
from keyloom.plans.lineage import Snapshot, leaves_only_result, read_snapshots

PASSES_PER_SHORTCUT = 20

# Distance snapshots are compacted into one table whenever their number exceeds this limit.
_MAX_LAYERS = 8


def with_edge_roles(nodes: DataFrame, edges: DataFrame, key: str = "node") -> DataFrame:
    """Add non-null ``sends`` and ``receives`` flags for outgoing and incoming edges. A self-loop sets both."""
    endpoints = edges.selectExpr(
        "inline(array(struct(src, true), struct(dst AS src, false))) AS (node, outgoing)"
    )
    roles = endpoints.groupBy(col("node").alias(key)).agg(
        bool_or("outgoing").alias("sends"), bool_or(~col("outgoing")).alias("receives")
    )
    return nodes.join(roles, key, "left").fillna(False, ["sends", "receives"])


def join_edge_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Inner join edges to both endpoint nodes, adding node attributes as ``src_<name>`` and ``dst_<name>``."""
    for endpoint in ("src", "dst"):
        rename_map = {
            name: f"{endpoint}_{name}" for name in nodes.columns if name != "node"
        }
        edges = lookup_join(
            edges, nodes.withColumnsRenamed(rename_map), {endpoint: "node"}
        )
    return edges


@leaves_only_result
def hops_from(
    sources: DataFrame, edges: DataFrame, passes_per_leap: int = PASSES_PER_SHORTCUT
) -> DataFrame:
    """Return every ``node`` reachable from a source, with its shortest distance in ``hops``.

    Non-branching paths, one-way or two-way, are first contracted into weighted edges. Each iteration then relaxes
    the outgoing edges of nodes whose distance just improved. A long-running search is likely to be traversing
    deep trees, so every ``passes_per_leap`` iterations it also shortcuts all of them by pointer doubling.
    A shortcut may overestimate a distance, which later iterations correct.
    """
    frontier = Snapshot(sources.select("node").distinct().withColumn("hops", lit(0)))
    if not frontier.count:
        return frontier.rows
    links = Snapshot(edges.select("src", "dst").filter("src <> dst").distinct()).rows
    weighted_edges = _contract_paths(links, frontier.rows)

    layers, n_passes = [frontier], 0
    while frontier.count:
        visited = read_snapshots(layers)
        n_passes = n_passes + 1
        candidates = lookup_join(
            weighted_edges, frontier.rows, {"src": "node"}
        ).selectExpr("dst AS node", "hops + length AS hops")
        if n_passes % passes_per_leap == 0:
            candidates = candidates.union(
                _shortcut_chains(links, _min_hops_per_node(visited))
            )
        not_improved = expr("node = known_node AND hops >= known_hops")
        frontier = Snapshot(
            _min_hops_per_node(candidates).join(
                visited.toDF("known_node", "known_hops"), not_improved, "left_anti"
            )
        )
        layers = _compact_layers([*layers, frontier])
    return _min_hops_per_node(read_snapshots(layers))


@leaves_only_result
def _contract_paths(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return edges weighted by ``length`` from each junction to every node up to and including the next junction.

    A junction is a source, or a node whose degree is not two. An edge out of any other node can only continue
    the edge from that node's other neighbour, so edges form chains, which are traced back by pointer doubling.
    Edges between two junctions skip this step.
    """
    neighbours = _to_undirected_edges(links, "src", "dst").selectExpr(
        "stack(2, src, dst, dst, src) AS (node, neighbour)"
    )
    interior_nodes = (
        neighbours.groupBy("node")
        .agg(
            count("*").alias("degree"),
            F.min("neighbour").alias("one"),
            F.max("neighbour").alias("other"),
        )
        .filter("degree = 2")
        .join(sources, "node", "left_anti")
    )
    path_edges = lookup_join(links, interior_nodes, {"src": "node"}, "left").selectExpr(
        "struct(src, dst) AS edge",
        "if(degree = 2, struct(if(dst = one, other, one) AS src, src AS dst), NULL) AS previous",
    )
    path_edges = Snapshot(path_edges).rows
    start_edges = path_edges.filter("previous IS NULL")
    interior_edges = path_edges.filter("previous IS NOT NULL")
    chain_heads = Snapshot(
        lookup_join(
            start_edges,
            interior_edges.select("previous"),
            {"edge": "previous"},
            "left_semi",
        )
    )
    direct_edges = start_edges.selectExpr("edge.*", "1 AS length")
    if not chain_heads.count:
        return direct_edges
    chains = trace_chains(interior_edges.union(chain_heads.rows), "edge", "previous")
    multi_hop_paths = chains.filter("chain_status = 'complete' AND chain_depth > 0")
    return direct_edges.union(
        multi_hop_paths.selectExpr("top_id.src", "edge.dst", "chain_depth + 1")
    )


def _compact_layers(layers: list[Snapshot]) -> list[Snapshot]:
    if len(layers) <= _MAX_LAYERS:
        return layers
    compacted = Snapshot(_min_hops_per_node(read_snapshots(layers)))
    for layer in layers[:-1]:
        layer.discard()
    return [compacted, layers[-1]]


def _min_hops_per_node(distances: DataFrame) -> DataFrame:
    return distances.groupBy("node").agg(F.min("hops").alias("hops"))


def _shortcut_chains(links: DataFrame, reached: DataFrame) -> DataFrame:
    """Compute distances in a forest where each unvisited node's parent is its predecessor with the lowest fan-out."""
    unvisited_edges = lookup_join(links, reached, {"dst": "node"}, "left_anti")
    parent_pointers = (
        lookup_join(unvisited_edges, unvisited_edges.groupBy("src").count(), "src")
        .groupBy(col("dst").alias("node"))
        .agg(min_by("src", struct("count", "src")).alias("parent"))
    )
    forest = parent_pointers.unionByName(
        reached.select("node"), allowMissingColumns=True
    )
    reachable_nodes = lookup_join(
        trace_chains(forest, "node", "parent"), reached, {"top_id": "node"}
    )
    return reachable_nodes.selectExpr("node", "hops + chain_depth AS hops")


@leaves_only_result
def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every ``src`` and ``dst`` pair connected by a path, with the shortest distance in ``hops``.

    A node reaches itself only if it is on a cycle. Each iteration extends the longest paths by all shortest paths up
    to a stride. The stride doubles while the paths per hop stay close to the edge count, so long chains need few
    iterations. It stays short in graphs with high fan-out, where long strides would duplicate too much work.
    """
    layers = [
        Snapshot(
            edges.select("src", "dst").dropna().distinct().withColumn("hops", lit(1))
        )
    ]
    n_edges = n_frontier_paths = layers[0].count
    depth = stride = 1
    while n_frontier_paths:
        known_paths = read_snapshots(layers)
        if sum(layer.count for layer in layers) <= 2 * depth * n_edges:
            stride = depth
        frontier_paths = (
            layers[-1].rows.filter(col("hops") == depth).selectExpr("src", "dst AS via")
        )
        new_paths = (
            lookup_join(
                frontier_paths,
                known_paths.filter(col("hops") <= stride),
                {"via": "src"},
            )
            .groupBy("src", "dst")
            .agg((F.min("hops") + depth).alias("hops"))
            .join(known_paths, ["src", "dst"], "left_anti")
        )
        depth += stride
        layers.append(Snapshot(new_paths, last=count_if(col("hops") == depth)))
        n_frontier_paths = layers[-1].measures["last"]
    return read_snapshots(layers)


@leaves_only_result
def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` with its ``component``, identified by its minimum node ID, and the component's ``size``.

    Edge direction is ignored, as are edges with an endpoint missing from ``nodes``. Uses randomised contraction
    with hashed priorities (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the
    lowest hash, which shrinks the graph by a constant factor per iteration regardless of its topology.
    """
    nodes = nodes.select("node")
    graphs = [
        Snapshot(_to_undirected_edges(join_edge_endpoints(edges, nodes), "src", "dst"))
    ]
    leader_maps = []
    while graphs[-1].count:
        leader_maps.append(_select_leaders(graphs[-1].rows, seed=len(leader_maps)))
        contracted = join_edge_endpoints(graphs[-1].rows, leader_maps[-1])
        graphs.append(
            Snapshot(_to_undirected_edges(contracted, "src_leader", "dst_leader"))
        )

    # Compose the mappings in reverse order so that each join is no larger than its own iteration.
    leader_maps.insert(0, nodes.withColumn("leader", col("node")))
    labels = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        joined = lookup_join(
            leader_map,
            labels.withColumnRenamed("leader", "last"),
            {"leader": "node"},
            "left",
        )
        labels = joined.selectExpr("node", "coalesce(last, leader) AS leader")
    labels = Snapshot(labels).rows
    for graph in graphs:
        graph.discard()

    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels, Snapshot(components).rows, "leader").drop("leader")


def _to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    normalised = edges.select(
        least(src_col, dst_col).alias("src"), greatest(src_col, dst_col).alias("dst")
    )
    return normalised.filter("src <> dst").distinct()


def _select_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Map each node that has an edge to the node with the lowest hash among itself and its neighbours."""
    candidates = links.selectExpr(
        "explode(array(src, dst)) AS node",
        f"if(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst) AS leader",
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    )
