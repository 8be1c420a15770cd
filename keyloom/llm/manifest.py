"""Merkle manifest of a corpus: a single root hash covering all documents, and an inclusion proof for each.

Each group of documents forms a subtree, and the subtree roots form a top-level tree. Trees are built bottom-up, with
one aggregation over small runs of nodes per level. Proofs are built by pointer jumping: every node starts with its
parent pointer and siblings, and each self-join appends the ancestor's proof and adopts its pointer. The distance
doubles each time, so trees of height ``h`` need ``log2(h)`` joins. Texts are hashed map-side and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    lower,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from keyloom.functions.columns import ColumnOrName, to_column
from keyloom.operators.joins import lookup_join, union_all
from keyloom.operators.ranking import ascending, with_position
from keyloom.plans.lineage import Snapshot, leaves_only_result

# A node's id is its first leaf's position times this value, plus its level, so sorting by id orders siblings.
_MAX_LEVELS = 128
_DIGEST_BYTES = 32
_NODE_COLUMNS = ("node", "digest", "doc_id", "subroot")
_PROOF_TYPE = "array<struct<before: binary, after: binary>>"


@dataclass(frozen=True)
class ManifestLayout:
    """The ``fields`` hashed into each leaf, the column that groups rows into subtrees, and the maximum ``fanout``."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    fanout: int = 8

    def __post_init__(self):
        if self.fanout < 2 or "doc_id" not in self.fields:
            raise ValueError(
                f"{self} needs two children to a node, and doc_id among its fields"
            )

    def leaf(self) -> Column:
        """Return the SHA-256 of a row's fields, each encoded as ``<byte length>:<text>``, or as ``-`` if null."""
        values = (col(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha2(
            concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256
        )


@leaves_only_result
def build_manifest(
    docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Return each document's ``doc_id``, ``leaf`` hash, group ``subroot``, corpus ``root`` and inclusion ``proof``.

    Leaves are sorted by ``doc_id``. Until one node remains, each run of ``fanout`` nodes (the last may be shorter) is
    replaced by the SHA-256 of their concatenated hex digests. Subroots are sorted by group, nulls first, and combined
    into the root in the same way. A proof has one step per level, with the ``before`` and ``after`` siblings as bytes.

    Each input row is a leaf, so empty input gives no rows and a single row is its own root with an empty proof. Null
    ids sort last, ties are broken by leaf hash, and duplicate rows are adjacent leaves with separate proofs. Null and
    empty fields hash differently, texts are not truncated, and columns outside the layout are ignored.
    """
    leaves, groups = _build_indexed_leaves(docs, layout)
    lower_steps, subroots = _build_merkle_trees(
        leaves, groups.measures["widest"], 0, layout.fanout
    )
    ranked_subroots = with_position(
        subroots.withColumn("subroot", col("digest")), ascending("node"), "position"
    )
    upper_leaves = ranked_subroots.selectExpr(
        *_NODE_COLUMNS,
        "0L AS tree",
        "position - 1 AS index",
        f"{groups.count}L AS size",
    )
    upper_steps, roots = _build_merkle_trees(
        upper_leaves, groups.count, len(lower_steps), layout.fanout
    )
    root_id, root_digest = roots.select("node", "digest").first() or (None, None)

    root_proof = roots.withColumns(
        {"ancestor": col("node"), "proof": array().cast(_PROOF_TYPE)}
    )
    steps = [*lower_steps, *upper_steps]
    leaf_proofs = _extend_proofs_to_root(
        union_all([root_proof, *steps]), root_id, len(steps)
    ).filter(_level() == 0)
    return leaf_proofs.withColumn("root", lit(root_digest).cast("string")).selectExpr(
        "doc_id",
        "digest AS leaf",
        "coalesce(subroot, root) AS subroot",
        "root",
        "proof",
    )


def verify_against_manifest(
    manifest: DataFrame, replica: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Verify a replica of the corpus against its manifest, adding ``folded_root`` and ``verified`` to each manifest row.

    ``folded_root`` is recomputed from the manifest's proof and the replica row with the same ``doc_id``, and
    ``verified`` is true if it equals the manifest's root. If several rows share that id (null included), an unchanged
    row is preferred, then the one with the lowest leaf hash. If no row matches, ``folded_root`` is null and
    verification fails. Rows that exist only in the replica are ignored.
    """
    replica_leaves = Snapshot(
        replica.select("doc_id", layout.leaf().alias("leaf")).distinct()
    ).rows
    fallback_leaves = replica_leaves.groupBy("doc_id").agg(F.min("leaf").alias("now"))
    unmatched_leaves = (
        manifest.select("doc_id", "leaf")
        .distinct()
        .join(replica_leaves, "leaf", "left_anti")
    )
    changes = lookup_join(
        unmatched_leaves, fallback_leaves, "doc_id", "left", null_safe=True
    ).select("leaf", struct("now").alias("change"))
    entries = manifest.drop("folded_root", "verified").select(
        "leaf", struct("*").alias("entry")
    )
    computed_root = compute_root_from_proof(
        expr("if(change IS NULL, leaf, change.now)"), "entry.proof"
    ).alias("folded_root")
    recomputed = lookup_join(entries, Snapshot(changes).rows, "leaf", "left").select(
        "entry.*", computed_root
    )
    return recomputed.withColumn("verified", col("folded_root").eqNullSafe(col("root")))


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Compute the Merkle root by hashing a leaf with the siblings of each proof step in order."""
    return aggregate(
        proof,
        to_column(leaf),
        lambda acc, step: sha2(
            concat(_to_hex(step.before), acc, _to_hex(step.after)), 256
        ),
    )


def proof_to_hex(proof: ColumnOrName) -> Column:
    """Concatenate a proof's sibling digests into one hex string, bottom-up and left to right."""
    return array_join(
        transform(proof, lambda step: _to_hex(concat(step.before, step.after))), ""
    )


def _build_indexed_leaves(
    docs: DataFrame, layout: ManifestLayout
) -> tuple[DataFrame, Snapshot]:
    """Return the leaves (with ``tree``, ``index`` and tree ``size``) and the groups. No group has to fit in one task."""
    hashed = Snapshot(
        docs.select(
            "doc_id", col(layout.group_by).alias("group"), layout.leaf().alias("digest")
        )
    ).rows
    sort_keys = ascending("has_group", "group", "doc_id", "digest")
    ranked = with_position(
        hashed.withColumn("has_group", isnotnull("group")), sort_keys, "position"
    )
    group_sizes = ranked.groupBy("group").agg(
        F.min("position").alias("tree"), count("*").alias("size")
    )
    groups = Snapshot(group_sizes, widest=zeroifnull(F.max("size")))
    leaves = lookup_join(ranked, groups.rows, "group", null_safe=True).withColumns(
        {
            "node": col("position") * _MAX_LEVELS,
            "subroot": lit(None).cast("string"),
            "index": expr("position - tree"),
        }
    )
    return leaves.select(*_NODE_COLUMNS, "tree", "index", "size"), groups


def _build_merkle_trees(
    nodes: DataFrame, max_width: int, level: int, fanout: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees together, bottom-up. Returns each level's nodes with their first proof step, and the roots."""
    null_columns = {
        name: lit(None).cast(nodes.schema[name].dataType)
        for name in ("doc_id", "subroot")
    }
    steps, roots = [], [nodes.filter("size = 1")]
    while max_width > 1:
        max_width = -(-max_width // fanout)
        level = level + 1
        parents = (
            nodes.filter("size > 1")
            .groupBy(
                "tree",
                expr(f"index DIV {fanout} AS index"),
                expr(f"(size - 1) DIV {fanout} + 1 AS size"),
            )
            .agg(sort_array(collect_list(struct(*_NODE_COLUMNS))).alias("children"))
            .withColumn(
                "node",
                expr(f"children[0].node DIV {_MAX_LEVELS} * {_MAX_LEVELS} + {level}"),
            )
            .withColumn("digest", sha2(array_join("children.digest", ""), 256))
        )
        nodes = Snapshot(parents).rows.withColumns(null_columns)
        steps.append(_build_proof_steps(nodes))
        roots.append(nodes.filter("size = 1"))
    return steps, union_all(level_roots.select(*_NODE_COLUMNS) for level_roots in roots)


def _build_proof_steps(parents: DataFrame) -> DataFrame:
    """Return one row per child, with its parent as ``ancestor`` and its siblings as a single-step ``proof``."""
    before = f"substring(digests, 1, slot * {_DIGEST_BYTES}) AS before"
    after = f"substring(digests, (slot + 1) * {_DIGEST_BYTES} + 1) AS after"
    return (
        parents.selectExpr(
            "node AS ancestor",
            "unhex(array_join(children.digest, '')) AS digests",
            "children",
        )
        .selectExpr("ancestor", "digests", "posexplode(children) AS (slot, child)")
        .selectExpr("child.*", "ancestor", f"array(struct({before}, {after})) AS proof")
    )


def _extend_proofs_to_root(nodes: DataFrame, root_id: int, height: int) -> DataFrame:
    """Extend each node's ``proof`` until its ``ancestor`` is the root, propagating ``subroot`` to descendants.

    The join excludes nodes that already point to the root and ancestors too low to be referenced. Ancestors near the
    root have many descendants, so the join spreads these skewed keys across tasks.
    """
    snapshot = None
    for iteration in range(max(height - 1, 0).bit_length()):
        previous_snapshot = snapshot
        snapshot = Snapshot(nodes)
        if previous_snapshot:
            previous_snapshot.discard()
        nodes = snapshot.rows
        ancestors = nodes.filter(_level() >= 1 << iteration).selectExpr(
            "node", "struct(ancestor, proof, subroot) AS up"
        )
        points_to_root = col("ancestor") == root_id
        extended = lookup_join(
            nodes.filter(~points_to_root), ancestors, {"ancestor": "node"}
        ).withColumns(
            {
                "ancestor": col("up.ancestor"),
                "proof": concat("proof", "up.proof"),
                "subroot": coalesce("subroot", "up.subroot"),
            }
        )
        nodes = extended.drop("up").unionByName(nodes.filter(points_to_root))
    return nodes


def _level() -> Column:
    return col("node") % _MAX_LEVELS


def _to_hex(digests: Column) -> Column:
    return lower(F.hex(digests))
