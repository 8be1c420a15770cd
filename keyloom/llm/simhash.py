"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first, so exact copies add no search cost. They are then bucketed using the pigeonhole
principle: two fingerprints within Hamming distance ``d`` match exactly on at least one of ``d + 1`` bit blocks.
Oversized buckets are split again on the bits that still vary within them. Each task searches a few thousand
fingerprints at a time with :mod:`keyloom.llm.gray_index` and emits a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    transform,
)
from xxhash import xxh64_intdigest

from keyloom.functions.columns import ColumnOrName
from keyloom.llm.batches import map_text_bytes, rebatch_by_key
from keyloom.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    dedup_priority,
    join_findings,
    anti_join_findings,
)
from keyloom.llm.gray_index import cluster_near_codes
from keyloom.operators.graph import connected_components
from keyloom.operators.joins import lookup_join, union_all
from keyloom.plans.lineage import Snapshot, leaves_only_result

SHINGLE_LENGTH = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 2048

_SEED = 42
_FINGERPRINTS_PER_INDEX = 4096


def fingerprint(
    text: ColumnOrName = "text", shingle_length: int = SHINGLE_LENGTH
) -> Column:
    """Compute a ``bigint`` SimHash: a bit is set if it is set in the XXH64 of more than half of the word shingles.

    Text is split on ASCII whitespace with A to Z lowercased, and every occurrence of a shingle is counted.
    A text with fewer than ``shingle_length`` words forms one shingle. Null, empty and blank texts have fingerprint 0.
    """

    def compute_simhash(data: bytes) -> int:
        words = data.lower().split()
        shingles = zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_length, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    return map_text_bytes(compute_simhash, "bigint", text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_length: int = SHINGLE_LENGTH,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the lowest ``doc_id`` in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are linked, and grouping is transitive. The search is exact:
    ``max_bucket`` only limits how many fingerprints must be co-located in one task.

    Returns one row per input row, including duplicates; empty input gives empty output. Other columns are ignored.
    Null, empty and blank texts have fingerprint 0 and are linked as usual. Long texts are not truncated.
    ``component_id`` is null only if every ``doc_id`` in the component is null.
    """
    members = _assign_duplicate_groups(docs, shingle_length, max_distance, max_bucket)
    return members.select(
        "doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def without_near_duplicates(
    docs: DataFrame,
    shingle_length: int = SHINGLE_LENGTH,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`group_near_duplicates`.

    The row with the lowest ``doc_id`` is kept, with ties broken by text hash and then row hash.
    Texts with no duplicates, which are the majority, are not shuffled.
    """
    members = _assign_duplicate_groups(docs, shingle_length, max_distance, max_bucket)
    is_canonical = expr(
        "doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash AS is_keeper"
    )
    key_counts = members.groupBy(*DOCUMENT_KEY, is_canonical).count()
    duplicate_keys = Snapshot(
        key_counts.filter("count > 1 OR NOT is_keeper"),
        n_repeated_keepers=count_if("is_keeper"),
    )
    deduplicated = anti_join_findings(docs, duplicate_keys.rows)
    if duplicate_keys.measures["n_repeated_keepers"]:
        tied_rows = join_findings(
            docs, duplicate_keys.rows.filter("is_keeper"), "left_semi"
        ).groupBy(*DOCUMENT_KEY)
        deduplicated = deduplicated.union(
            tied_rows.agg(expr("min_by(doc, xxhash64(string(doc))) AS doc")).select(
                "doc.*"
            )
        )
    return deduplicated


@leaves_only_result
def _assign_duplicate_groups(
    docs: DataFrame, shingle_length: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the key of its group's canonical document as ``keeper``."""
    if shingle_length < 1:
        raise ValueError("a shingle needs a word")
    fingerprinted = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, fingerprint("text", shingle_length).alias("fingerprint")
    )
    doc_fingerprints = Snapshot(fingerprinted).rows
    distinct_fingerprints = Snapshot(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(dedup_priority()).alias("keeper")
        )
    ).rows

    edges = link_fingerprints(distinct_fingerprints, max_distance, max_bucket)
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    components = connected_components(nodes, edges).selectExpr(
        "node AS fingerprint", "component"
    )
    group_id = coalesce("component", "fingerprint").alias("group")
    canonical_keys = (
        distinct_fingerprints.join(components, "fingerprint", "left")
        .groupBy(group_id)
        .agg(F.min("keeper").alias("keeper"))
    )
    return lookup_join(
        lookup_join(doc_fingerprints, components, "fingerprint", "left").select(
            *doc_fingerprints.columns, group_id
        ),
        canonical_keys,
        "group",
    )


@leaves_only_result
def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``src``, ``dst``) over distinct ``fingerprint`` values, with the connectivity of all near pairs."""
    if not 0 <= max_distance < 64 or max_bucket < 2**max_distance:
        raise ValueError(
            "the distance must be from 0 to 63, and a bucket must hold 2 to the power of the distance"
        )
    pending = fingerprints.select(
        "fingerprint",
        lit(0).alias("bucket"),
        _split_bit_masks(lit(-1).cast("bigint"), max_distance),
    )
    small_buckets = []
    while pending is not None:
        bucketed = pending.selectExpr(
            "fingerprint",
            "explode(transform(parts, part -> xxhash64(bucket, part, fingerprint & part))) AS bucket",
        )
        bucket_stats = bucketed.groupBy("bucket").agg(
            count("*").alias("size"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        oversized = Snapshot(
            bucket_stats.filter(col("size") > max_bucket).select(
                "bucket", _split_bit_masks(col("varying"), max_distance)
            )
        )
        small_buckets.append(
            lookup_join(bucketed, oversized.rows, "bucket", "left_anti")
        )
        pending = (
            Snapshot(lookup_join(bucketed, oversized.rows, "bucket")).rows
            if oversized.count
            else None
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "bucket", _FINGERPRINTS_PER_INDEX):
            codes = np.unique(shard["fingerprint"].to_numpy())
            roots = codes[cluster_near_codes(codes.view(np.uint64), max_distance)]
            yield pa.record_batch(
                {"src": codes[codes != roots], "dst": roots[codes != roots]}
            )

    partitioned = (
        union_all(small_buckets).repartition("bucket").sortWithinPartitions("bucket")
    )
    return partitioned.mapInArrow(find_edges, "src bigint, dst bigint")


def _split_bit_masks(bits: Column, max_distance: int) -> Column:
    """Split the set bits of ``bits`` evenly into ``max_distance + 1`` disjoint masks."""
    n_parts = max_distance + 1
    single_bits = expr(
        "transform(sequence(0, 63), position -> shiftleft(1L, position))"
    )
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(part: Column) -> Column:
        part_bits = F.filter(set_bits, lambda _, index: index % n_parts == part)
        return aggregate(
            part_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(lit(list(range(n_parts))), build_mask).alias("parts")
