"""Best-fit decreasing packing of documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split, into full-length chunks and a remainder. Chunks are never split
further. They are sorted by descending length and assigned to shards round-robin, so every shard gets the same length
distribution. Within a shard, each chunk goes into the open bin (sequence) where it leaves the least free space.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from keyloom.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_with_offsets,
    utf8_bytes,
)
from keyloom.llm.tokenisers import Tokeniser, make_batch_tokeniser
from keyloom.operators.ranking import ascending, descending, with_position
from keyloom.plans.lineage import Snapshot, leaves_only_result

SEQUENCE_LENGTH = 2048
WINDOWS_PER_SHARD = 512

_ID_BYTES = 4
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, packed_ids binary"
)


def tokenise_and_chunk(
    docs: DataFrame, tokeniser: Tokeniser, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it into chunks of ``capacity`` ids plus a remainder.

    Each chunk has its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and its
    ``packed_ids`` as little-endian unsigned 32-bit integers. No other special token is added.

    Every input row is a document, including duplicates and rows with a null ``doc_id``; empty input gives no chunks.
    A null or empty text gives one chunk containing only ``eos_id``, and long texts are not truncated. Other columns
    are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold a token")
    tokenise_batches = make_batch_tokeniser(docs.sparkSession, ids=tokeniser)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokenise_batches(batches):
            ids, offsets = flatten_with_offsets(batch["ids"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            doc_tokens = np.diff(offsets) + 1
            n_chunks = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_chunks)
            starts = (
                np.arange(len(doc_indices)) - sizes_to_offsets(n_chunks)[doc_indices]
            ) * capacity
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "packed_ids": to_binary_array(
                        ids_with_eos, sizes_to_offsets(lengths) * _ID_BYTES
                    ).cast(pa.binary()),
                }
            )

    return docs.select(
        col("doc_id").cast("bigint"), utf8_bytes("text").alias("bytes")
    ).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


@leaves_only_result
def place_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    windows_per_shard: int = WINDOWS_PER_SHARD,
) -> DataFrame:
    """Assign each chunk from :func:`tokenise_and_chunk` a ``sequence_id`` and an ``offset``, contiguous from 0.

    Chunks of equal length are ordered by ``doc_id`` (nulls last) and ``start``, and ties between bins go to the most
    recently used one, so the packing is independent of input partitioning. A sequence's id is the rank of its first
    chunk. Other columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced.

    A shard holds about ``windows_per_shard`` sequences' worth of tokens, which bounds task size even when many chunks
    are identical. Each shard leaves about one sequence partly empty.
    """
    if windows_per_shard < 1:
        raise ValueError("a shard must hold a window")
    chunks = pieces.drop("sequence_id", "offset").select(struct("*").alias("piece"))
    length = col("piece.length")
    snapshot = Snapshot(
        chunks.withColumn("row", monotonically_increasing_id()),
        n_unfit=count_if(length.isNull() | ~length.between(1, capacity)),
        n_loose_tokens=zeroifnull(F.sum(length % capacity)),
    )
    if snapshot.measures["n_unfit"]:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    n_shards = snapshot.measures["n_loose_tokens"] // (windows_per_shard * capacity) + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        bin_ids, offsets = pack_best_fit(shard["length"].to_pylist(), capacity)
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": shard["rank"].take(bin_ids),
                "offset": offsets,
            }
        )

    keys = snapshot.rows.select("row", "piece.length", "piece.doc_id", "piece.start")
    ranked = with_position(
        keys, descending("length") + ascending("doc_id", "start"), "rank"
    ).drop("doc_id", "start")
    full_placements = ranked.filter(col("length") == capacity).selectExpr(
        "row", "rank AS sequence_id", "0L AS offset"
    )
    partial_chunks = ranked.filter(col("length") < capacity).withColumn(
        "shard", col("rank") % n_shards
    )
    partial_placements = partial_chunks.groupBy("shard").applyInArrow(
        pack_shard, "row bigint, sequence_id bigint, offset bigint"
    )
    return snapshot.rows.join(partial_placements.union(full_placements), "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    placed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build one training row per ``sequence_id``, with its ``n_tokens``, chunk ``offsets`` and ``packed_ids``.

    The ids are padded to ``capacity`` unless ``n_tokens`` is a power of two. The offsets are used to mask attention
    between documents. A sequence has at most ``capacity`` chunks, so every group is small.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "packed_ids"))).alias(
        "pieces"
    )
    n_padding = f"if(bit_count(n_tokens) = 1, 0, int({capacity} - n_tokens))"
    padding = (
        f"repeat(string(X'{pad_id.to_bytes(_ID_BYTES, 'little').hex()}'), {n_padding})"
    )

    # array_join only accepts strings, and casts between binary and string leave the bytes unchanged.
    padded_ids = (
        f"binary(array_join(CAST(pieces.packed_ids AS ARRAY<STRING>), '') || {padding})"
    )
    sequences = placed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.offset AS offsets",
        f"{padded_ids} AS packed_ids",
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack chunks in order and return their bin ids and offsets. A bin's id is the index of its first chunk."""
    open_bins = _FreeSpaceTree(capacity)
    bin_ids = []
    offsets = []
    for index, length in enumerate(lengths):
        bin_id, free_space = open_bins.take_tightest(length) or (index, capacity)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
    return bin_ids, offsets


class _FreeSpaceTree:
    """A segment tree of bins indexed by free space. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << (capacity - 1).bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        self._with_room[free_space].append(bin_id)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for ``length`` and return its id and free space, or None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._n_leaves
        bin_id = self._with_room[free_space].pop()
        if not self._with_room[free_space]:
            self._set_leaf(free_space, 0)
        return bin_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._n_leaves + free_space
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node = node // 2
