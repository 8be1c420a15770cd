"""Token alignment between two tokenisers, used to transfer labels or logits from one model to another.

Each task tokenises and aligns its texts with :mod:`keyloom.llm.lockstep`. Spark then counts the linked id pairs across
the corpus and joins each document's links to those counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from keyloom.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_with_offsets,
    split_batches_by_bytes,
    utf8_bytes,
)
from keyloom.llm.lockstep import (
    ID_BITS,
    GroupSerializer,
    TokenBatch,
    count_aligned_id_pairs,
    merge_in_lockstep,
)
from keyloom.llm.tokenisers import Tokeniser, make_batch_tokeniser
from keyloom.operators.joins import lookup_join
from keyloom.plans.lineage import Snapshot, leaves_only_result

MAX_BROADCAST_PAIRS = 2_000_000

# Per byte of text, running both tokenisers uses about 30 bytes of memory and aligning the tokens about 100.
_ENCODE_BATCH_BYTES = 1 << 22
_ALIGN_BATCH_BYTES = 1 << 19

_ALIGNMENT_SCHEMA = """
    doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups binary,
    links array<struct<a_id: int, b_id: int, n_links: bigint>>"""


def align_tokens(docs: DataFrame, a: Tokeniser, b: Tokeniser) -> DataFrame:
    """Encode each text, prefixed with a space, with two tokenisers and group the tokens that span the same bytes.

    Texts are split into groups at token boundaries common to both tokenisers. Within a group, every A token is linked
    to every B token. Returns ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, the ``groups``
    serialised as ``a1,a2|b1;a3|b2,b3``, and ``links``, which holds each (``a_id``, ``b_id``) pair with its ``n_links``.

    A text that is null, empty, or doesn't round-trip byte for byte through both tokenisers has no tokens: its counts
    are 0 and its groups and links are empty. There is one output row per input row, including duplicates and rows with
    a null ``doc_id``, so empty input gives empty output. Other columns are ignored. Texts and groups are not truncated.
    """
    spark = docs.sparkSession
    vocabularies = [
        pa.array(tokeniser.open().spellings(), pa.large_binary())
        for tokeniser in (a, b)
    ]
    vocab_size = max(map(len, vocabularies))
    if vocab_size > 1 << ID_BITS:
        raise ValueError(f"a vocabulary may have {1 << ID_BITS} ids, not {vocab_size}")
    tokenise_batches = make_batch_tokeniser(spark, a=a, b=b)
    broadcast_vocabularies = spark.sparkContext.broadcast(vocabularies)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serializer = GroupSerializer(vocab_size)
        encoded = tokenise_batches(
            split_batches_by_bytes(batches, "bytes", _ENCODE_BATCH_BYTES)
        )
        for batch in split_batches_by_bytes(encoded, "bytes", _ALIGN_BATCH_BYTES):
            yield _build_alignment_batch(
                batch["doc_id"],
                *_get_lossless_tokens(batch, broadcast_vocabularies.value),
                serializer,
            )

    prefixed_text = when(col("text") != "", concat(lit(" "), "text"))
    texts = docs.select(
        col("doc_id").cast("bigint"), utf8_bytes(prefixed_text).alias("bytes")
    )
    return texts.mapInArrow(align_partition, _ALIGNMENT_SCHEMA).withColumn(
        "groups", col("groups").cast("string")
    )


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Build a translation table with the document frequency, ``n_documents``, of each linked (``a_id``, ``b_id``) pair.

    ``is_best`` flags the most frequent pair for each ``a_id``, including ties. Counts are partially aggregated before
    the shuffle, and the window partition of an ``a_id`` is bounded by the size of the other vocabulary.
    """
    counts = (
        aligned.select(inline("links"))
        .groupBy("a_id", "b_id")
        .agg(F.count("*").alias("n_documents"))
    )
    return counts.withColumn(
        "is_best",
        col("n_documents") == F.max("n_documents").over(Window.partitionBy("a_id")),
    )


@leaves_only_result
def score_links(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace the ``links`` column of :func:`align_tokens` with frequency scores based on :func:`count_pairs`.

    ``n_best`` counts a row's links whose pair is flagged ``is_best``, and ``count_sum`` sums its links' document
    frequencies. Both are 0 for a row with no links. Duplicate rows count as separate documents, and all other columns
    are preserved.

    Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast, and only links to the remaining pairs go
    through a shuffle join. The setting doesn't affect the result.
    """
    passthrough_columns = struct(
        *aligned.drop("links", "n_best", "count_sum").columns
    ).alias("others")
    docs = Snapshot(
        aligned.select(
            monotonically_increasing_id().alias("row"), passthrough_columns, "links"
        )
    ).rows
    pair_key = expr(f"bigint(a_id) << {ID_BITS} | b_id AS pair")
    pair_counts = Snapshot(count_pairs(docs).select(pair_key, "n_documents", "is_best"))
    links = docs.select("row", inline("links")).select("row", pair_key, "n_links")

    if pair_counts.count <= max_broadcast_pairs:
        joined = links.join(broadcast(pair_counts.rows), "pair")
    else:
        is_frequent = col("n_documents") >= _find_count_threshold(
            pair_counts.rows, max_broadcast_pairs
        )
        frequent_pairs = broadcast(pair_counts.rows.filter(is_frequent))
        rare_links = links.join(frequent_pairs, "pair", "left_anti")
        joined = links.join(frequent_pairs, "pair").unionByName(
            lookup_join(rare_links, pair_counts.rows.filter(~is_frequent), "pair")
        )

    scores = joined.groupBy("row").agg(
        expr("sum(if(is_best, n_links, 0)) AS n_best"),
        expr("sum(n_links * n_documents) AS count_sum"),
    )
    return docs.join(scores, "row", "left").selectExpr(
        "others.*",
        "coalesce(n_best, 0) AS n_best",
        "coalesce(count_sum, 0) AS count_sum",
    )


def _find_count_threshold(pair_counts: DataFrame, max_pairs: int) -> int:
    """Return the lowest power-of-two count threshold met by at most ``max_pairs`` pairs. Collects up to 63 rows."""
    n_pairs = 0
    for n_bits, count in sorted(
        pair_counts.groupBy(length(F.bin("n_documents"))).count().collect(),
        reverse=True,
    ):
        n_pairs += count
        if n_pairs > max_pairs:
            return 1 << n_bits
    return 1


def _get_lossless_tokens(
    batch: pa.RecordBatch, vocabularies: list[pa.Array]
) -> list[TokenBatch]:
    """Return the A and B token batches, dropping the tokens of texts that fail to round-trip in either tokeniser."""
    token_batches, is_lossless = [], np.ones(len(batch), bool)
    for column, vocabulary in zip("ab", vocabularies):
        ids, text_offsets = flatten_with_offsets(batch[column])
        decoded, byte_offsets = flatten_with_offsets(vocabulary.take(ids))
        is_lossless &= pc.equal(
            to_binary_array(decoded, byte_offsets[text_offsets]), batch["bytes"]
        ).to_numpy(zero_copy_only=False)
        token_batches.append(TokenBatch(ids, byte_offsets[1:], text_offsets))
    return (
        token_batches
        if is_lossless.all()
        else [_filter_tokens(tokens, is_lossless) for tokens in token_batches]
    )


def _filter_tokens(tokens: TokenBatch, text_mask: np.ndarray) -> TokenBatch:
    sizes = np.diff(tokens.bounds)
    token_mask = np.repeat(text_mask, sizes)
    return TokenBatch(
        tokens.ids[token_mask],
        np.cumsum(np.diff(tokens.ends, prepend=0)[token_mask]),
        sizes_to_offsets(sizes * text_mask),
    )


def _build_alignment_batch(
    doc_ids: pa.Array, a: TokenBatch, b: TokenBatch, serializer: GroupSerializer
) -> pa.RecordBatch:
    groups = merge_in_lockstep(a, b)
    text_indices, a_ids, b_ids, n_links = count_aligned_id_pairs(a, b, groups)
    link_offsets = np.searchsorted(text_indices, np.arange(len(doc_ids) + 1))
    links = pa.StructArray.from_arrays(
        [a_ids, b_ids, n_links], ["a_id", "b_id", "n_links"]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_a": np.diff(a.bounds),
            "n_b": np.diff(b.bounds),
            "n_groups": np.diff(np.searchsorted(groups.a_start, a.bounds)),
            "n_links": np.diff(sizes_to_offsets(n_links)[link_offsets]),
            "groups": to_binary_array(*serializer.write(a, b, groups)).cast(
                pa.binary()
            ),
            "links": pa.ListArray.from_arrays(link_offsets.astype(np.int32), links),
        }
    )
