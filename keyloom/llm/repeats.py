"""Exact substring deduplication of a corpus using suffix sorting.

A single corpus-wide suffix array cannot be distributed across tasks, so the corpus is first partitioned into
collections that co-locate identical windows (see :mod:`keyloom.llm.stretches` for terminology):

1. Texts are split into segments. A segment with a unique anchor contains no duplicate window and is filtered out.
2. The remaining segments are shuffled by anchor. Skewed groups are deduplicated and then re-keyed on progressively
   longer substrings of their windows until every group is small.
3. Each task sorts the suffixes of its groups with :mod:`keyloom.llm.collection_bwt` and finds duplicate windows
   from the longest common prefixes.

Hashes are used only for partitioning. Duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    expr,
    inline,
    sort_array,
    struct,
)

from keyloom.llm.batches import split_batches_by_bytes, utf8_bytes, rebatch_by_key
from keyloom.llm.documents import (
    DOCUMENT_KEY,
    left_join_findings,
    select_keyed_texts,
    prefilter_by_findings,
)
from keyloom.llm.stretches import split_into_segments, find_repeated_runs
from keyloom.operators.joins import lookup_join, union_all
from keyloom.plans.lineage import Snapshot, leaves_only_result, scratch_folder

MIN_LENGTH = 400
MAX_GROUP_SIZE = 512

# 50 tokens at 4 bytes each, the usual threshold at which a repeat is unlikely to be coincidental (Lee et al., 2022).
PASSAGE_LENGTH = 200

_SEGMENTS_PER_COLLECTION = 4096
_TEXT_BYTES_PER_BATCH = 1 << 22
_RUN_COLUMNS = (*DOCUMENT_KEY, "first", "n_windows")
_RUN_SCHEMA = "doc_id bigint, text_hash bigint, first bigint, n_windows bigint"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_group: int = MAX_GROUP_SIZE,
    work_uri: str | None = None,
    passage_length: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, within or across texts and even if they overlap; matches never cross text boundaries.
    Returns ``doc_id``, the UTF-8 size ``n_bytes``, the maximal ``removed`` spans (0-based ``start``, exclusive
    ``stop``), and the ``kept`` bytes. A span may end mid-character, so ``kept`` may not be valid UTF-8.

    If ``passage_length`` (at most ``min_length``) is set, spans covered by duplicates of that length are also reported
    as ``passages``, with word counts in ``passage_words``, but are not removed. Passages are found first, and only
    texts with a passage of at least ``min_length`` bytes are searched again.

    ``max_group`` limits how many segments must be co-located in one task and doesn't affect the result. Sequential
    scratch files are written under ``work_uri``, which PyArrow must be able to open (default: the shared folder).

    Returns one row per input row, including rows with a null ``doc_id``; empty input gives empty output. Other columns
    are ignored. Duplicate rows count as duplicate text. Null text is treated as empty, and long texts are not truncated.
    """
    if not 16 <= (passage_length or min_length) <= min_length or max_group < 1:
        raise ValueError(
            "repeats need 16 bytes or more, a passage no more than a removed one, and a group a stretch"
        )
    work_uri = work_uri or scratch_folder(docs.sparkSession).uri().replace(
        "s3a://", "s3://", 1
    )
    texts = select_keyed_texts(docs).select(
        col("doc_id").cast("bigint"), "text_hash", utf8_bytes("text").alias("bytes")
    )
    if passage_length:
        passages = _find_duplicate_spans(
            texts, passage_length, max_group, work_uri
        ).withColumnRenamed("removed", "passages")
        long_passages = passages.filter(
            exists("passages", lambda span: span.stop - span.start >= min_length)
        )
        spans = _find_duplicate_spans(
            prefilter_by_findings(texts, long_passages), min_length, max_group, work_uri
        )
        spans = lookup_join(passages, spans, DOCUMENT_KEY, "left", null_safe=True)
    else:
        spans = _find_duplicate_spans(texts, min_length, max_group, work_uri)
    span_columns = spans.drop(*DOCUMENT_KEY).columns

    # array_join only accepts strings, and casts between binary and string neither validate nor change the bytes.
    kept_expr = """CAST(array_join(zip_with(
        concat(array(0L), removed.stop), concat(removed.start, array(bigint(length(bytes)))),
        (start, stop) -> CAST(substring(bytes, start + 1, stop - start) AS STRING)), '') AS BINARY)"""
    word_count_expr = r"""transform(passages, span -> regexp_count(
        CAST(substring(bytes, span.start + 1, span.stop - span.start) AS STRING), r'\S+')) AS passage_words"""
    derived_exprs = [
        f"{kept_expr} AS kept",
        *([word_count_expr] if passage_length else []),
    ]
    return (
        left_join_findings(texts, spans)
        .withColumns({name: coalesce(name, array()) for name in span_columns})
        .selectExpr(
            "doc_id", "bigint(length(bytes)) AS n_bytes", *span_columns, *derived_exprs
        )
    )


@leaves_only_result
def _find_duplicate_spans(
    texts: DataFrame, length: int, max_group: int, work_uri: str
) -> DataFrame:
    segments = Snapshot(_segment_texts(texts, length)).rows
    run_dfs = [segments.filter("echo")]

    is_oversized = col("group_size") > max_group
    candidates = _with_segment_bytes(
        _filter_shared_anchors(segments.filter("NOT echo")), texts, length
    )
    snapshots = [Snapshot(candidates, crowded=count_if(is_oversized))]
    band_width = length
    while snapshots[-1].measures["crowded"]:
        oversized = snapshots[-1].rows.filter(is_oversized)
        band_width = max(band_width // 8, 1)
        deduplicated = Snapshot(_deduplicate_segments(oversized)).rows
        run_dfs.append(
            lookup_join(
                oversized,
                deduplicated.filter("n_copies > 1"),
                ["anchor", "bytes"],
                "left_semi",
            )
        )
        snapshots.append(
            Snapshot(
                _filter_shared_anchors(
                    _split_into_bands(deduplicated, band_width, length)
                ),
                crowded=count_if(is_oversized),
            )
        )

    run_dfs.append(
        _find_duplicate_runs(
            union_all(snapshot.rows.filter(~is_oversized) for snapshot in snapshots),
            length,
            work_uri,
        )
    )
    return _merge_overlapping_runs(
        union_all(df.select(*_RUN_COLUMNS) for df in run_dfs), length
    )


def _segment_texts(texts: DataFrame, length: int) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes", _TEXT_BYTES_PER_BATCH):
            indexed_texts = enumerate(batch["bytes"].to_pylist())
            indexed_chunks = [
                (row, chunk)
                for row, text in indexed_texts
                for chunk in split_into_segments(text, length)
            ]
            if indexed_chunks:
                rows, chunks = zip(*indexed_chunks)
                anchor, start, n_windows, anchor_offset, is_periodic = np.hstack(chunks)
                doc_keys = batch.select(DOCUMENT_KEY).take(
                    np.repeat(rows, [chunk.shape[1] for chunk in chunks])
                )
                columns = [
                    *doc_keys.columns,
                    start,
                    n_windows,
                    anchor,
                    anchor_offset,
                    is_periodic.astype(bool),
                ]
                yield pa.record_batch(
                    columns, [*_RUN_COLUMNS, "anchor", "lead", "echo"]
                )

    return texts.mapInArrow(
        segment_batches, f"{_RUN_SCHEMA}, anchor bigint, lead bigint, echo boolean"
    )


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    group_sizes = segments.groupBy("anchor").agg(count("*").alias("group_size"))
    return lookup_join(segments, group_sizes.filter("group_size > 1"), "anchor")


def _with_segment_bytes(
    segments: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    segment = struct("first", "n_windows", "anchor", "lead", "group_size")
    segments_by_doc = segments.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set(segment)).alias("stretches")
    )
    return (
        lookup_join(texts, segments_by_doc, DOCUMENT_KEY, null_safe=True)
        .select(*DOCUMENT_KEY, inline("stretches"), "bytes")
        .withColumn(
            "bytes", expr(f"substring(bytes, first + 1, n_windows + {length - 1})")
        )
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep one occurrence of each distinct segment, even a fully duplicated one, as others may partially match it."""
    return (
        segments.groupBy("anchor", "lead", "bytes")
        .agg(count("*").alias("n_copies"), F.min(struct(*_RUN_COLUMNS)).alias("place"))
        .select("place.*", "anchor", "lead", "bytes", "n_copies")
    )


def _split_into_bands(segments: DataFrame, band_width: int, length: int) -> DataFrame:
    """Split segments into bands of ``band_width`` consecutive window-to-anchor offsets.

    All windows in a band share a core of ``length - band_width + 1`` bytes, which is hashed into the new grouping key.
    """
    return (
        segments.selectExpr(
            "*",
            f"explode(sequence((lead - n_windows + 1) DIV {band_width}, lead DIV {band_width})) AS band",
        )
        .selectExpr("*", f"lead - band * {band_width} AS core")
        .selectExpr(
            "*",
            f"greatest(core - {band_width - 1}, 0) AS low",
            "least(core, n_windows - 1) AS high",
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "first + low AS first",
            "high - low + 1 AS n_windows",
            f"xxhash64(anchor, band, substring(bytes, core + 1, {length - band_width + 1})) AS anchor",
            "lead - low AS lead",
            f"substring(bytes, low + 1, high - low + {length}) AS bytes",
        )
    )


def _find_duplicate_runs(segments: DataFrame, length: int, work_uri: str) -> DataFrame:
    def find_runs_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for collection in rebatch_by_key(batches, "anchor", _SEGMENTS_PER_COLLECTION):
            texts = collection["bytes"].to_pylist()
            anchor_offsets = collection["lead"].to_numpy()
            rows, offsets, n_windows = find_repeated_runs(
                texts, anchor_offsets, length, work_uri
            )
            doc_keys = collection.select(DOCUMENT_KEY).take(rows)
            starts = collection["first"].to_numpy()[rows] + offsets
            yield from pa.table(
                [*doc_keys.columns, starts, n_windows], _RUN_COLUMNS
            ).to_batches()

    partitioned = (
        segments.drop("n_windows", "group_size")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return partitioned.mapInArrow(find_runs_in_partition, _RUN_SCHEMA)


def _merge_overlapping_runs(runs: DataFrame, length: int) -> DataFrame:
    """Merge runs into maximal spans: sort starts and stops separately, then split where a start exceeds the prior stop."""
    span = expr(f"struct(first AS start, first + n_windows + {length - 1} AS stop)")
    return (
        runs.groupBy(*DOCUMENT_KEY)
        .agg(collect_set(span).alias("spans"))
        .selectExpr(
            *DOCUMENT_KEY,
            "sort_array(spans.start) AS starts",
            "sort_array(spans.stop) AS stops",
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "filter(starts, (start, index) -> coalesce(start > get(stops, index - 1), true)) AS start",
            "filter(stops, (stop, index) -> coalesce(get(starts, index + 1) > stop, true)) AS stop",
        )
        .select(*DOCUMENT_KEY, arrays_zip("start", "stop").alias("removed"))
    )
