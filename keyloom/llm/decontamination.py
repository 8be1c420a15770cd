"""Benchmark decontamination: detect benchmark items in documents using only DataFrame operations.

1. Documents are split into sliding windows about as long as the items, and each window is fingerprinted with the
   SimHash of its word bigrams. Item lengths are rounded down to a few window sizes. Document windows have a stride of
   four words, while items are indexed at every offset, so an exact copy always contains a window with an indexed
   fingerprint. Items are also indexed with windows under half that size, one of which nearly always stays within the
   search radius in an edited copy.
2. Multi-index hashing over the fingerprint blocks finds every pair of windows within a Hamming radius.
3. Around each candidate pair, every window of the item's length is verified by exact weighted shingle overlap.

Items too short for a window are matched exactly at every word offset. The index is broadcast in batches of bounded
size. Only documents with a candidate match are tokenised again.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    log1p,
    lower,
    posexplode,
    posexplode_outer,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from keyloom.llm.documents import (
    DOCUMENT_KEY,
    all_matches,
    select_keyed_texts,
    shingles,
    inner_join_findings,
    anti_join_findings,
)
from keyloom.llm.multi_index import N_BLOCKS, join_within_radius
from keyloom.llm.window_hashes import with_fingerprints
from keyloom.operators.joins import lookup_join
from keyloom.operators.ranking import ascending, with_position
from keyloom.plans.lineage import Snapshot, leaves_only_result, read_snapshots

# Thai, Lao, kana and Chinese are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF"

# The leading a-z is a fast path: it doesn't change the matches, but lets most letters skip the slow Unicode check.
WORD_PATTERN = rf"[a-z[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[{_UNSPACED_SCRIPT_RANGES}&&\p{{L}}]"

# Measured in word bigrams. Sizes are odd to avoid ties in SimHash's per-bit majority vote.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 21, 27, 35, 45, 55)
_MIN_PARTIAL_WINDOW_SIZE = 5
_STRIDE = 4
_WORDS_PER_CHUNK = 4096

# Weights are fixed-point integers in this unit, so their sums don't depend on row order.
_WEIGHT_UNIT = 1e-9


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and search settings for benchmark leak detection.

    A passage is either a full item of any length, or a line with at least ``min_line_words`` words that is unique to
    one item. It counts as leaked when a document window of the same length contains at least ``min_similarity`` of
    its total shingle weight. Shingles are TF-IDF weighted: count in the passage times inverse frequency across items.
    Items of up to four words require an exact match.

    Copies that differ only in case, whitespace and punctuation are always detected. Edited copies are detected if one
    of their windows is within Hamming distance ``radius``. At most ``max_index_rows`` index entries are broadcast at
    once; a larger index requires additional passes over the documents. A passage has about four entries per word.
    """

    shingle_length: int = 3
    min_similarity: float = 0.8
    min_line_words: int = 5
    radius: int = 7
    max_index_rows: int = 2_000_000

    def __post_init__(self):
        counts = (self.shingle_length, self.min_line_words, self.max_index_rows)
        if min(counts) < 1 or self.radius < 0 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                f"{self} needs positive counts, a radius, and a similarity above 0 and up to 1"
            )
        if self.shingle_length > _STRIDE + 1:
            raise ValueError(
                f"a shingle must fit into the shortest passage with a window, of {_STRIDE + 1} words"
            )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag, highest ``similarity`` (0 if clean) and ``leaks``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``leaks`` has one entry per matched item, with its
    highest ``similarity``, the zero-based ``first_word`` of that match, and the passage's ``n_words``, which helps
    identify short matches that may be coincidental. Ties go to the earliest match, then to the longest.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``. Other columns are ignored.
    Null and empty texts are never flagged, and an empty benchmark flags nothing. Items without words are skipped and
    duplicate items count once. Texts and items are never truncated.
    """
    leaks = _find_leaks(docs, benchmark, search)
    return lookup_join(
        select_keyed_texts(docs), leaks, DOCUMENT_KEY, "left", null_safe=True
    ).select(
        "doc_id",
        isnotnull("leaks").alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the documents that :func:`flag_contaminated` would flag, preserving all input columns."""
    return anti_join_findings(docs, _find_leaks(docs, benchmark, search))


@leaves_only_result
def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    passages = _extract_passages(benchmark, search)
    long_passages = passages.rows.filter(F.size("words") > _STRIDE)
    candidates = _find_candidate_spans(
        docs, long_passages, passages.measures["sizes"] or WINDOW_SIZES[:1], search
    )
    weights = Snapshot(
        _compute_shingle_weights(long_passages, search.shingle_length)
    ).rows
    shared_shingles = lookup_join(
        _extract_candidate_shingles(docs, candidates, search.shingle_length),
        weights,
        ["passage", "shingle"],
    )
    matches = _compute_window_similarities(
        shared_shingles, search.shingle_length
    ).filter(F.round("similarity", 12) >= search.min_similarity)
    if short_lengths := passages.measures["short_lengths"]:
        exact_matches = _find_exact_matches(
            docs,
            passages.rows.filter(F.size("words") <= _STRIDE),
            short_lengths,
            search,
        )
        matches = exact_matches.unionByName(matches.select(*exact_matches.columns))

    leak_expr = "max_by(struct(item_id, similarity, first_word, n_words), struct(similarity, -first_word, n_words)) AS leak"
    best_matches = matches.groupBy(*DOCUMENT_KEY, "item_id").agg(expr(leak_expr))
    return best_matches.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("leak")).alias("leaks")
    )


def _extract_passages(benchmark: DataFrame, search: LeakSearchConfig) -> Snapshot:
    """Return a snapshot of each ``passage`` with its ``item_id``, ``words`` and window ``sizes``."""
    items = benchmark.select("item_id", _words("text").alias("words")).filter(
        "size(words) > 0"
    )
    unique_lines = (
        benchmark.select("item_id", explode(split("text", "\n")).alias("line"))
        .groupBy(_words("line").alias("words"))
        .agg(F.min("item_id").alias("item_id"), F.max("item_id").alias("last_item_id"))
        .filter(
            expr("item_id <=> last_item_id")
            & (F.size("words") >= search.min_line_words)
        )
    )
    full_size = _largest_window_size(F.size("words") - _STRIDE)
    partial_size = least(
        full_size,
        _largest_window_size(
            greatest(full_size / 2 - 1, lit(_MIN_PARTIAL_WINDOW_SIZE))
        ),
    )
    sizes = when(full_size.isNotNull(), array_distinct(array(full_size, partial_size)))
    passages = items.union(unique_lines.select(*items.columns)).distinct()
    return Snapshot(
        passages.withColumns({"passage": xxhash64("item_id", "words"), "sizes": sizes}),
        sizes=sort_array(array_distinct(flatten(collect_set("sizes")))),
        short_lengths=sort_array(collect_set(when(isnull("sizes"), F.size("words")))),
    )


def _largest_window_size(max_size: Column) -> Column:
    return array_max(F.filter(lit(list(WINDOW_SIZES)), lambda size: size <= max_size))


@leaves_only_result
def _find_candidate_spans(
    docs: DataFrame, passages: DataFrame, sizes: Sequence[int], search: LeakSearchConfig
) -> DataFrame:
    """Return, per document with candidates, the ``[start, stop)`` spans (``stretches``) that may match a ``passage``.

    Each matching pair of windows gives an estimated position for the passage, which is padded by the passage's length
    on both sides. Nearby pairs are merged into one span, so a word is in at most four spans of the same passage.
    """
    doc_windows = _build_document_windows(docs, sizes)

    def find_spans(index: DataFrame) -> DataFrame:
        return (
            join_within_radius(doc_windows, index, search.radius)
            .withColumn("place", expr("greatest(chunk + start - offset, 0)"))
            .groupBy(*DOCUMENT_KEY, "passage", expr("place DIV n_words"))
            .agg(
                expr("min(greatest(place - n_words, 0)) AS start"),
                expr("max(place + 2 * n_words) AS stop"),
            )
            .selectExpr(*DOCUMENT_KEY, "struct(passage, start, stop) AS stretch")
        )

    passage_windows = _build_passage_windows(passages, sizes)
    spans = _search_index_in_batches(
        passage_windows, max(search.max_index_rows // N_BLOCKS, 1), find_spans
    )
    return spans.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("stretch")).alias("stretches")
    )


def _find_exact_matches(
    docs: DataFrame,
    passages: DataFrame,
    lengths: Sequence[int],
    search: LeakSearchConfig,
) -> DataFrame:
    """Find exact matches of passages with the given ``lengths``, and return their ``first_word`` in each document."""
    doc_ngrams = (
        _split_into_chunks(docs, max(lengths))
        .selectExpr(
            "*",
            f"explode(sequence(0, least({_WORDS_PER_CHUNK - 1}, size(words)))) AS start",
        )
        .withColumn("n_words", explode(lit(list(lengths))))
        .withColumn("words", expr("slice(words, start + 1, n_words)"))
    )

    def find_first_matches(index: DataFrame) -> DataFrame:
        grouped_matches = doc_ngrams.join(
            broadcast(index), ["n_words", "words"]
        ).groupBy(*DOCUMENT_KEY, "item_id", "n_words")
        return grouped_matches.agg(
            expr("min(chunk + start) AS first_word"), lit(1.0).alias("similarity")
        )

    index = passages.selectExpr("item_id", "size(words) AS n_words", "words")
    return _search_index_in_batches(index, search.max_index_rows, find_first_matches)


def _search_index_in_batches(
    index: DataFrame, batch_size: int, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``search`` on each batch of ``batch_size`` index rows and union the results."""
    numbered = with_position(index, ascending(*index.columns), "entry")
    batch_filters = (
        col("entry").between(offset + 1, offset + batch_size)
        for offset in range(0, numbered.count() or 1, batch_size)
    )
    return read_snapshots(
        [
            Snapshot(search(numbered.filter(in_batch).drop("entry")))
            for in_batch in batch_filters
        ]
    )


def _build_passage_windows(passages: DataFrame, sizes: Sequence[int]) -> DataFrame:
    window_starts = _add_shingle_hashes(passages).selectExpr(
        "*", "explode(sequence(0, size(words) - 1 - array_min(sizes))) AS start"
    )
    window_size = lit(list(sizes))[col("table")]
    return (
        _fingerprint_windows(window_starts, sizes)
        .filter(
            array_contains("sizes", window_size)
            & (col("start") + window_size < F.size("words"))
        )
        .selectExpr(
            "passage",
            "start AS offset",
            "size(words) AS n_words",
            "table",
            "fingerprint AS indexed",
        )
    )


def _build_document_windows(docs: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return one row per document window, with ``start`` relative to the beginning of its ``chunk``."""
    start_expr = f"explode(sequence(0, least({_WORDS_PER_CHUNK - 1}, size(words)), {_STRIDE})) AS start"
    window_starts = _add_shingle_hashes(
        _split_into_chunks(docs, max(sizes))
    ).selectExpr("*", start_expr)
    return _fingerprint_windows(window_starts, sizes).select(
        *DOCUMENT_KEY, "chunk", "start", "table", "fingerprint"
    )


def _split_into_chunks(docs: DataFrame, overlap: int) -> DataFrame:
    """Split each text's ``words`` into overlapping chunks to bound row size. ``chunk`` is the starting word offset."""
    return (
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY, _words("text").alias("words"))
        .selectExpr(
            "*", f"explode(sequence(0, size(words), {_WORDS_PER_CHUNK})) AS chunk"
        )
        .withColumn(
            "words", F.slice("words", col("chunk") + 1, _WORDS_PER_CHUNK + overlap)
        )
    )


def _add_shingle_hashes(df: DataFrame) -> DataFrame:
    """Add bigram ``hashes``. With unigrams, frequent words would dominate and make unrelated windows look similar."""
    return df.withColumn(
        "hashes",
        expr(
            "transform(words, (word, index) -> xxhash64(word, get(words, index + 1)))"
        ),
    )


def _fingerprint_windows(window_starts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return one fingerprint row per ``start`` and window size. Each size has its own ``table`` in the index."""
    fingerprints = with_fingerprints(window_starts, sizes)
    return fingerprints.select(
        *window_starts.columns,
        posexplode_outer("fingerprints").alias("table", "fingerprint"),
    )


def _extract_candidate_shingles(
    docs: DataFrame, candidates: DataFrame, shingle_length: int
) -> DataFrame:
    """Return each ``shingle`` in the candidate spans, with its ``position`` in the text and candidate ``passage``."""
    return (
        inner_join_findings(docs, candidates)
        .withColumn("words", _words("text"))
        .select(*DOCUMENT_KEY, "words", inline("stretches"))
        .selectExpr(
            *DOCUMENT_KEY,
            "passage",
            "start",
            "slice(words, start + 1, stop - start) AS words",
        )
        .distinct()
        .select(
            *DOCUMENT_KEY,
            "passage",
            "start",
            posexplode(shingles("words", shingle_length)).alias("offset", "shingle"),
        )
        .selectExpr(*DOCUMENT_KEY, "passage", "start + offset AS position", "shingle")
    )


def _compute_window_similarities(
    shared_shingles: DataFrame, shingle_length: int
) -> DataFrame:
    """Compute the sliding-window ``similarity`` between text and passage at each ``first_word`` where it can change.

    Uses a running sum: a shingle's weight is added when it enters the window and subtracted when it leaves. A repeated
    shingle enters only after its previous occurrence has left, so it is never double-counted.
    """
    partition_cols = [*DOCUMENT_KEY, "item_id", "passage", "n_words", "total_weight"]
    prev_position = lag("position").over(
        Window.partitionBy(*partition_cols, "shingle").orderBy("position")
    )
    matched_weight = F.sum("change").over(
        Window.partitionBy(*partition_cols).orderBy("first_word")
    )
    return (
        shared_shingles.repartition(*partition_cols)
        .withColumn(
            "enters", greatest(_first_window_start(shingle_length), prev_position + 1)
        )
        .selectExpr(
            *partition_cols,
            "stack(2, enters, weight, position + 1, -weight) AS (first_word, change)",
        )
        .withColumn("similarity", matched_weight / col("total_weight"))
    )


def _compute_shingle_weights(passages: DataFrame, shingle_length: int) -> DataFrame:
    """Compute the TF-IDF ``weight`` of each distinct ``shingle`` per passage, and the passage's ``total_weight``."""
    shingle = explode(shingles("words", shingle_length)).alias("shingle")
    counts = passages.select(
        "passage", "item_id", F.size("words").alias("n_words"), "words"
    ).select("*", shingle)
    counts = counts.groupBy("passage", "item_id", "n_words", "shingle").count()
    n_items = passages.select("item_id").distinct().count()
    item_frequency = count_distinct(struct("item_id"))
    idf = counts.groupBy("shingle").agg(
        ceil(log1p(n_items / item_frequency) / _WEIGHT_UNIT).alias("rarity")
    )
    return (
        lookup_join(counts, idf, "shingle")
        .selectExpr(
            "passage", "item_id", "n_words", "shingle", "count * rarity AS weight"
        )
        .withColumn("total_weight", F.sum("weight").over(Window.partitionBy("passage")))
    )


def _words(text_col: str) -> Column:
    return all_matches(lower(text_col), WORD_PATTERN)


def _first_window_start(shingle_length: int) -> Column:
    """Return the start of the first window of ``n_words`` words that fully contains the shingle at ``position``."""
    return expr(f"greatest(position + {shingle_length} - n_words, 0)")
