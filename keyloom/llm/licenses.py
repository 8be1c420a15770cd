"""License notice detection with an exact set-similarity join, using only DataFrame operations.

A block is a paragraph, and its tokens are its word bigrams. It matches a notice if it contains a given fraction
of the notice's tokens. The join follows Xiao, Wang, Lin and Yu (2008): tokens are ordered by ascending corpus
frequency, and candidate pairs are pruned by a prefix filter (the prefixes share a token), a length filter (both
sets are large enough) and a positional filter (enough tokens follow the shared one). The rest are verified exactly.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from keyloom.llm.documents import (
    DOCUMENT_KEY,
    all_matches,
    ascii_lower,
    select_keyed_texts,
)
from keyloom.llm.license_notices import NOTICES, PHRASES, Notice
from keyloom.operators.joins import lookup_join
from keyloom.plans.lineage import Snapshot, leaves_only_result

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r]*\n"
MIN_CONTAINMENT = 0.8


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[Notice] = NOTICES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Label each document with the licenses it mentions or whose notice it contains.

    ``n_base`` counts occurrences of the lower-case ``phrases``, matched as consecutive words. ``first_word`` and
    ``last_word`` are the zero-based start positions of the first and last occurrence, and ``base_labels`` holds the
    matched phrases' labels. ``labels`` adds those of the matching notices, and ``score`` is their highest
    containment, or 0. Labels are deduplicated, sorted and comma-separated; tied notices all contribute a label.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``; empty input gives no rows.
    Other columns are ignored. A null or empty text has no words and no labels. Long texts are not truncated.
    """
    matches = match_notices(docs, notices, min_containment)
    max_family_containment = F.max("containment").over(
        Window.partitionBy(*DOCUMENT_KEY, "block", "family")
    )
    notice_labels = (
        matches.withColumn("best", max_family_containment)
        .filter("containment = best")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("label").alias("noticed"), F.max("containment").alias("score"))
    )
    return lookup_join(
        _find_phrases(docs, phrases),
        notice_labels,
        DOCUMENT_KEY,
        "left",
        null_safe=True,
    ).select(
        "doc_id",
        "n_words",
        size("places").cast("bigint").alias("n_base"),
        array_min("places.start").cast("bigint").alias("first_word"),
        array_max("places.start").cast("bigint").alias("last_word"),
        _format_labels(col("places.label")).alias("base_labels"),
        _format_labels(concat("places.label", coalesce("noticed", array()))).alias(
            "labels"
        ),
        coalesce("score", lit(0.0)).alias("score"),
    )


@leaves_only_result
def match_notices(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    min_containment: float = MIN_CONTAINMENT,
    block_break: str = PARAGRAPH_BREAK_PATTERN,
) -> DataFrame:
    """Return each pair of zero-based ``block`` and ``notice`` indices whose ``containment`` meets the threshold.

    Rows also include the document key and the notice's ``label`` and ``family``. Tokens that occur in no notice
    are filtered out at the scan, since they cannot add to an overlap. Only data derived from ``notices`` is
    broadcast. A notice with fewer than two words has no tokens.
    """
    if not 0 < min_containment <= 1 or not notices:
        raise ValueError(
            "the join needs a notice and a containment above 0 and up to 1"
        )
    notice_tokens = _build_notice_tokens(docs.sparkSession, notices)
    blocks = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, posexplode(split("text", block_break)).alias("block", "text")
    )
    block_tokens = Snapshot(
        _explode_bigrams(blocks).join(broadcast(notice_tokens), "token", "left_semi")
    ).rows

    frequencies = (
        block_tokens.select("token")
        .union(notice_tokens.select("token"))
        .groupBy("token")
        .count()
    )
    rank = row_number().over(Window.orderBy("count", "token"))
    token_ranks = Snapshot(frequencies.select("token", rank.alias("rank"))).rows

    required_overlap = ceil(
        size("wanted") * lit(min_containment).cast("decimal(10,9)")
    ).cast("int")
    notice_prefixes = (
        _collect_token_ranks(notice_tokens, token_ranks, "wanted")
        .withColumn("needed", required_overlap)
        .selectExpr(
            "*",
            "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_at, rank)",
        )
    )
    min_overlap = notice_prefixes.agg(F.min("needed")).first()[0] or 1
    block_prefixes = (
        _collect_token_ranks(block_tokens, token_ranks, "held")
        .filter(size("held") >= min_overlap)
        .selectExpr(
            "*",
            f"posexplode(slice(held, 1, size(held) - {min_overlap} + 1)) AS (held_at, rank)",
        )
    )
    length_filter = expr("size(held) >= needed")
    positional_filter = expr(
        "least(size(held) - held_at, size(wanted) - wanted_at) >= needed"
    )
    candidates = block_prefixes.join(broadcast(notice_prefixes), "rank").filter(
        length_filter & positional_filter
    )

    # The join emits a pair once per shared prefix token, so deduplicate by keeping only the lowest rank.
    overlap = array_intersect("held", "wanted")
    return candidates.filter(
        (size(overlap) >= col("needed")) & (array_min(overlap) == col("rank"))
    ).select(
        *DOCUMENT_KEY,
        "block",
        "notice",
        "label",
        "family",
        (size(overlap) / size("wanted")).alias("containment"),
    )


def _tokenize_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn(
        "words", all_matches(ascii_lower("text"), WORD_PATTERN)
    ).drop("text")


def _explode_bigrams(texts: DataFrame) -> DataFrame:
    """Return one row per word bigram, replacing ``text`` with a ``token`` column."""
    bigrams_sql = "arrays_zip(slice(words, 1, greatest(size(words) - 1, 0)), slice(words, 2, size(words)))"
    return (
        _tokenize_words(texts)
        .selectExpr("* EXCEPT (words)", f"inline({bigrams_sql}) AS (word, next_word)")
        .selectExpr(
            "* EXCEPT (word, next_word)", "concat(word, ' ', next_word) AS token"
        )
    )


def _build_notice_tokens(spark: SparkSession, notices: Sequence[Notice]) -> DataFrame:
    rows = array(
        *(struct(*map(lit, (index, *notice))) for index, notice in enumerate(notices))
    )
    return _explode_bigrams(
        spark.range(1, numPartitions=1)
        .select(inline(rows))
        .toDF("notice", *Notice._fields)
    )


def _collect_token_ranks(
    tokens: DataFrame, token_ranks: DataFrame, output_col: str
) -> DataFrame:
    """Collect distinct token ranks per block or notice, rarest first. The notice vocabulary bounds the array size."""
    group_cols = tokens.drop("token").columns
    return (
        tokens.join(broadcast(token_ranks), "token")
        .groupBy(*group_cols)
        .agg(sort_array(collect_set("rank")).alias(output_col))
    )


def _find_phrases(docs: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    empty_array = array().cast("array<struct<start: int, label: string>>")
    matches = concat(
        empty_array,
        *(
            _find_phrase_positions(re.findall(WORD_PATTERN, phrase), label)
            for phrase, label in phrases.items()
        ),
    )
    return _tokenize_words(select_keyed_texts(docs)).select(
        *DOCUMENT_KEY,
        size("words").cast("bigint").alias("n_words"),
        matches.alias("places"),
    )


def _find_phrase_positions(phrase: Sequence[str], label: str) -> Column:
    """Return the start position and label of each match, skipping texts that lack the phrase's first word."""
    starts = F.filter(
        sequence(lit(0), size("words") - 1),
        lambda start: F.slice("words", start + 1, len(phrase)) == lit(list(phrase)),
    )
    matches = transform(
        starts, lambda start: struct(start.alias("start"), lit(label).alias("label"))
    )
    return when(array_contains("words", phrase[0]), matches).otherwise(array())


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
