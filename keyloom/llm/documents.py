"""Helpers for keying documents, tokenising text, and joining per-document findings back to the input rows."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

from keyloom.functions.columns import ColumnOrName, to_column
from keyloom.operators.joins import lookup_join

# The text hash distinguishes rows with a null or duplicate doc_id.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Number of leading text hash bits that select the bitmap row. The lowest six bits select the bit within that row.
_BITMAP_ROW_BITS = 21


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the :data:`DOCUMENT_KEY` columns and a non-null ``text``, followed by ``extra_cols``."""
    return docs.select(
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
        *extra_cols
    )


def dedup_priority() -> Column:
    """Return a :data:`DOCUMENT_KEY` sort key whose minimum is the duplicate to keep: ascending id, nulls last."""
    return struct(isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY)


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to findings that have one row per :data:`DOCUMENT_KEY`.

    Document columns are nested in a ``doc`` struct to avoid name collisions. ``how`` is ``left``, ``inner`` or
    ``left_semi``. Only documents that pass the bitmap filter (see :func:`inner_join_findings`) are shuffled.
    """
    if how == "left":
        return left_join_findings(_pack_documents(docs), findings)
    return lookup_join(
        prefilter_by_findings(_pack_documents(docs), findings),
        findings,
        DOCUMENT_KEY,
        how,
        null_safe=True,
    )


def inner_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Inner join the output of :func:`select_keyed_texts` to ``findings``. Intended for sparse findings.

    A bitmap of the findings' hashes (at most two million rows) is broadcast to filter out non-matching texts before
    the shuffle. Its false positive rate is below 1% per million findings, and the join drops those false positives.
    """
    return lookup_join(
        _filter_by_bitmap(select_keyed_texts(docs), findings, "left_semi"),
        findings,
        DOCUMENT_KEY,
        null_safe=True,
    )


def anti_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents with no match in ``findings``, preserving all columns. Intended for sparse findings.

    Documents are scanned twice, but only those that pass the bitmap filter (see :func:`inner_join_findings`) are
    shuffled.
    """
    unmatched, candidates = (
        _filter_by_bitmap(_pack_documents(docs), findings, how)
        for how in ("left_anti", "left_semi")
    )
    return unmatched.union(
        lookup_join(candidates, findings, DOCUMENT_KEY, "left_anti", null_safe=True)
    ).select("doc.*")


def prefilter_by_findings(texts: DataFrame, findings: DataFrame) -> DataFrame:
    """Filter keyed texts to those in ``findings`` without shuffling them. May keep a few bitmap false positives."""
    return _filter_by_bitmap(texts, findings, "left_semi")


def left_join_findings(texts: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join keyed texts to ``findings``, shuffling only the texts that pass the bitmap filter."""
    joined = lookup_join(
        prefilter_by_findings(texts, findings),
        findings,
        DOCUMENT_KEY,
        "left",
        null_safe=True,
    )
    return joined.unionByName(
        _filter_by_bitmap(texts, findings, "left_anti"), allowMissingColumns=True
    )


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def all_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return an array of all non-overlapping matches of a regular expression."""
    return regexp_extract_all(text, lit(pattern), 0)


def shingles(words: ColumnOrName, length: int) -> Column:
    """Return all space-joined n-grams of ``length`` words. Shorter input produces a single shingle.

    Pass a materialised column, since an expression would be re-evaluated for each shingle.
    """
    words = to_column(words)
    starts = sequence(lit(1), greatest(size(words) - length + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words, start, length), " ")
    )


def _pack_documents(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs, struct("*").alias("doc")).drop("text")


def _filter_by_bitmap(df: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Semi or anti join ``df`` to a broadcast bitmap of the findings' text hashes."""
    bitmap_row = shiftrightunsigned("text_hash", 64 - _BITMAP_ROW_BITS)
    bitmap = findings.groupBy(bitmap_row.alias("row")).agg(
        expr("bit_or(1L << int(text_hash & 63)) AS bits")
    )
    is_bit_set = (bitmap_row == col("row")) & expr(
        "getbit(bits, int(text_hash & 63)) = 1"
    )
    return df.join(broadcast(bitmap), is_bit_set, how)
