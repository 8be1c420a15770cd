"""Hamming-distance join on 64-bit fingerprints, using only DataFrame operations.

Implements multi-index hashing (Norouzi, Punjani and Fleet, 2012). A fingerprint is indexed under each of its four
blocks, and a probe looks up each of its own blocks with a few bits flipped. Nearly all of those lookups would miss,
so they are pre-filtered with two 8 KB bitmaps per block: one of the indexed values, and one of the values that some
probe mask maps to an indexed value.
"""

from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

N_BLOCKS = 4

_BLOCK_BITS = 64 // N_BLOCKS
_BITMAP_WORDS = (1 << _BLOCK_BITS) // 64


def join_within_radius(probes: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Join each probe's ``fingerprint`` to every ``indexed`` fingerprint within Hamming distance ``radius``.

    Both sides need a ``table`` column, a small non-negative integer that is part of the join key. A pair is returned
    once per matching block, and nulls never match. The probes are not shuffled. The index is broadcast, with
    :data:`N_BLOCKS` entries per row regardless of the radius, so the caller must limit its size.
    """
    entries = (
        index.dropna(subset=["table", "indexed"])
        .withColumn("block", explode(lit(list(range(N_BLOCKS)))))
        .withColumn("value", _block_value("indexed"))
    )
    lookups = (
        probes.join(broadcast(_build_block_bitmaps(entries, radius)), "table")
        .withColumn("own_value", _block_value("fingerprint"))
        .filter(_is_bit_set("in_reach", "own_value"))
        .withColumn("mask", explode("masks"))
        .withColumn("value", expr("own_value ^ mask"))
        .filter(_is_bit_set("occupied", "value"))
        .select(*probes.columns, _key())
    )
    candidates = lookups.join(
        broadcast(entries.select(*index.drop("table").columns, _key())), "key"
    )
    return candidates.filter(expr("bit_count(fingerprint ^ indexed)") <= radius).drop(
        "key"
    )


def generate_probe_masks(radius: int) -> Iterator[tuple[int, int]]:
    """Yield the ``(block, mask)`` pairs to probe, where the mask holds the bits to flip before the lookup.

    The per-block flip limits are chosen so that exceeding all of them would exceed ``radius``. By the pigeonhole
    principle, every fingerprint within the radius therefore matches at least one probe.
    """
    for block in range(N_BLOCKS):
        for n_flips in range((radius - block) // N_BLOCKS + 1):
            for bits in combinations(range(_BLOCK_BITS), n_flips):
                yield block, sum(1 << bit for bit in bits)


def _build_block_bitmaps(entries: DataFrame, radius: int) -> DataFrame:
    """Return the probe ``masks`` and the ``occupied`` and ``in_reach`` bitmaps for each table and block."""
    masks_sql = ", ".join(
        f"struct({block} AS flipped_block, {mask} AS mask)"
        for block, mask in generate_probe_masks(radius)
    )
    masks = (
        entries.sparkSession.sql(f"SELECT inline(array({masks_sql}))")
        .groupBy(col("flipped_block").alias("block"))
        .agg(sort_array(collect_list("mask")).alias("masks"))
    )
    bitmap_words = (
        entries.join(broadcast(masks), "block")
        .selectExpr("table", "block", "value", "explode(masks) AS mask")
        .groupBy("table", "block", expr("(value ^ mask) >> 6 AS word"))
        .agg(
            expr("bit_or(if(mask = 0, 1L << value, 0L)) AS occupied"),
            expr("bit_or(1L << (value ^ mask)) AS in_reach"),
        )
    )
    bitmaps = {
        name: expr(
            f"transform(sequence(0, {_BITMAP_WORDS - 1}), word -> coalesce(words[word].{name}, 0L))"
        )
        for name in ("occupied", "in_reach")
    }
    return (
        bitmap_words.groupBy("table", "block")
        .agg(
            map_from_entries(collect_list(struct("word", struct(*bitmaps)))).alias(
                "words"
            )
        )
        .withColumns(bitmaps)
        .drop("words")
        .join(broadcast(masks), "block")
    )


def _block_value(fingerprint_col: str) -> Column:
    return expr(
        f"int(({fingerprint_col} >>> block * {_BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1})"
    )


def _is_bit_set(bitmap_col: str, value_col: str) -> Column:
    return expr(f"getbit({bitmap_col}[{value_col} >> 6], {value_col} & 63) = 1")


def _key() -> Column:
    return expr(f"((table * {N_BLOCKS} + block) << {_BLOCK_BITS}) | value AS key")
