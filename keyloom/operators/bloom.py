"""A Bloom filter semi join for key sets that are highly selective but too large to broadcast.

A Bloom filter needs about a dozen bits per key, whereas a broadcast hash table needs dozens of bytes. This is a
split-block filter (Putze, Sanders and Singler, 2007): a key's hash selects one block and one bit in each of its eight
words. The filter is a table of blocks, built by an aggregation and probed by a broadcast join, all in generated code.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from keyloom.functions.columns import JoinKey, get_join_key_mapping
from keyloom.functions.logic import all_of, any_null
from keyloom.operators.joins import lookup_join
from keyloom.plans.lineage import Snapshot

BITS_PER_KEY = 12
MAX_FILTER_BYTES = 256 << 20

_WORDS = [f"_word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)

# With fewer bits per key, the false positive rate exceeds 50%.
_MIN_BITS_PER_KEY = 3


def bloom_semi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: JoinKey,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the exact left semi join, prefiltered so that only about 0.5% of non-matching rows reach the shuffle.

    The distinct keys of ``right_df`` are materialised and counted to size the Bloom filter. Its size is capped at
    ``max_filter_bytes``, beyond which more keys raise the false positive rate. The filter is skipped if it would be too
    saturated to help, or if the key set is small enough for Spark to broadcast.
    """
    right_key_cols = list(get_join_key_mapping(on).values())
    keys = Snapshot(
        right_df.select(*right_key_cols).filter(~any_null(right_key_cols)).distinct()
    )
    n_bits = min(keys.count * BITS_PER_KEY, 8 * max_filter_bytes)
    if n_bits >= keys.count * _MIN_BITS_PER_KEY and not keys.fits_broadcast():
        left_df = apply_bloom_filter(left_df, keys.rows, on, n_bits)
    return lookup_join(left_df, keys.rows, on, "left_semi")


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: JoinKey, n_bits: int
) -> DataFrame:
    """Filter ``df``, without shuffling it, by a Bloom filter of ``keys_df``. Keeps all matches plus false positives."""
    key_mapping = get_join_key_mapping(on)
    common_types = [
        field.dataType
        for field in df.select(*key_mapping)
        .union(keys_df.select(*key_mapping.values()))
        .schema
    ]

    # Use an odd number of blocks so that the block index depends on every bit of the hash.
    n_blocks = math.ceil(n_bits / _BLOCK_BITS) | 1

    def compute_block_and_masks(
        key_cols: Sequence[str],
    ) -> tuple[Column, dict[str, Column]]:
        key_hash = xxhash64(
            *(
                col(name).cast(data_type)
                for name, data_type in zip(key_cols, common_types)
            )
        )
        bit_positions = (
            shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
            for index in range(len(_WORDS))
        )
        masks = (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        return pmod(key_hash, lit(n_blocks)), dict(zip(_WORDS, masks))

    block, masks = compute_block_and_masks(list(key_mapping.values()))
    bloom_df = keys_df.groupBy(block.alias("_block")).agg(
        *(bit_or(mask).alias(word) for word, mask in masks.items())
    )
    block, masks = compute_block_and_masks(list(key_mapping))
    all_bits_set = all_of(
        col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()
    )
    return df.join(
        broadcast(bloom_df), (block == col("_block")) & all_bits_set, "left_semi"
    )
