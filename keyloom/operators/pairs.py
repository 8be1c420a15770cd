"""Many-to-many joins that materialise every matching pair.

Use these only when every pair is needed. To count matches or check that one exists, aggregate instead: see
``joins.aggregate_less_than_join`` and ``relationships.filter_multi_valued_keys``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from keyloom.functions.columns import Key, get_key_columns
from keyloom.operators.joins import lookup_join
from keyloom.plans.skew import shuffle_partitions

TILE_ROWS = 1_000
MAX_INLINE_ROWS = 1_000

_LEFT, _RIGHT = "_left_block", "_right_block"


def tiled_join(
    left: DataFrame, right: DataFrame, on: Key, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many equi-join, salting both sides so that no single task produces all pairs for a hot key.

    Adaptive query execution detects skew from input size, but a few megabytes of input can produce billions of
    pairs. Each side of a hot key is therefore split into blocks of about ``tile_rows`` distinct rows, and each
    combination of a left and a right block (a tile) is joined independently. Every pair is produced exactly once.
    """
    keys = get_key_columns(on)
    left = left.dropna(subset=keys)
    right = right.dropna(subset=keys)
    tagged_keys = left.select(*keys, lit(_LEFT).alias("_side")).union(
        right.select(*keys, lit(_RIGHT))
    )
    hot_keys = (
        tagged_keys.groupBy(*keys)
        .agg(
            *(
                ceil(count_if(col("_side") == side) / tile_rows).alias(side)
                for side in (_LEFT, _RIGHT)
            )
        )
        .filter(greatest(_LEFT, _RIGHT) > 1)
    )
    # An explicit partition count stops Spark from coalescing the tiles, whose input is small, back into one task.
    n_partitions = shuffle_partitions(left.sparkSession)

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        n_blocks, n_other_blocks = (
            greatest(side, lit(1)) for side in (salt_col, other_salt_col)
        )
        return (
            lookup_join(df, hot_keys, keys, "left")
            .withColumn(salt_col, pmod(xxhash64(*df.columns), n_blocks))
            .withColumn(other_salt_col, explode(sequence(lit(0), n_other_blocks - 1)))
            .repartition(n_partitions, *keys, _LEFT, _RIGHT)
        )

    pairs = salt_and_replicate(left, _LEFT, _RIGHT).join(
        salt_and_replicate(right, _RIGHT, _LEFT), [*keys, _LEFT, _RIGHT]
    )
    return pairs.drop(_LEFT, _RIGHT)


def pairs_with_shared_key(
    df: DataFrame,
    entity_col: str,
    on: Key,
    *,
    both_orders: bool = True,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return pairs of distinct entities with the same non-null value of ``on``, once per shared value.

    The output columns are ``<entity_col>``, ``other_<entity_col>`` and the join keys. If ``both_orders`` is false,
    each pair is returned only with the smaller entity first.
    """
    keys = get_key_columns(on)
    other_col = f"other_{entity_col}"
    entity_keys = df.select(entity_col, *keys).dropna().distinct()
    pairs = tiled_join(
        entity_keys,
        entity_keys.withColumnRenamed(entity_col, other_col),
        keys,
        tile_rows,
    )
    pair_filter = (
        col(entity_col) != col(other_col)
        if both_orders
        else col(entity_col) < col(other_col)
    )
    return pairs.filter(pair_filter).select(entity_col, other_col, *keys)


def cross_join(
    df: DataFrame, other_df: DataFrame, max_inline_rows: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Return the Cartesian product of two DataFrames, for example to build the complete grid of a report.

    If ``other_df`` has at most ``max_inline_rows`` rows, it is collected into an array and exploded in each task,
    which avoids shuffling ``df``. Larger inputs use a tiled join.
    """
    if other_df.count() <= max_inline_rows:
        row_array = other_df.agg(collect_list(struct(*other_df.columns))).scalar()
        return df.withColumn("_choices", row_array).select(
            *df.columns, inline("_choices")
        )
    # Use a dummy join key that is always 0. A literal would be constant-folded, leaving a join without keys.
    left, right = (
        side.withColumn("_all", pmod(F.hash(*side.columns), lit(1)))
        for side in (df, other_df)
    )
    return tiled_join(left, right, "_all").drop("_all")
