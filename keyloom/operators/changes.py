"""Change data capture (CDC): diffing snapshots, validating change logs and maintaining counters incrementally.

A change record has an ``op`` (``insert``, ``update`` or ``delete``), the row's key, and the structs ``old_row`` and
``new_row``, which hold the before and after images of the non-key columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from keyloom.functions.columns import Key, get_key_columns
from keyloom.functions.logic import first_matching_label
from keyloom.operators.joins import lookup_join
from keyloom.operators.ranking import ascending, with_position

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def filter_effective_changes(changes: DataFrame) -> DataFrame:
    """Keep inserts and updates with a non-null ``new_row``, and all deletes, setting their ``new_row`` to null."""
    op = col("op")
    valid_df = changes.filter(
        (op == DELETE) | (op.isin(INSERT, UPDATE) & isnotnull("new_row"))
    )
    return valid_df.withColumn("new_row", when(op != DELETE, col("new_row")))


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: Key) -> DataFrame:
    """Return the changes from ``old_df`` to ``new_df``, comparing null-safely. Keys must be unique and non-null."""
    keys = get_key_columns(key)
    image = struct(*(name for name in old_df.columns if name not in keys))
    joined_df = old_df.select(*keys, image.alias("old_row")).join(
        new_df.select(*keys, image.alias("new_row")), keys, "full"
    )
    op = first_matching_label(
        {
            INSERT: isnull("old_row"),
            DELETE: isnull("new_row"),
            UPDATE: col("old_row") != col("new_row"),
        }
    )
    return joined_df.select(*keys, op.alias("op"), "old_row", "new_row").filter(
        "op IS NOT NULL"
    )


def check_continuity(initial_df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Compare the before image of each distinct change with the after image of the key's previous change.

    A key's first change is compared with its row in ``initial_df``. The result has ``change_id``, the key,
    ``previous_change_id`` and a ``finding``: ``ok``, ``row_was_absent``, ``row_was_present`` or ``image_differs``.

    A window partitioned by key would put a hot key's entire history in one task. To avoid that skew, changes are
    numbered with a distributed sort and self-joined on the preceding row number.
    """
    deduplicated_df = changes.select("change_id", key, "old_row", "new_row").distinct()
    history_df = with_position(deduplicated_df, ascending(key, "change_id"), "step")
    prev_df = history_df.selectExpr(
        key,
        "step + 1 AS step",
        "change_id AS previous_change_id",
        "new_row AS left_row",
    )
    baseline_df = initial_df.select(
        key,
        struct(*(name for name in initial_df.columns if name != key)).alias(
            "first_row"
        ),
    )
    joined_df = lookup_join(
        history_df.join(prev_df, [key, "step"], "left"), baseline_df, key, "left"
    )

    expected_row = when(isnull("previous_change_id"), col("first_row")).otherwise(
        col("left_row")
    )
    findings = {
        "ok": col("old_row").eqNullSafe(expected_row),
        "row_was_absent": expected_row.isNull(),
        "row_was_present": isnull("old_row"),
        "image_differs": lit(True),
    }
    return joined_df.select(
        "change_id",
        key,
        "previous_change_id",
        first_matching_label(findings).alias("finding"),
    )


def compute_count_deltas(changes: DataFrame, parent_key: str) -> DataFrame:
    """Return the net ``delta`` in child row count per parent key. ``changes`` must already be deduplicated.

    An insert counts +1 for the new parent, a delete counts -1 for the old parent, and an update does both. The sum is
    order-independent, so late-arriving changes need no special handling.
    """
    op = col("op")
    deltas = array(
        struct(
            when(op.isin(INSERT, UPDATE), col("new_row")[parent_key]).alias(parent_key),
            lit(1).alias("step"),
        ),
        struct(
            when(op.isin(DELETE, UPDATE), col("old_row")[parent_key]).alias(parent_key),
            lit(-1).alias("step"),
        ),
    )
    return (
        changes.select(inline(deltas))
        .dropna()
        .groupBy(parent_key)
        .agg(F.sum("step").alias("delta"))
    )


def apply_count_deltas(
    parents: DataFrame, deltas: DataFrame, key: str, counter_col: str
) -> DataFrame:
    """Add each parent's ``delta`` to its counter column. Deltas with no matching parent are ignored."""
    updated_count = col(counter_col) + coalesce("delta", lit(0))
    return (
        parents.join(deltas, key, "left")
        .withColumn(counter_col, updated_count)
        .select(*parents.columns)
    )
