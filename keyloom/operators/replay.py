"""Replay a change feed with primary key enforcement, without processing it row by row.

Whether a change applies depends on earlier verdicts, but the dependency is limited. After an otherwise valid insert,
the key exists even if the insert was rejected as a duplicate; after an otherwise valid delete, it does not; and no
other change affects its existence. Key existence is therefore a running aggregate, the verdicts derive from it, and the
row values are a second running aggregate. Both run over sorted slices, which spread a hot key across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from keyloom.functions.logic import first_matching_label, is_true
from keyloom.operators.changes import DELETE, INSERT, UPDATE
from keyloom.operators.relationships import filter_with_match
from keyloom.plans.lineage import Snapshot
from keyloom.plans.slices import sort_into_slices, with_running_aggregate

APPLIED = "applied"


def replay_changes(
    initial: DataFrame, changes: DataFrame, key: str, reject_reason: Column
) -> DataFrame:
    """Apply already deduplicated changes in ``change_id`` order, each to the state left by the previous ones.

    Returns ``change_id``, the key, ``op``, ``new_row``, ``verdict`` and ``row_after``, the key's row after the change
    (null if absent). The verdict is the first match among ``malformed``, ``repeated_key``, ``no_row``, a non-null
    ``reject_reason``, and :data:`APPLIED`. ``reject_reason`` may reference the change's own columns.
    """
    op = col("op")
    feed_df = Snapshot(
        changes.select(
            "change_id", key, "op", "new_row", reject_reason.alias("objection")
        )
    ).rows
    row_image = struct(*(name for name in initial.columns if name != key)).alias(
        "new_row"
    )
    seed_inserts_df = filter_with_match(initial, feed_df, key).select(
        key, lit(INSERT).alias("op"), row_image
    )
    sliced_df = sort_into_slices(
        feed_df.unionByName(seed_inserts_df, allowMissingColumns=True),
        [col(key), asc_nulls_first("change_id")],
    )

    is_well_formed = is_true(
        (op == DELETE) | (op.isin(INSERT, UPDATE) & isnotnull("new_row"))
    )
    sets_presence = is_well_formed & (op != UPDATE) & isnull("objection")
    state_df = with_running_aggregate(
        sliced_df, key, "settled", F.max, when(sets_presence, struct("change_id", "op"))
    )
    is_present = is_true(col("settled.op") == INSERT)
    violations = {
        "malformed": ~is_well_formed,
        "repeated_key": (op == INSERT) & is_present,
        "no_row": (op != INSERT) & ~is_present,
    }
    verdict = coalesce(first_matching_label(violations), "objection", lit(APPLIED))
    validated_df = Snapshot(
        state_df.withColumn("verdict", verdict).drop("settled", "objection")
    ).rows

    after_image = when(op != DELETE, col("new_row")).alias("row")
    applied_change = when(col("verdict") == APPLIED, struct("change_id", after_image))
    row_after = coalesce(applied_change, "earlier")["row"].alias("row_after")
    replayed_df = with_running_aggregate(
        validated_df, key, "earlier", F.max, applied_change
    ).filter("change_id IS NOT NULL")
    return replayed_df.select("change_id", key, "op", "new_row", "verdict", row_after)
