"""Row version history (SCD Type 2) and point-in-time (as-of) joins.

Both rely on a single distributed sort, which spreads the changes of a skewed key across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, isnull, lit, struct

from keyloom.operators.changes import filter_effective_changes
from keyloom.plans.lineage import Snapshot, leaves_only_result
from keyloom.plans.slices import sort_into_slices, with_running_aggregate


@leaves_only_result
def row_versions(initial: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return one row per interval in which a key existed with the same values, applying changes in ``change_id`` order.

    The result has the key, ``version_no`` starting at 1, the value columns, and ``valid_from`` and ``valid_to``,
    the ``changed_at`` of the changes that opened and closed the version. No-op changes are skipped, which
    also deduplicates redelivered changes.
    """
    row_image = struct(*(name for name in initial.columns if name != key))
    states = filter_effective_changes(changes).select(
        key, "change_id", "changed_at", "new_row"
    )
    states = states.unionByName(
        initial.select(key, row_image.alias("new_row")), allowMissingColumns=True
    )
    sliced = sort_into_slices(states, [col(key), asc_nulls_first("change_id")])

    with_previous = with_running_aggregate(
        sliced, key, "previous", F.max, struct("change_id", "new_row")
    )
    transitions = Snapshot(
        with_previous.filter("NOT new_row <=> previous.new_row").drop("previous")
    ).rows
    with_next = with_running_aggregate(
        transitions,
        key,
        "next",
        F.min,
        struct("change_id", "changed_at"),
        backwards=True,
    )
    versions = Snapshot(with_next.filter("new_row IS NOT NULL")).rows
    return with_running_aggregate(versions, key, "n_before", F.sum, lit(1)).selectExpr(
        key,
        "coalesce(n_before, 0) + 1 AS version_no",
        "new_row.*",
        "changed_at AS valid_from",
        "next.changed_at AS valid_to",
    )


def as_of_join(
    df: DataFrame, events: DataFrame, key: str, moment: str, name: str
) -> DataFrame:
    """Add a struct column ``name`` with the latest event for each row's key at or before its ``moment``, or null.

    The first non-key column of ``events`` is the event time. The remaining columns break ties, with the highest value
    preferred. Null keys and times never match. Rows and events are unioned and sorted, which avoids a range join.
    """
    event_cols = [column for column in events.columns if column != key]
    valid_events = events.dropna(subset=[key, event_cols[0]])
    timeline = df.unionByName(
        valid_events.select(
            key, col(event_cols[0]).alias(moment), struct(*event_cols).alias("_event")
        ),
        allowMissingColumns=True,
    )
    sliced = sort_into_slices(
        timeline, [col(key), asc_nulls_first(moment), isnull("_event")]
    )
    return (
        with_running_aggregate(sliced, key, name, F.max, col("_event"))
        .filter("_event IS NULL")
        .select(*df.columns, name)
    )
