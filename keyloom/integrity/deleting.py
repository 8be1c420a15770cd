"""Atomic deletes from one or more tables, rolled back on a foreign key violation.

Foreign keys are checked once, against the state after all deletes. Parents can therefore be deleted together with
their children, as can rows that reference each other. Child tables are only searched for the keys being deleted, and
only the affected partitions of a partitioned table are rewritten.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, size

from keyloom.functions.logic import matching_labels
from keyloom.integrity.rules import DataModel
from keyloom.integrity.updating import BROKEN_RULES, find_orphaned_keys
from keyloom.operators.joins import flag_matches
from keyloom.operators.mutations import delete_from_table, delete_where
from keyloom.plans.lineage import Snapshot, snapshot_scope
from keyloom.sources.warehouse import Version, Warehouse


@dataclass(frozen=True)
class Purge:
    """Delete conditions keyed by table name. ``name`` is the purge's idempotency key across runs."""

    name: str
    conditions: Mapping[str, Column]

    def record_of(self, table: str) -> str:
        """Return the name of the audit table that stores the rows selected for deletion from ``table``."""
        return f"{self.name}_{table}"

    def remaining(self, version: Version, table: str) -> DataFrame:
        """Return the rows that would remain in a table after the purge."""
        return delete_where(version.read(table), self.conditions.get(table, lit(False)))


def delete_if_valid(
    warehouse: Warehouse, model: DataModel, purge: Purge
) -> dict[str, DataFrame]:
    """Delete from all of the purge's tables in one commit, or from none if that would orphan a row.

    Deletes don't cascade, and rows whose condition is null are kept. Pre-existing orphans don't block the purge.

    Returns the rows selected for deletion from each table, with an ``is_committed`` flag and the foreign keys that
    still reference them listed as ``<table>.<rule>`` in :data:`BROKEN_RULES`. The selected rows are also published to
    audit tables. A purge is attempted once: reruns return the recorded result until one of its tables is dropped or
    reloaded.
    """
    with warehouse.transaction() as transaction:
        is_first_run = not all(
            transaction.has_mark(table, purge.name) for table in purge.conditions
        )
        if is_first_run:
            for table in purge.conditions:
                with snapshot_scope():
                    transaction.replace(
                        purge.record_of(table),
                        _select_rows_to_delete(transaction, model, purge, table),
                    )
                transaction.mark(table, purge.name)
        audit_dfs = {
            table: transaction.read(purge.record_of(table))
            for table in purge.conditions
        }
        is_committed = all(
            df.filter(size(BROKEN_RULES) > 0).isEmpty() for df in audit_dfs.values()
        )
        if is_first_run and is_committed:
            for table, condition in purge.conditions.items():
                delete_from_table(transaction, table, condition)
    return {
        table: df.withColumn("is_committed", lit(is_committed))
        for table, df in audit_dfs.items()
    }


def _select_rows_to_delete(
    version: Version, model: DataModel, purge: Purge, table: str
) -> DataFrame:
    """Return the rows to delete, with the foreign keys that deleting them would violate.

    Rows of a parent table are materialized first, so that Spark knows whether it can broadcast their keys.
    """
    to_delete_df = version.read(table).filter(purge.conditions[table])
    references = model.references_to(table)
    if not references:
        return to_delete_df.withColumn(BROKEN_RULES, array().cast("array<string>"))
    flagged_df = to_delete_df = Snapshot(to_delete_df).rows
    violation_flags = {}
    for index, (child, key) in enumerate(references):
        orphaned_keys_df = find_orphaned_keys(
            to_delete_df,
            purge.remaining(version, table),
            purge.remaining(version, child),
            key,
        )
        flagged_df = flag_matches(
            flagged_df, orphaned_keys_df, key.from_parent(), f"_is_needed_{index}"
        )
        violation_flags[f"{child}.{key.name}"] = col(f"_is_needed_{index}")
    return flagged_df.select(
        *to_delete_df.columns, matching_labels(violation_flags).alias(BROKEN_RULES)
    )
