"""Merge a change data capture (CDC) feed into a table, tolerating late and redelivered changes.

For each key, the change with the highest ``change_id`` takes precedence, regardless of arrival order. Unknown
operations, and inserts or updates without an after-image, are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from keyloom.operators.changes import filter_effective_changes
from keyloom.operators.duplicates import latest_per_key
from keyloom.sources.warehouse import Files, Transaction

LAST_CHANGE = "last_change_id"
_IS_DELETED = "_is_deleted"


def apply_changes(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply a complete change feed, recording each row's latest change ID, if any, in :data:`LAST_CHANGE`."""
    return _drop_tombstones(
        _merge_latest_versions(
            _with_initial_metadata(df), _changes_to_versions(changes, key), key
        )
    )


@dataclass(frozen=True)
class MergedTable:
    """A stored table that merges a change feed incrementally and is up to date after each batch.

    Rows store their latest change ID, and tombstones are kept in ``<name>_deleted``, so an older change
    in a later batch can neither overwrite a row nor restore a deleted one.

    Each batch rewrites the whole table with one join and one write. Changed keys are scattered, so even a small batch
    would touch every partition under any partitioning scheme. For large tables, prefer fewer, larger batches.
    """

    name: str
    key: str

    @property
    def _deletions(self) -> str:
        return f"{self.name}_deleted"

    def create_if_missing(
        self, transaction: Transaction, initial_df: DataFrame
    ) -> None:
        """Write the initial rows and an empty tombstone table, unless already initialised."""
        if self._deletions not in transaction:
            transaction.replace(
                self.name, _drop_tombstones(_with_initial_metadata(initial_df))
            )
            transaction.replace(
                self._deletions, Files((), _with_initial_metadata(initial_df).schema)
            )

    def merge(self, transaction: Transaction, changes: DataFrame) -> None:
        """Merge a batch of changes into the table."""
        active_df = transaction.read(self.name).withColumn(_IS_DELETED, lit(False))
        target_df = active_df.unionByName(transaction.read(self._deletions))
        merged_df = _merge_latest_versions(
            target_df, _changes_to_versions(changes, self.key), self.key
        )
        tombstone_files, active_files = transaction.stage_split(
            merged_df, col(_IS_DELETED)
        )
        transaction.replace(self.name, active_files.drop(_IS_DELETED))
        transaction.replace(self._deletions, tombstone_files)


def _with_initial_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {LAST_CHANGE: lit(None).cast("bigint"), _IS_DELETED: lit(False)}
    )


def _changes_to_versions(changes: DataFrame, key: str) -> DataFrame:
    return filter_effective_changes(changes).select(
        key,
        "new_row.*",
        col("change_id").alias(LAST_CHANGE),
        isnull("new_row").alias(_IS_DELETED),
    )


def _merge_latest_versions(
    target_df: DataFrame, versions: DataFrame, key: str
) -> DataFrame:
    """Upsert the latest version of each key. Both join sides have one row per key, so hot keys cannot skew the join."""
    row_struct = struct(*target_df.columns)
    source_df = latest_per_key(versions, key, LAST_CHANGE).select(
        key, row_struct.alias("new")
    )
    joined = target_df.select(key, row_struct.alias("old")).join(source_df, key, "full")
    latest_row_expr = (
        f"if(new IS NULL OR old.{LAST_CHANGE} >= new.{LAST_CHANGE}, old, new) AS winner"
    )
    return joined.selectExpr(latest_row_expr).select("winner.*")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(_IS_DELETED)).drop(_IS_DELETED)
