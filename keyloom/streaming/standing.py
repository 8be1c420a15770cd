"""Incrementally validate rows against the event in effect at their timestamp, while both keep arriving.

Each row is validated on arrival against the events known so far. A late event affects only rows with the same key at or
after its timestamp. Rows whose effective event has changed are revalidated and, if needed, moved between the output and
quarantine tables. Both tables are partitioned by month, so months before a batch's earliest event are pruned.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, month, when, year

from keyloom.operators.history import as_of_join
from keyloom.operators.joins import lookup_join, union_all
from keyloom.operators.mutations import delete_and_insert
from keyloom.plans.lineage import Snapshot, snapshot_scope
from keyloom.sources.warehouse import Transaction, Version, quarantine_table_name

IN_FORCE = "in_force"
MONTH = "month"


@dataclass(frozen=True)
class TemporalAdmissionRule:
    """Route admitted rows to ``table`` and the rest to its quarantine table, logging events in ``<table>_events``.

    Each row has a unique ``row_id``, a join ``key`` and a timestamp ``moment``. Events use the format expected by
    :func:`~keyloom.operators.history.as_of_join`. ``vet`` receives rows with the effective event, or null, in
    :data:`IN_FORCE` and adds ``admitted`` along with any other columns to store.
    """

    table: str
    row_id: str
    key: str
    moment: str
    vet: Callable[[DataFrame], DataFrame]

    def judge(self, df: DataFrame, events_df: DataFrame) -> DataFrame:
        """Validate all rows against all events at once. Any sequence of micro-batches converges to this result."""
        return self.vet(as_of_join(df, events_df, self.key, self.moment, IN_FORCE))

    def verdicts(self, version: Version) -> DataFrame:
        """Return the union of the output and quarantine tables. Each row is in exactly one of them."""
        return union_all(
            map(version.read, (self.table, quarantine_table_name(self.table)))
        )

    def apply(
        self, transaction: Transaction, new_rows_df: DataFrame, new_events_df: DataFrame
    ) -> None:
        """Process a batch of previously unseen rows and new events. Both inputs are read more than once."""
        events_table = f"{self.table}_events"
        columns = new_rows_df.columns
        transaction.append(events_table, new_events_df)
        with snapshot_scope():
            null_event = lit(None).cast(
                new_events_df.drop(self.key).schema.toNullable()
            )
            candidates_df = new_rows_df.withColumns(
                {"_is_new": lit(True), "_was": null_event}
            )
            if self.table in transaction:
                affected_df = self._reopened(transaction, new_events_df).selectExpr(
                    *columns, "false", IN_FORCE
                )
                candidates_df = Snapshot(candidates_df.union(affected_df)).rows
            events_df = lookup_join(
                transaction.read(events_table),
                candidates_df.select(self.key).distinct(),
                self.key,
                "left_semi",
            )
            joined_df = as_of_join(
                candidates_df, events_df, self.key, self.moment, IN_FORCE
            )
            changed_df = joined_df.filter(f"_is_new OR NOT {IN_FORCE} <=> _was").drop(
                "_was"
            )
            results = Snapshot(
                self.vet(changed_df).withColumn(MONTH, _year_month(self.moment)),
                revised_months=collect_set(when(~col("_is_new"), col(MONTH))),
            )
            self._publish(transaction, self.table, results, col("admitted"))
            self._publish(
                transaction,
                quarantine_table_name(self.table),
                results,
                ~col("admitted"),
            )

    def _reopened(self, version: Version, new_events_df: DataFrame) -> DataFrame:
        min_event_time = F.min(new_events_df.drop(self.key).columns[0]).alias("_since")
        earliest = Snapshot(
            new_events_df.groupBy(self.key).agg(min_event_time),
            month=F.min(_year_month("_since")),
        )
        recent_df = self.verdicts(version).filter(
            col(MONTH) >= lit(earliest.measures["month"])
        )
        return lookup_join(recent_df, earliest.rows, self.key).filter(
            col(self.moment) >= col("_since")
        )

    def _publish(
        self, transaction: Transaction, table: str, results: Snapshot, condition: Column
    ) -> None:
        inserts_df = results.rows.filter(condition).drop("_is_new")
        if months := results.measures["revised_months"]:
            revised_ids_df = results.rows.filter("NOT _is_new").select(self.row_id)
            delete_and_insert(
                transaction,
                table,
                revised_ids_df,
                inserts_df,
                within=col(MONTH).isin(months),
            )
        else:
            transaction.append(table, transaction.stage_partitioned(inserts_df, MONTH))


def _year_month(timestamp_column: str) -> Column:
    return 100 * year(timestamp_column) + month(timestamp_column)
