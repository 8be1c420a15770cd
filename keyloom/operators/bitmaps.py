"""Exact distinct counts backed by persistent, mergeable bitmaps.

Distinct counts are not additive, but bitmaps of the underlying ids can be merged. Ids are bucketed into contiguous
blocks, and each group has one bitmap per non-empty block. Row size is therefore independent of group cardinality, and
a group with a large share of all ids is distributed across as many tasks as it has blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    call_function,
    col,
    lag,
    lit,
    shiftright,
)

from keyloom.functions.logic import any_null
from keyloom.plans.sizing import spread, repartition_by_range
from keyloom.sources.warehouse import Transaction, Version


class BitmapEncoding(NamedTuple):
    """The build and merge aggregates and the cardinality function for bitmaps of ``2 ** place_bits`` ids."""

    place_bits: int
    build: Callable[[Column], Column]
    merge: Callable[[Column], Column]
    count: Callable[[Column], Column]

    @property
    def weight(self) -> int:
        """The memory footprint of a row with one bitmap, in units of 64-byte rows."""
        return 1 + 2**self.place_bits // (64 * 8)


# Spark's native bitmaps take 4 KB each, which is efficient for groups that contain a large share of all ids.
DENSE = BitmapEncoding(15, bitmap_construct_agg, bitmap_or_agg, bitmap_count)

# A single 64-bit word is never larger than the ids it encodes, no matter how sparse a group's ids are.
SPARSE = BitmapEncoding(
    6,
    lambda bit_position: bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), bit_position.cast("int"))
    ),
    bit_or,
    bit_count,
)


@dataclass(frozen=True)
class DistinctSummary:
    """A summary table of the distinct integer ``member`` ids per ``groups`` key and ``period``.

    The table is append-only and partitioned by period. Rows with a null in any of these columns are excluded.
    """

    table: str
    member: str
    period: str
    groups: Sequence[str] = ()
    kind: BitmapEncoding = DENSE

    def add(self, transaction: Transaction, df: DataFrame) -> None:
        """Ingest rows for new periods or late-arriving rows for existing ones. Replaying the same rows is a no-op."""
        member_id = col(self.member).cast("bigint")
        n_bits = self.kind.place_bits
        block = shiftright(member_id, n_bits)
        bit_position = member_id.bitwiseAND((1 << n_bits) - 1)
        valid_df = df.filter(~any_null([self.member, self.period, *self.groups]))
        positions_df = valid_df.select(
            *self.groups,
            self.period,
            block.alias("block"),
            bit_position.alias("_place"),
        )
        rows_per_period = dict(positions_df.groupBy(self.period).count().collect())
        bitmaps_df = (
            repartition_by_range(
                positions_df,
                [self.period, "block", *self.groups],
                sum(rows_per_period.values()),
            )
            .groupBy(*self.groups, self.period, "block")
            .agg(self.kind.build(col("_place")).alias("bitmap"))
        )
        has_late_rows = False
        if self.table in transaction:
            existing_df = transaction.read(self.table).filter(
                col(self.period).isin(list(rows_per_period))
            )
            if has_late_rows := not existing_df.isEmpty():
                bitmaps_df = bitmaps_df.join(
                    existing_df, bitmaps_df.columns, "left_anti"
                )
        transaction.append(
            self.table,
            transaction.stage_partitioned(
                bitmaps_df, self.period, gather=has_late_rows
            ),
        )

    def counts(
        self, version: Version, period_filter: Column | None = None
    ) -> DataFrame:
        """Return the distinct count (``n_distinct``) and cumulative distinct count (``n_to_date``) by group and period.

        Reads only the summary table, restricted to periods matching ``period_filter`` if given. Bitmaps are shuffled
        once, with a bounded number per task. Only bitmaps of the same group and block need to be co-located.
        """
        summary_df = (
            version.read(self.table)
            if period_filter is None
            else version.read(self.table).filter(period_filter)
        )
        block_keys = [*self.groups, "block"]
        merged_bitmap = self.kind.merge(col("bitmap"))
        block_window = Window.partitionBy(*block_keys).orderBy(self.period)
        period_counts_df = (
            spread(summary_df, block_keys, summary_df.count() * self.kind.weight)
            .groupBy(*block_keys, self.period)
            .agg(merged_bitmap.alias("bitmap"))
            .withColumn("n_so_far", self.kind.count(merged_bitmap.over(block_window)))
            .withColumn(
                "n_new", col("n_so_far") - lag("n_so_far", default=0).over(block_window)
            )
            .groupBy(*self.groups, self.period)
            .agg(
                F.sum(self.kind.count(col("bitmap"))).alias("n_distinct"),
                F.sum("n_new").alias("n_new"),
            )
        )
        running_total = F.sum("n_new").over(
            Window.partitionBy(*self.groups).orderBy(self.period)
        )
        return period_counts_df.select(
            *self.groups, self.period, "n_distinct", running_total.alias("n_to_date")
        )
