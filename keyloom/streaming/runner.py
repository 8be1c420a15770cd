"""Write a stream to a warehouse, applying each micro-batch exactly once."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from keyloom.errors import KeyloomError
from keyloom.plans.lineage import snapshot_scope
from keyloom.session import overriding, use_default_settings
from keyloom.sources.warehouse import Transaction, Warehouse

# Keep per-key state on disk in RocksDB, and upload only each batch's changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would cost an extra lookup per entry.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], object],
    num_state_partitions: int | None = None,
) -> None:
    """Process all data that has arrived since the last run of ``stream_name``, then return.

    Each micro-batch runs in one transaction, which also records the batch ID. If the job fails after that
    commit but before Spark updates its checkpoint, the replayed batch is detected and skipped.

    The first run fixes ``num_state_partitions`` for the lifetime of the stream, so choose it for the eventual state
    size. It defaults to ``spark.sql.shuffle.partitions``.
    """
    spark = warehouse.spark
    checkpoint_dir = f"streams/{stream_name}"
    if warehouse.version().last_batch(stream_name) >= 0 and not warehouse.folder.exists(
        checkpoint_dir
    ):
        # Without the checkpoint, Spark would restart batch IDs at 0 and new batches would be skipped as replays.
        raise KeyloomError(
            f"the stream has committed batches, but {warehouse.folder.path(checkpoint_dir)} is missing"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as transaction:
            if batch_id <= transaction.last_batch(stream_name):
                # A replayed batch must still be consumed so that stateful operators update their state.
                batch.write.format("noop").mode("append").save()
                return
            with snapshot_scope(), _rebind_to_session(spark, batch) as batch_df:
                apply_batch(transaction, batch_df)
            transaction.mark_batch(stream_name, batch_id)

    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(num_state_partitions)}
        if num_state_partitions
        else {}
    )
    with use_default_settings(spark, _STATE_STORE_SETTINGS), overriding(
        spark, shuffle_settings
    ):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .option("checkpointLocation", warehouse.folder.path(checkpoint_dir))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    # Create the output tables even if the stream hasn't received any data yet.
    with snapshot_scope(), warehouse.transaction() as transaction:
        if transaction.last_batch(stream_name) < 0:
            apply_batch(transaction, spark.createDataFrame([], stream_df.schema))


@contextmanager
def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> Iterator[DataFrame]:
    """Rebind a batch to the caller's session so AQE can handle skew. Stateful streams run with AQE disabled."""
    view_name = f"batch_{uuid.uuid4().hex}"
    batch.createGlobalTempView(view_name)
    try:
        yield spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
