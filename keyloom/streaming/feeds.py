"""Read source tables as streams and deduplicate them across micro-batches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, first, isnull, struct, when

from keyloom.errors import SourceChanged
from keyloom.functions.columns import Key, get_key_columns
from keyloom.sources.folder import Folder
from keyloom.sources.schemas import SCHEMAS
from keyloom.sources.tables import read_table, table_path
from keyloom.sources.warehouse import Warehouse

DEFAULT_BATCHES = 3
MAX_BATCH_BYTES = 16 << 30

SEEN_BEFORE = "_seen_before"


def stream_table(
    warehouse: Warehouse,
    data_dir: str,
    name: str,
    num_batches: int = DEFAULT_BATCHES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a source table as a stream with its declared schema.

    Each micro-batch reads whole files, up to the smaller of ``max_batch_bytes`` and the table size / ``num_batches``.

    A directory source is streamed in place, and later runs pick up newly added files. A single-file source is
    assumed to be complete and is first split into smaller files, which are stored in the warehouse for resumed runs.
    If the file has changed by then, new rows can't be identified and :class:`SourceChanged` is raised.
    """
    source = Folder(warehouse.spark, table_path(data_dir, name))
    if source.is_file():
        num_files = max(num_batches, math.ceil(source.size() / max_batch_bytes))
        source = _split_source_files(
            warehouse,
            source,
            read_table(warehouse.spark, data_dir, name),
            name,
            num_files,
        )
    batch_bytes = max(1, min(max_batch_bytes, source.size() // num_batches))
    reader = warehouse.spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(source.root)


def with_seen_key_markers(
    stream_df: DataFrame, key: Key, condition: Column | None = None
) -> DataFrame:
    """Add a :data:`SEEN_BEFORE` marker row for each key in a micro-batch that also appeared in an earlier batch.

    If ``condition`` is given, only the keys of matching rows are tracked. A single state store holds each key once,
    with the start times of its first and last batch. State never expires, because late rows must not be dropped.
    Partial aggregation collapses duplicates within each task, so a hot key doesn't cause skew.
    """
    key_columns = get_key_columns(key)
    tracked_df = stream_df if condition is None else stream_df.filter(condition)
    timestamped_df = tracked_df.select(
        *key_columns, current_timestamp().alias("_batch_start")
    )
    markers_df = timestamped_df.groupBy(*key_columns).agg(
        (F.min("_batch_start") < F.max("_batch_start")).alias(SEEN_BEFORE)
    )
    return stream_df.unionByName(
        markers_df.filter(SEEN_BEFORE), allowMissingColumns=True
    )


def deduplicate_batch(batch: DataFrame, key: Key) -> DataFrame:
    """Return one row per previously unseen key from a micro-batch of :func:`with_seen_key_markers`."""
    data_row = when(isnull(SEEN_BEFORE), struct(*batch.drop(SEEN_BEFORE).columns))
    per_key_df = batch.groupBy(*get_key_columns(key)).agg(
        first(data_row, True).alias("_row"), count(SEEN_BEFORE).alias("_seen")
    )
    return per_key_df.filter("_seen = 0").select("_row.*")


def _split_source_files(
    warehouse: Warehouse, source: Folder, df: DataFrame, name: str, num_files: int
) -> Folder:
    table = f"{name}_arrivals"
    fingerprint = f"cut from {source.size()} bytes written at {source.modified_at()}"
    with warehouse.transaction() as transaction:
        if table not in transaction:
            transaction.replace(
                table,
                transaction.stage(
                    df, maxRecordsPerFile=math.ceil(df.count() / num_files)
                ),
            )
            transaction.mark(table, fingerprint)
    if not transaction.has_mark(table, fingerprint):
        raise SourceChanged(
            f"{source.root} has changed since its stream began; deliver new rows as files in a folder"
        )
    return Folder(warehouse.spark, transaction.paths(table)[0])
