"""Arrow and NumPy helpers for processing rows in bounded-size batches inside Spark tasks."""

import gc
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from keyloom.functions.columns import ColumnOrName


def utf8_bytes(text: ColumnOrName) -> Column:
    """Cast text to binary, treating null as empty. Unlike strings, bytes reach Python even if the UTF-8 is invalid."""
    return coalesce(text, lit("")).cast("binary")


def map_text_bytes(
    func: Callable[[bytes], object], result_type: str, text: ColumnOrName = "text"
) -> Column:
    """Apply ``func`` to the bytes of each text using an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    apply.__name__ = func.__name__
    return arrow_udf(apply, result_type)(utf8_bytes(text))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the binary ``column`` of each holds at most ``n_bytes`` plus one extra value."""
    for batch in batches:
        chunk_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // n_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, n_rows in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, n_rows)


def release_memory() -> None:
    """Release freed memory to the OS. Spark reuses Python workers, which would otherwise idle at peak memory usage."""
    # Names in Python's attribute lookup cache are scattered across allocator arenas, and each one pins a whole arena.
    (
        sys._clear_internal_caches
        if sys.version_info >= (3, 13)
        else sys._clear_type_cache
    )()
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by an integer ``key`` into tables of about ``n_rows``, never splitting a key's rows."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), n_rows):
            chunk = batch.slice(start, n_rows)
            keys = chunk[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if last_group_start and sum(map(len, pending)) + len(chunk) >= n_rows:
                yield pa.Table.from_batches(
                    [*pending, chunk.slice(0, last_group_start)]
                )
                pending, chunk = [], chunk.slice(last_group_start)
            pending.append(chunk)
    if pending:
        yield pa.Table.from_batches(pending)


def flatten_with_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a binary or list array into its concatenated bytes or elements and their zero-based offsets."""
    if isinstance(values, (pa.ListArray, pa.LargeListArray)):
        offsets = values.offsets.to_numpy()
        flat = values.values.to_numpy()
    else:
        values = values.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = values.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
        flat = np.frombuffer(data_buffer or b"", np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from ``data`` and its byte ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes)])
