"""Column-wise construction of the Burrows-Wheeler transform (BWT), suffix array and LCP array of a string collection.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Step ``j`` inserts each string's suffix of
length ``j``, reading the partial result sequentially from one file while writing the next. The same pass computes
the position of each string's next suffix and its longest common prefix (LCP) with both neighbours.
Only one block of a file is held in memory at a time.
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

BLOCK_ROWS = 1 << 17

_SCHEMA = pa.schema(
    [("symbol", pa.int32()), ("suffix", pa.int32()), ("common", pa.int32())]
)
_UNBOUNDED = np.iinfo(np.int32).max


class SuffixBlock(NamedTuple):
    """A block of suffixes in sorted order.

    ``suffix`` is the start index of each suffix, and ``symbol`` is the preceding symbol, which forms the BWT.
    ``common`` is the length of its LCP with the previous suffix in sort order.
    """

    symbol: np.ndarray
    suffix: np.ndarray
    common: np.ndarray


class _InsertionStep(NamedTuple):
    """The ``rows`` to insert in one step and the updated LCP values of their successors, by final position."""

    positions: np.ndarray
    rows: SuffixBlock
    follower_positions: np.ndarray
    follower_common: np.ndarray


def sort_suffixes(
    symbols: np.ndarray, work_uri: str, block_rows: int = BLOCK_ROWS
) -> Iterator[SuffixBlock]:
    """Yield all suffixes of a string collection in sorted order, block by block.

    ``symbols`` holds the concatenated strings as small positive integers, each string terminated by a 0. Terminators
    sort in string order and never match any symbol. Spill files go in a unique directory under ``work_uri``, which is
    deleted afterwards, so attempts of the same task don't conflict.
    """
    symbols = symbols.astype(np.int32)
    ends = np.flatnonzero(symbols == 0).astype(np.int32)
    empty = np.empty(0, np.int32)
    insertion = _InsertionStep(
        np.arange(len(ends)),
        SuffixBlock(symbols[ends - 1], ends, np.zeros_like(ends)),
        empty,
        empty,
    )
    bucket_sizes = np.zeros(symbols.max(initial=0) + 1, np.int64)
    bucket_sizes[0] = len(ends)

    fs, work_dir = FileSystem.from_uri(work_uri)
    spill_dir = f"{work_dir}/suffixes-{uuid.uuid4().hex}"
    fs.create_dir(spill_dir)
    try:
        blocks, step = iter([SuffixBlock(empty, empty, empty)]), 0
        while len(insertion.positions):
            path = f"{spill_dir}/{step % 2}.arrow"
            builder = _NextStepBuilder(insertion.rows.symbol, bucket_sizes)
            with fs.open_output_stream(path) as sink, pa.ipc.new_stream(
                sink, _SCHEMA
            ) as writer:
                for block, is_new in _insert_suffixes(blocks, insertion):
                    builder.scan(block, is_new)
                    n_chunks = -(-len(is_new) // block_rows)
                    writer.write_table(
                        pa.table(list(block), schema=_SCHEMA),
                        -(-len(is_new) // n_chunks),
                    )
            blocks, insertion, step = (
                _read_blocks(fs, path),
                builder.next_column(symbols),
                step + 1,
            )
        yield from blocks
    finally:
        fs.delete_dir(spill_dir)


def _read_blocks(fs: FileSystem, path: str) -> Iterator[SuffixBlock]:
    with fs.open_input_stream(path) as source:
        for batch in pa.ipc.open_stream(source):
            yield SuffixBlock(*(values.to_numpy() for values in batch.columns))


def _insert_suffixes(
    blocks: Iterator[SuffixBlock], insertion: _InsertionStep
) -> Iterator[tuple[SuffixBlock, np.ndarray]]:
    """Yield each block merged with the new rows that fall within or directly after it, plus a mask of those rows."""
    old_rows_before = insertion.positions - np.arange(len(insertion.positions))
    n_old = n_inserted = 0
    for block in blocks:
        start = n_old + n_inserted
        n_old += len(block.symbol)
        insert_slice = slice(
            n_inserted, np.searchsorted(old_rows_before, n_old, "right")
        )
        n_inserted = insert_slice.stop
        stop = n_old + n_inserted

        insert_offsets = insertion.positions[insert_slice] - start
        is_old = np.ones(stop - start, bool)
        is_old[insert_offsets] = False
        merged = SuffixBlock(*np.empty((3, stop - start), np.int32))
        for target, old, new in zip(merged, block, insertion.rows):
            target[is_old] = old
            target[insert_offsets] = new[insert_slice]
        successors = slice(
            *np.searchsorted(insertion.follower_positions, (start, stop))
        )
        merged.common[insertion.follower_positions[successors] - start] = (
            insertion.follower_common[successors]
        )
        yield merged, ~is_old


class _NextStepBuilder:
    """Builds the next insertion step in a single pass over the rows.

    Uses the LF mapping: prepending a suffix's BWT symbol ``c`` gives a suffix whose rank among those starting with
    ``c`` equals the row's rank among the rows with symbol ``c``. Its LCP with its predecessor is 1, for ``c``, plus
    the minimum ``common`` of all rows since the previous row with symbol ``c``.
    """

    def __init__(self, inserted_symbols: np.ndarray, bucket_sizes: np.ndarray):
        """``bucket_sizes`` counts suffixes by first symbol and is updated in place to include the next step."""
        tracked_symbols, counts = np.unique(
            inserted_symbols[inserted_symbols > 0], return_counts=True
        )
        bucket_sizes[tracked_symbols] += counts
        self._is_followed = np.zeros(len(bucket_sizes), bool)
        self._is_followed[tracked_symbols] = True
        self._slot_of = np.empty(len(bucket_sizes), np.int64)
        self._slot_of[tracked_symbols] = np.arange(len(tracked_symbols))

        # State carried across blocks for each tracked symbol.
        self._next_position = np.cumsum(bucket_sizes)[tracked_symbols - 1]
        self._least_common = np.full(len(tracked_symbols), -1, np.int32)
        self._last_was_new = np.zeros(len(tracked_symbols), bool)
        self._found = [np.empty((4, 0), np.int64)]

    def scan(self, block: SuffixBlock, is_new: np.ndarray) -> None:
        """Process the next block, recording its insertions and LCP updates for the next step."""
        rows = np.flatnonzero(self._is_followed.take(block.symbol))
        sorted_keys = np.sort(self._slot_of.take(block.symbol[rows]) << 32 | rows)
        slots = sorted_keys >> 32
        rows = sorted_keys & 0xFFFFFFFF
        group_starts = np.flatnonzero(np.diff(slots, prepend=-1))
        counts = np.diff(group_starts, append=len(rows))
        group_slots = slots[group_starts]
        last_rows = rows[group_starts + counts - 1]

        range_starts = np.roll(rows, 1) + 1
        range_starts[group_starts] = 0
        minima = _range_minima(
            np.append(block.common, np.int32(_UNBOUNDED)),
            np.concatenate([range_starts, last_rows + 1]),
            np.concatenate([rows + 1, np.full(len(group_slots), len(is_new) + 1)]),
        )
        lcp = minima[: len(rows)]
        trailing_lcp = minima[len(rows) :]
        lcp[group_starts] = np.minimum(
            lcp[group_starts], self._least_common[group_slots]
        )
        positions = np.repeat(
            self._next_position[group_slots] - group_starts, counts
        ) + np.arange(len(rows))

        row_is_new = is_new[rows]
        follows_new = np.roll(row_is_new, 1)
        follows_new[group_starts] = self._last_was_new[group_slots]
        affected = np.flatnonzero(row_is_new | follows_new)
        self._found.append(
            np.stack(
                [
                    positions[affected],
                    lcp[affected] + 1,
                    block.suffix[rows[affected]] - 1,
                    row_is_new[affected],
                ]
            )
        )

        self._next_position[group_slots] += counts
        np.minimum(self._least_common, block.common.min(), out=self._least_common)
        self._least_common[group_slots] = trailing_lcp
        self._last_was_new[group_slots] = is_new[last_rows]

    def next_column(self, symbols: np.ndarray) -> _InsertionStep:
        """Return the next insertion step. Call only after all blocks have been scanned."""
        updates = np.hstack(self._found).astype(np.int32)
        positions, lcp, suffix, is_new = updates[:, np.argsort(updates[0])]
        is_new = is_new.astype(bool)
        rows = SuffixBlock(symbols[suffix[is_new] - 1], suffix[is_new], lcp[is_new])
        return _InsertionStep(positions[is_new], rows, positions[~is_new], lcp[~is_new])


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:stop]`` for each non-empty range, using sparse-table doubling."""
    minima = values[starts]
    pending = np.flatnonzero(stops - starts > 1)
    width = 1
    while len(pending):
        start, stop = starts[pending], stops[pending]
        minima[pending] = current_minima = np.minimum(
            values[start], values[stop - width]
        )
        pending = pending[(stop - start > 2 * width) & (current_minima > 0)]
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return minima
