"""Executor-side byte operations for exact substring deduplication.

A window is a fixed-length substring of a text. Its anchor (minimizer) is the shorter substring within it that has the
lowest hash, so identical windows have identical anchors at the same offset. A segment is a run of consecutive windows
that share an anchor: it starts at byte ``first``, contains ``n_windows`` windows, and has its anchor at offset ``lead``.
"""

from collections.abc import Iterator

import numpy as np

from keyloom.llm.collection_bwt import sort_suffixes

_WINDOWS_PER_BATCH = 1 << 18
_MIN_SYMBOLS_PER_WINDOW = 16
_RANDOM_WORDS = np.random.SeedSequence(0).generate_state(256 + 32, np.uint64)
_BYTE_HASHES = _RANDOM_WORDS[:256]
_MULTIPLIERS = _RANDOM_WORDS[256:] | np.uint64(1)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def split_into_segments(text: bytes, length: int) -> Iterator[np.ndarray]:
    """Yield a text's segments as arrays with rows ``anchor`` (a hash), ``first``, ``n_windows``, ``lead``, ``echo``.

    Periodic text, such as a horizontal rule, produces a new segment per period. After two identical segments, the rest
    of the run is collapsed into one segment with ``echo`` set, meaning that all its windows are known duplicates.
    """
    for offset in range(0, len(text) - length + 1, _WINDOWS_PER_BATCH):
        chunk = text[offset : offset + _WINDOWS_PER_BATCH + length - 1]
        hashes, window_anchors = _compute_anchors(chunk, length)
        starts = np.flatnonzero(np.diff(window_anchors, prepend=-1))
        is_periodic = _flag_periodic_segments(
            chunk, hashes[window_anchors[starts]], starts, length
        )
        keep_mask = ~(is_periodic & np.roll(is_periodic, 1))
        starts, anchor_positions = starts[keep_mask], window_anchors[starts[keep_mask]]
        n_windows = np.diff(starts, append=len(window_anchors))
        yield np.stack(
            [
                hashes[anchor_positions],
                starts + offset,
                n_windows,
                anchor_positions - starts,
                is_periodic[keep_mask],
            ]
        )


def _compute_anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-gram hash at each position (k is at most ``length // 3``) and each window's anchor position."""
    n_doublings = (length // 3).bit_length() - 1
    hashes = _BYTE_HASHES.take(np.frombuffer(text, np.uint8))
    for level in range(n_doublings):
        hashes = hashes[: -(1 << level)] * _MULTIPLIERS[level] + hashes[1 << level :]

    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    n_candidates = length - (1 << n_doublings) + 1
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step
    return hashes.view(np.int64), (minima & _POSITION_MASK).view(np.int64)


def _flag_periodic_segments(
    text: bytes, anchors: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the segments that are byte-identical to the previous two."""
    bounds = [*starts.tolist(), len(text) - length + 1]
    matches_prev = np.zeros(len(starts), bool)
    for index in np.flatnonzero(anchors[:-1] == anchors[1:]).tolist():
        prev_start, start, stop = bounds[index : index + 3]
        matches_prev[index + 1] = (
            text[prev_start : start + length - 1] == text[start : stop + length - 1]
        )
    return matches_prev & np.roll(matches_prev, 1)


def find_repeated_runs(
    segments: list[bytes], anchor_offsets: np.ndarray, length: int, work_uri: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of duplicate windows and return each run's segment index, start offset and window count.

    The segments are suffix-sorted as a string collection. Identical windows have the same offset from their anchors,
    so several bytes can be packed into one symbol as long as symbols are aligned to the anchor. This reduces both the
    steps and the rows of the suffix sort by a factor of the symbol width. A window then consists of whole symbols,
    matched by longest common prefix (LCP), plus one symbol's worth of bytes split between its two ends.
    """
    width = max(
        size
        for size in range(1, length // _MIN_SYMBOLS_PER_WINDOW + 1)
        if length % size == 0
    )
    sizes = np.array([len(segment) for segment in segments])
    padding = -anchor_offsets % width
    n_symbols = -(-(padding + sizes) // width) + 1
    ends = np.cumsum(n_symbols)
    starts = (ends - n_symbols) * width + padding
    buffer = bytearray(int(ends[-1]) * width)
    is_window_start = np.zeros(ends[-1] * width, bool)
    for start, segment in zip(starts.tolist(), segments):
        buffer[start : start + len(segment)] = segment
        is_window_start[start : start + len(segment) - length + 1] = True

    symbol_bytes = np.frombuffer(buffer, np.uint8).reshape(-1, width)
    forward_encoder = _RankEncoder(symbol_bytes)
    reverse_encoder = _RankEncoder(symbol_bytes[:, ::-1])
    symbols = forward_encoder.ranks + 1
    symbols[ends - 1] = 0
    _, suffixes, lcp = map(np.concatenate, zip(*sort_suffixes(symbols, work_uri)))

    n_full_symbols = length // width - 1
    matches_prev = lcp >= n_full_symbols
    has_match = matches_prev | np.roll(matches_prev, -1)
    suffixes = suffixes[has_match].astype(np.int64)
    groups = np.cumsum(~matches_prev)[has_match]
    is_duplicate = np.zeros(len(buffer), bool)
    for n_head_bytes in range(width):
        is_valid = is_window_start[suffixes * width - n_head_bytes]
        suffix = suffixes[is_valid]
        group = groups[is_valid]
        head_ids = reverse_encoder.prefixes(suffix - 1, n_head_bytes)
        tail_ids = forward_encoder.prefixes(
            suffix + n_full_symbols, width - n_head_bytes
        )
        is_duplicate[
            suffix[_find_duplicate_indices(group, head_ids << 32 | tail_ids)] * width
            - n_head_bytes
        ] = True

    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    segment_indices = np.searchsorted(starts, run_starts, "right") - 1
    return segment_indices, run_starts - starts[segment_indices], run_stops - run_starts


class _RankEncoder:
    """Dense-ranks the rows of a byte matrix in lexicographic order, so identical rows have equal ``ranks``."""

    def __init__(self, symbol_bytes: np.ndarray):
        width = symbol_bytes.shape[1]
        distinct, self.ranks = np.unique(
            np.frombuffer(symbol_bytes.tobytes(), f"S{width}"), return_inverse=True
        )
        distinct = distinct.view(np.uint8).reshape(-1, width)
        self._bytes_as_before = np.append(
            0, (distinct[1:] != distinct[:-1]).argmax(axis=1)
        )

    def prefixes(self, rows: np.ndarray, n_bytes: int) -> np.ndarray:
        """Return a prefix id for each of ``rows``. Rows with the same first ``n_bytes`` bytes share an id."""
        return np.cumsum(self._bytes_as_before < n_bytes)[self.ranks[rows]]


def _find_duplicate_indices(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of values that occur more than once within their group."""
    order = np.lexsort((values, groups))
    pairs = np.flatnonzero(
        (np.diff(groups[order]) == 0) & (np.diff(values[order]) == 0)
    )
    return order[np.concatenate([pairs, pairs + 1])]
