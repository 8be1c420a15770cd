"""Vectorised byte-pair encoding (BPE) merges using segment trees.

Each piece of text has a min segment tree over its byte positions. A leaf packs the rank of the token pair starting
at that position with the position itself, and an internal node holds the minimum of its children, so the root
identifies the leftmost lowest-ranked pair. A merge updates three leaves, each in logarithmic time. Pieces are stored
as matrix rows, and each vectorised step applies one merge to every row. That step has a fixed overhead, so the last
few rows, and very long pieces, fall back to a scalar loop over the same trees.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

_NO_RANK = 1 << 24
_POSITION_BITS = 32

MIN_VECTORISED_ROWS = 16


class PairRanks:
    """Lookup table from a pair of adjacent tokens to the rank of the merged token. A token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        if max(ranks.values()) >= _NO_RANK or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                f"a byte-level vocabulary ranks all 256 bytes, and its ranks are below {_NO_RANK}"
            )
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._ranks = map(
            np.array, zip(*pairs, (_NO_RANK << 32 | _NO_RANK, _NO_RANK))
        )

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NO_RANK`` if the merged token is not in the vocabulary."""
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_RANK)

    @cached_property
    def by_pair(self) -> dict[int, int]:
        """Merge ranks for scalar lookups, keyed by ``left << 32 | right``."""
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))


def merge_pairs(
    pieces: Sequence[bytes],
    ranks: PairRanks,
    min_vectorised_rows: int = MIN_VECTORISED_ROWS,
) -> list[bytes]:
    """BPE-encode pieces of similar length, returning each piece's token ids packed as little-endian uint32."""
    sizes = np.array([len(piece) for piece in pieces])
    width = 1 << int(sizes.max() - 1).bit_length()

    # The extra last column is a sentinel: it holds no token and acts as the neighbour past either end.
    tokens = np.full((len(pieces), width + 1), _NO_RANK)
    tokens[np.arange(width + 1) < sizes[:, None]] = ranks.of_byte[
        np.frombuffer(b"".join(pieces), np.uint8)
    ]
    prev_links, next_links = (
        np.tile(np.arange(width + 1) + step, (len(pieces), 1)) for step in (-1, 1)
    )
    trees = _SegmentTrees(ranks.of(tokens[:, :-1], tokens[:, 1:]))

    rows, rank, left = trees.lowest(np.arange(len(pieces)))
    while len(rows) >= max(min_vectorised_rows, 1):
        prev_pos = prev_links[rows, left]
        right = next_links[rows, left]
        next_pos = next_links[rows, left] = next_links[rows, right]
        prev_links[rows, next_pos] = left
        tokens[rows, left], tokens[rows, right] = rank, _NO_RANK
        trees.update(rows, right, _NO_RANK)
        trees.update(rows, prev_pos % width, ranks.of(tokens[rows, prev_pos], rank))
        trees.update(rows, left, ranks.of(rank, tokens[rows, next_pos]))
        rows, rank, left = trees.lowest(rows)
    for row in rows:
        _merge_single_row(
            *map(
                memoryview,
                (trees.nodes_of(row), tokens[row], prev_links[row], next_links[row]),
            ),
            ranks.by_pair,
        )

    is_token = tokens != _NO_RANK
    packed = tokens[is_token].astype("<u4").tobytes()
    stops = (4 * is_token.sum(axis=1)).cumsum().tolist()
    return [packed[start:stop] for start, stop in zip([0, *stops], stops)]


def _merge_single_row(
    nodes: memoryview,
    tokens: memoryview,
    prev_links: memoryview,
    next_links: memoryview,
    ranks: dict[int, int],
) -> None:
    """Apply one row's remaining merges in place. Tree updates stop propagating at the first unchanged node."""
    width = len(nodes) // 2

    def update(position: int, rank: int) -> None:
        node = width + position
        min_value = rank << _POSITION_BITS | position
        while node and nodes[node] != min_value:
            nodes[node], sibling = min_value, nodes[node ^ 1]
            node = node >> 1
            min_value = sibling if sibling < min_value else min_value

    while nodes[1] < _NO_RANK << _POSITION_BITS:
        rank, left = divmod(nodes[1], 1 << _POSITION_BITS)
        prev_pos = prev_links[left]
        right = next_links[left]
        next_pos = next_links[left] = next_links[right]
        prev_links[next_pos] = left
        tokens[left], tokens[right] = rank, _NO_RANK
        update(right, _NO_RANK)
        update(prev_pos % width, ranks.get(tokens[prev_pos] << 32 | rank, _NO_RANK))
        update(left, ranks.get(rank << 32 | tokens[next_pos], _NO_RANK))


class _SegmentTrees:
    """One min segment tree per row of ``ranks``, whose width must be a power of two. Node 1 is the root."""

    def __init__(self, ranks: np.ndarray):
        n_rows, self._width = ranks.shape
        self._levels = np.arange(self._width.bit_length())
        nodes = np.empty((n_rows, 2 * self._width), np.int64)
        nodes[:, self._width :] = ranks << _POSITION_BITS | np.arange(self._width)
        for level_start in self._width >> self._levels[1:]:
            children = nodes[:, 2 * level_start : 4 * level_start]
            nodes[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()

    def nodes_of(self, row: int) -> np.ndarray:
        """Return a view of one row's tree nodes."""
        return self._nodes[2 * self._width * row : 2 * self._width * (row + 1)]

    def lowest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows that still have a mergeable pair, with the rank and position of each row's next merge."""
        roots = self._nodes[2 * self._width * rows + 1]
        has_pair = roots < _NO_RANK << _POSITION_BITS
        return rows[has_pair], *np.divmod(roots[has_pair], 1 << _POSITION_BITS)

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per row and recompute its ancestors as a running minimum of the leaf and the path's siblings."""
        path = 2 * self._width * rows[:, None] + (
            self._width + positions[:, None] >> self._levels
        )
        values = np.empty_like(path)
        values[:, 0], values[:, 1:] = (
            ranks << _POSITION_BITS | positions,
            self._nodes[path[:, :-1] ^ 1],
        )
        self._nodes[path] = np.minimum.accumulate(values, axis=1)
