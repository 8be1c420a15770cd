"""A hierarchical index for Hamming search over a bounded number of 64-bit codes (Tang et al., 2015).

Codes that are adjacent in Gray order differ in few of their high bits. The index sorts codes by Gray rank and
builds a tree bottom-up, where each node stores only the bits that are common to its subtree and not already
stored by an ancestor. A search accumulates the Hamming distance over those bits as it descends, and prunes a
subtree as soon as the distance exceeds the limit.
"""

from typing import NamedTuple

import numpy as np

_FANOUT = 4
_PROBE_BATCH_SIZE = 256


class _IndexLevel(NamedTuple):
    """One tree level: the mask and values of the bits stored at each node. Each node covers ``span`` codes."""

    masks: np.ndarray
    patterns: np.ndarray
    span: int


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> np.uint64(shift)
    return codes


class GrayIndex:
    """Hamming search index over a non-empty array of unsigned ``codes``, which must be sorted in Gray order."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._levels: list[_IndexLevel] = []
        and_bits = or_bits = codes
        while len(and_bits) > 1:
            group_starts = np.arange(0, len(and_bits), _FANOUT)
            parent_bits = np.bitwise_and.reduceat(
                and_bits, group_starts
            ), np.bitwise_or.reduceat(or_bits, group_starts)
            varying_in_parent = np.repeat(parent_bits[0] ^ parent_bits[1], _FANOUT)[
                : len(and_bits)
            ]
            masks = varying_in_parent & ~(and_bits ^ or_bits)
            self._levels.insert(
                0, _IndexLevel(masks, and_bits & masks, _FANOUT ** len(self._levels))
            )
            and_bits, or_bits = parent_bits

    def later_neighbours(
        self, probes: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all position pairs ``(i, j)`` with ``i`` in ``probes``, ``j > i`` and codes within ``max_distance``."""
        probes = probes[probes + 1 < len(self._codes)]
        nodes = np.zeros_like(probes)
        distances = np.zeros(len(probes), np.uint8)
        for level in self._levels:
            children = nodes[:, None] * _FANOUT + np.arange(_FANOUT)
            masks, patterns = (
                values.take(children, mode="clip")
                for values in (level.masks, level.patterns)
            )
            child_distances = distances[:, None] + np.bitwise_count(
                self._codes[probes, None] & masks ^ patterns
            )
            has_later_codes = (children < len(level.masks)) & (
                (children + 1) * level.span > probes[:, None] + 1
            )
            should_visit = (child_distances <= max_distance) & has_later_codes
            probes = probes[np.nonzero(should_visit)[0]]
            nodes = children[should_visit]
            distances = child_distances[should_visit]
        return probes, nodes


def cluster_near_codes(codes: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the index of each code's connected component representative, linking codes within ``max_distance``."""
    order = np.argsort(gray_rank(codes), kind="stable")
    index = GrayIndex(codes[order])
    roots = np.arange(len(codes))
    for start in range(0, len(codes), _PROBE_BATCH_SIZE):
        src, dst = index.later_neighbours(
            np.arange(start, min(start + _PROBE_BATCH_SIZE, len(codes))), max_distance
        )
        while (unmerged := roots[src] != roots[dst]).any():
            src = roots[src[unmerged]]
            dst = roots[dst[unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return order[roots][np.argsort(order)]
