"""Vectorised alignment of two tokenisations of a batch of texts.

Both tokenisations cover the same bytes. A two-pointer merge advances whichever side's token ends first. A shared
token boundary closes an alignment group, in which every A token is linked to every B token. The pointers of all
texts are stored in one state array, so each step takes a few NumPy calls regardless of the number of texts.
"""

from typing import NamedTuple

import numpy as np

from keyloom.llm.batches import sizes_to_offsets

ID_BITS = 20

_TOKENS_PER_LANE = 128
_MAX_UNAGGREGATED_LINKS = 256


class TokenBatch(NamedTuple):
    """Concatenated token ``ids`` of several texts, with token end byte offsets (``ends``) and text ``bounds``."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class AlignmentGroups(NamedTuple):
    """Token ranges that link the A tokens in ``[a_start, a_stop)`` to the B tokens in ``[b_start, b_stop)``."""

    a_stop: np.ndarray
    b_stop: np.ndarray
    a_start: np.ndarray
    b_start: np.ndarray


def merge_in_lockstep(a: TokenBatch, b: TokenBatch) -> AlignmentGroups:
    """Return the alignment groups of all texts, in order.

    Each step advances every lane (an independently merged segment), emits a group for each shared boundary reached,
    and removes finished lanes from the state.
    """
    a_bounds, b_bounds = _find_lane_starts(a, b)
    state = np.stack(
        [a_bounds[:-1], b_bounds[:-1], a_bounds[:-1], b_bounds[:-1], a_bounds[1:]]
    )
    groups_by_last_token = np.zeros((len(a.ids), 4), np.int32)
    while state.size:
        a_next, b_next, a_start, b_start, a_lane_stop = state
        end_diff = a.ends.take(a_next) - b.ends.take(b_next)
        a_next += end_diff <= 0
        b_next += end_diff >= 0
        aligned_lanes = np.flatnonzero(end_diff == 0)
        closed_groups = state[:4].take(aligned_lanes, axis=1)
        groups_by_last_token[closed_groups[0] - 1] = closed_groups.T
        a_start[aligned_lanes], b_start[aligned_lanes] = closed_groups[:2]
        if not (is_active := a_next < a_lane_stop).all():
            state = state.compress(is_active, axis=1)
    return AlignmentGroups(
        *groups_by_last_token.compress(groups_by_last_token[:, 0] > 0, axis=0).T.astype(
            np.int64, order="C"
        )
    )


def count_aligned_id_pairs(
    a: TokenBatch, b: TokenBatch, groups: AlignmentGroups
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count links per text and id pair. Returns text indices, A ids, B ids and counts, sorted by the first three."""
    text_indices = np.repeat(np.arange(len(a.bounds) - 1), np.diff(a.bounds))
    a_keys = (text_indices << ID_BITS | a.ids) << ID_BITS
    a_sizes = groups.a_stop - groups.a_start
    b_sizes = groups.b_stop - groups.b_start
    is_large = a_sizes * b_sizes > _MAX_UNAGGREGATED_LINKS

    links_per_token = np.repeat(np.where(is_large, 0, b_sizes), a_sizes)
    offsets = sizes_to_offsets(links_per_token)
    b_indices = np.repeat(
        np.repeat(groups.b_start, a_sizes) - offsets[:-1], links_per_token
    ) + np.arange(offsets[-1])
    keys, n_links = np.unique(
        np.repeat(a_keys, links_per_token) | b.ids[b_indices], return_counts=True
    )

    if is_large.any():
        # A long repetitive run may have no shared boundary and too many links to enumerate, so pre-aggregate each side.
        partial_counts = [(keys, n_links)]
        for a_stop, b_stop, a_start, b_start in np.stack(groups)[:, is_large].T:
            unique_a, a_counts = np.unique(a_keys[a_start:a_stop], return_counts=True)
            unique_b, b_counts = np.unique(b.ids[b_start:b_stop], return_counts=True)
            partial_counts.append(
                (
                    (unique_a[:, None] | unique_b).ravel(),
                    np.outer(a_counts, b_counts).ravel(),
                )
            )
        all_keys, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(all_keys, kind="stable")
        keys, offsets = np.unique(all_keys[order], return_index=True)
        n_links = np.add.reduceat(counts[order], offsets)

    mask = (1 << ID_BITS) - 1
    return (
        keys >> 2 * ID_BITS,
        (keys >> ID_BITS & mask).astype(np.int32),
        (keys & mask).astype(np.int32),
        n_links,
    )


class GroupSerializer:
    """Serialises alignment groups as ``a1,a2|b1;a3|b2,b3``, for ids below ``n_ids``."""

    def __init__(self, n_ids: int):
        # Each 8-byte cell holds an id's digits, padded with null bytes. The last byte is reserved for the delimiter.
        self._cells = np.arange(n_ids).astype("S8").view("<u8")
        self._widths = np.char.str_len(self._cells.view("S8")).astype(np.int8) + 1

    def write(
        self, a: TokenBatch, b: TokenBatch, groups: AlignmentGroups
    ) -> tuple[bytes, np.ndarray]:
        """Return the serialised groups of all texts in one buffer, and the byte offsets that delimit the texts."""
        ids = np.empty(len(a.ids) + len(b.ids), np.int64)
        ids[
            np.arange(len(a.ids))
            + np.repeat(groups.b_start, groups.a_stop - groups.a_start)
        ] = a.ids
        ids[
            np.arange(len(b.ids))
            + np.repeat(groups.a_stop, groups.b_stop - groups.b_start)
        ] = b.ids
        cells = self._cells.take(ids)
        widths = self._widths.take(ids)
        bounds = a.bounds + b.bounds

        delimiters = cells.view(np.uint8)[7::8]
        delimiters[:] = ord(",")
        delimiters[groups.a_stop + groups.b_start - 1] = ord("|")
        delimiters[groups.a_stop + groups.b_stop - 1] = ord(";")
        last_indices = np.unique(bounds[bounds > 0]) - 1
        delimiters[last_indices] = 0
        widths[last_indices] -= 1
        return cells.tobytes().translate(None, b"\0"), sizes_to_offsets(widths)[bounds]


def _find_lane_starts(a: TokenBatch, b: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices where lanes start. Every text with tokens starts a lane.

    A long text would be a straggler in the merge loop, so it is sampled at regular intervals and split into a new
    lane wherever a sample falls on a shared token boundary.
    """
    a_stops = np.union1d(
        a.bounds[a.bounds > 0],
        np.arange(_TOKENS_PER_LANE, len(a.ids), _TOKENS_PER_LANE),
    )
    b_indices = np.searchsorted(b.ends, a.ends[a_stops - 1])
    is_shared_boundary = b.ends[b_indices] == a.ends[a_stops - 1]
    return np.append(0, a_stops[is_shared_boundary]), np.append(
        0, b_indices[is_shared_boundary] + 1
    )
