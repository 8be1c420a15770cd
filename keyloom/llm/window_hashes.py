"""SimHash fingerprints of word windows, implemented as SQL expressions.

A fingerprint needs a vote count for each of its 64 bits. The counters are bit-sliced: one integer (a bit plane) holds
the least significant bit of all 64 counters, the next holds the second bit, and so on. A full adder of five bitwise
operations then adds a word's hash to all counters at once, and windows of different sizes that start at the same word
share partial sums. Spark compiles the expressions, so counting needs no exploded rows or lambda calls.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame


def with_fingerprints(df: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Add a ``fingerprints`` array holding the bitwise majority of ``hashes`` for each window size.

    ``window_sizes`` must be ascending. Windows begin at index ``start``, and out-of-bounds hashes are treated as 0.
    """
    counter, fingerprints = _VoteCounter(), []
    for prev_size, size in pairwise([0, *window_sizes]):
        counter.add(
            [
                f"coalesce(get(hashes, start + {offset}), 0L)"
                for offset in range(prev_size, size)
            ]
        )
        fingerprints.append(counter.at_least(size // 2 + 1))
    counts_df = df
    for _, layer_exprs in sorted(counter.layers.items()):
        counts_df = counts_df.selectExpr("*", *layer_exprs)
    return counts_df.selectExpr(
        *df.columns, f"array({', '.join(fingerprints)}) AS fingerprints"
    )


class _VoteCounter:
    """Builds the column expressions of a bit-sliced adder. Each of its ``layers`` depends only on earlier layers."""

    def __init__(self):
        self.layers: dict[int, list[str]] = defaultdict(list)
        self._layer_of: dict[str, int] = {}
        self._planes: list[str] = []

    def add(self, votes: list[str]) -> None:
        """Add the set bits of each expression in ``votes`` to the counters."""
        prev_planes, self._planes = self._planes, []
        while votes or prev_planes:
            addends = [*votes, *prev_planes[:1]]
            prev_planes = prev_planes[1:]
            votes = []
            while len(addends) > 1:
                operands, addends = addends[:3], addends[3:]
                carry_template = (
                    "({0} & {1}) | (({0} ^ {1}) & {2})"
                    if len(operands) == 3
                    else "{0} & {1}"
                )
                addends.append(self._column(" ^ ".join(operands), operands))
                votes.append(self._column(carry_template.format(*operands), operands))
            self._planes += addends

    def at_least(self, min_votes: int) -> str:
        """Return a mask expression for the bits with at least ``min_votes`` votes, comparing lowest plane first."""
        mask_expr = "-1L"
        for bit_index, plane in enumerate(self._planes):
            mask_expr = (
                f"({plane} {'&' if min_votes >> bit_index & 1 else '|'} {mask_expr})"
            )
        return mask_expr

    def _column(self, expression: str, inputs: Sequence[str]) -> str:
        name = f"_plane_{len(self._layer_of)}"
        self._layer_of[name] = 1 + max(
            self._layer_of.get(operand, 0) for operand in inputs
        )
        self.layers[self._layer_of[name]].append(f"{expression} AS {name}")
        return name
