"""Locate text unit boundaries on executors using a Fenwick tree over fixed-size blocks.

See Fenwick, "A new data structure for cumulative frequency tables" (1994).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kerbstone.llm.arrays import chunk_by_weight
from kerbstone.llm.batches import PORTION_BYTES, byte_lengths, flatten_bytes

BLOCK_BYTES = 128
UNITS = ("line", "word", "character")

SPLIT_SCHEMA = "n long, prefix_chars long, middle_chars long"


class FenwickTree:
    """Prefix sums over rows of counts. Node i sums the `i & -i` rows ending at the i-th row."""

    def __init__(self, counts: np.ndarray):
        self.nodes = np.insert(counts.astype(np.int64), 0, 0, axis=0)
        self.steps = [1 << level for level in range(len(counts).bit_length())]
        for step in self.steps:
            parents = self.nodes[2 * step :: 2 * step]
            parents += self.nodes[step :: 2 * step][: len(parents)]

    def sums_before(self, rows: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums at the given row indices."""
        totals = self.nodes[rows]
        while (rows := rows & (rows - 1)).any():
            totals += self.nodes[rows]
        return totals

    def descend(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the first row where the cumulative sum of column 0 exceeds each target.

        Return the row indices and their exclusive prefix sums.
        """
        rows = np.zeros(len(targets), np.int64)
        totals = self.nodes[rows]
        for step in reversed(self.steps):
            next_totals = totals + self.nodes.take(rows + step, axis=0, mode="clip")
            can_advance = (rows + step < len(self.nodes)) & (
                next_totals[:, 0] <= targets
            )
            rows[can_advance] += step
            totals[can_advance] = next_totals[can_advance]
        return rows, totals


class UnitIndex:
    """Index of how many units and code points start in each block of the concatenated texts."""

    def __init__(self, texts: pa.Array, unit: str):
        data, offsets = flatten_bytes(texts)
        is_start = np.zeros((2, (len(data) // BLOCK_BYTES + 1) * BLOCK_BYTES), bool)
        is_start[1, : len(data)] = data & 0xC0 != 0x80
        if unit == "line":
            is_start[0, 1 : len(data) + 1] = data == ord("\n")
        elif unit == "word":
            is_space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
            is_start[0, 1 : len(data)] = is_space[:-1] & ~is_space[1:]
        else:
            is_start[0] = is_start[1]
        # Every text starts a unit. Also mark the end of the last text, a valid split point.
        is_start[0, offsets] = True
        self.blocks = is_start.reshape(2, -1, BLOCK_BYTES)
        self.tree = FenwickTree(
            np.bitwise_count(self.blocks.view(np.uint64)).sum(axis=2).T
        )
        block, pos = np.divmod(offsets, BLOCK_BYTES)
        self.units, self.chars = (
            self.tree.sums_before(block) + self._within(block, pos)
        ).T

    def unit_counts(self) -> np.ndarray:
        """Return the number of units in each text."""
        return np.diff(self.units)

    def chars_in(self, num_units: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first `num_units` units of each text."""
        targets = self.units[:-1] + num_units
        block, prefix_sums = self.tree.descend(targets)
        cumulative_units = np.cumsum(self.blocks[0, block], axis=1, dtype=np.int16)
        pos = np.argmax(
            cumulative_units > (targets - prefix_sums[:, 0])[:, None], axis=1
        )
        return prefix_sums[:, 1] + self._within(block, pos)[:, 1] - self.chars[:-1]

    def _within(self, block: np.ndarray, pos: np.ndarray) -> np.ndarray:
        return (
            (self.blocks[:, block] & (np.arange(BLOCK_BYTES) < pos[:, None]))
            .sum(axis=2)
            .T
        )


def find_split_points(
    texts: pa.Array, draw_a: pa.Array, draw_b: pa.Array, unit: str
) -> pa.Array:
    """Return each text's unit count `n` and prefix and middle lengths as a `SPLIT_SCHEMA` struct.

    The two random draws, taken modulo n + 1, select the unit boundaries to split at.
    """
    draws = np.array([draw_a.to_numpy(), draw_b.to_numpy()])
    splits = np.empty((3, len(texts)), np.int64)
    for start, stop in chunk_by_weight(
        byte_lengths(texts) + BLOCK_BYTES, PORTION_BYTES
    ):
        index = UnitIndex(texts[start:stop], unit)
        counts = index.unit_counts()
        first, second = map(
            index.chars_in, np.sort(draws[:, start:stop] % (counts + 1), axis=0)
        )
        splits[:, start:stop] = counts, first, second - first
    return pa.StructArray.from_arrays(
        list(splits), ["n", "prefix_chars", "middle_chars"]
    )
