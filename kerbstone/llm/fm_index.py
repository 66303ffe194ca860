"""A compressed FM-index over one shard's texts, with search vectorized across queries.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000), and Ohlebusch,
Gog and Kügel, "Computing matching statistics and maximal exact matches on compressed full-text
indexes" (2010).
"""

from __future__ import annotations

import numpy as np

from kerbstone.llm.arrays import counts_to_offsets, find_run_offsets

LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class BitVector:
    """Packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones_before = counts_to_offsets(np.bitwise_count(self.blocks)).astype(
            np.int32
        )

    def rank(self, pos: np.ndarray) -> np.ndarray:
        block = pos >> 6
        return self.ones_before[block] + np.bitwise_count(
            self.blocks[block] & LOW_BIT_MASKS[pos & 63]
        )


class WaveletTree:
    """Wavelet tree supporting rank queries over a sequence of symbols.

    The tree is shaped by a Shannon code, so the average code length is less than one bit above the
    sequence's entropy. All nodes on a level share one bit vector.
    """

    def __init__(self, symbols: np.ndarray):
        frequencies = np.bincount(symbols) / len(symbols)
        self.depths = np.maximum(np.ceil(-np.log2(frequencies)), 1).astype(np.int8)
        self.height = int(self.depths.max())
        by_depth = np.argsort(self.depths, kind="stable")
        widths = 1 << (self.height - self.depths[by_depth].astype(np.int64))
        self.codes = np.empty(len(frequencies), np.int64)
        self.codes[by_depth] = counts_to_offsets(widths)[:-1]

        self.levels = []
        codes = self.codes[symbols]
        for level in range(self.height):
            shift = self.height - level
            min_code = self.codes[self.depths > level].min()
            codes = codes[codes >= min_code]
            nodes = (codes >> shift) - (min_code >> shift)
            run_starts = find_run_offsets(nodes)[:-1]
            node_starts = np.empty(len(run_starts), np.int32)
            node_starts[nodes[run_starts]] = run_starts
            is_right = (codes >> (shift - 1) & 1).astype(bool)
            bits = BitVector(is_right)
            self.levels.append(
                (bits, min_code >> shift, node_starts, bits.rank(node_starts))
            )
            codes = np.concatenate((codes[~is_right], codes[is_right]))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[i]` before each of `positions[:, i]`."""
        neg_depths = -self.depths[symbols]
        by_depth_desc = np.argsort(neg_depths, kind="stable")
        codes = self.codes[symbols[by_depth_desc]]
        pos = positions.take(by_depth_desc, axis=1)
        active_counts = np.searchsorted(
            neg_depths[by_depth_desc], -np.arange(self.height)
        )
        for level, count in enumerate(active_counts[active_counts > 0]):
            bits, first_node, node_starts, ones_before = self.levels[level]
            path = codes[:count] >> (self.height - level - 1)
            node = (path >> 1) - first_node
            ones = bits.rank(node_starts[node] + pos[:, :count]) - ones_before[node]
            pos[:, :count] = np.where(path & 1, ones, pos[:, :count] - ones)
        ranks = np.empty_like(pos)
        ranks[:, by_depth_desc] = pos
        return ranks


class FMIndex:
    """FM-index over integer-encoded texts, each with an owner ID. Stores no copy of the texts."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray):
        self.alphabet, symbol_ids = np.unique(symbols, return_inverse=True)
        text = np.insert(symbol_ids + 1, offsets[1:], 0)
        suffixes, lcp = _build_suffix_array(text)
        self.first_rows = counts_to_offsets(np.bincount(text))
        self.preceding = WaveletTree(text[suffixes - 1])

        # Each row's longest common prefix (LCP) with the previous row, and its LCP interval.
        self.common = np.concatenate(([-1], lcp, [-1]))
        self.common = self.common.astype(
            np.min_scalar_type(-int(self.common.max()) - 2)
        )
        self.enclosing = np.stack(
            [_find_nearest_smaller(self.common, step) for step in (-1, 1)]
        )
        self.enclosing[:, 0] = 0, len(text)

        # Minimum owner per block of 1, 2, 4, ... rows, for range minimum queries.
        self.owners, ranks = np.unique(owners, return_inverse=True)
        ranks = ranks.astype(np.min_scalar_type(len(owners)))
        self.least_owners = [np.repeat(ranks, np.diff(offsets) + 1)[suffixes]]
        while len(level := self.least_owners[-1]) > 1:
            self.least_owners.append(np.minimum(level[:-1:2], level[1::2]))

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each query.

        Only indexed texts with a smaller owner ID than the query can match. Queries use backward
        search: a match that cannot be extended to the left is shortened from the right until it
        can, so each query takes at most two steps per symbol.
        """
        symbol_ids = np.minimum(
            np.searchsorted(self.alphabet, symbols), len(self.alphabet) - 1
        )
        in_alphabet = self.alphabet[symbol_ids] == symbols
        statistics = np.zeros(len(symbols), np.int64)

        start, pos = offsets[:-1], offsets[1:] - 1
        owner_limit = np.searchsorted(self.owners, owners)
        length = np.zeros(len(pos), np.int64)
        rows = self.enclosing.take(length, axis=1).astype(np.int64)
        while (active := pos >= start).any():
            start = start[active]
            pos = pos[active]
            owner_limit = owner_limit[active]
            length = length[active]
            rows = rows.compress(active, axis=1)
            symbol = symbol_ids[pos] + 1
            extended_rows = self.first_rows[symbol] + self.preceding.rank(symbol, rows)
            matched = in_alphabet[pos] & self._has_owner_below(
                extended_rows, owner_limit
            )
            can_advance = matched | (length == 0)
            boundary = np.where(
                self.common[rows[0]] >= self.common[rows[1]], rows[0], rows[1]
            )
            rows = np.where(
                matched, extended_rows, self.enclosing.take(boundary, axis=1)
            )
            length = np.where(matched, length + 1, np.maximum(self.common[boundary], 0))
            statistics[pos] = length
            pos = pos - can_advance
        return statistics

    def _has_owner_below(self, rows: np.ndarray, limit: np.ndarray) -> np.ndarray:
        found = np.zeros(len(limit), bool)
        pending = np.flatnonzero(rows[0] < rows[1])
        start, stop = rows[0, pending], rows[1, pending]
        for minima in self.least_owners:
            if not len(pending):
                break
            found[pending] = hit = (
                np.minimum(minima[start], minima[stop - 1]) < limit[pending]
            )
            start, stop = (start + 1) >> 1, stop >> 1
            unresolved = ~hit & (start < stop)
            pending = pending[unresolved]
            start = start[unresolved]
            stop = stop[unresolved]
        return found


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with its LCP array.

    Each zero is treated as a distinct terminator, so matches never cross text boundaries.
    """
    is_end = text == 0
    ranks = np.where(is_end, np.cumsum(is_end), text + is_end.sum()).astype(np.int32)
    rank_history = []
    while True:
        step = 1 << len(rank_history)
        rank_history.append(ranks)
        keys = ranks.astype(np.int64) << 32
        keys[:-step] += ranks[step:]
        suffixes = np.argsort(keys)
        ranks = np.empty_like(ranks)
        ranks[suffixes] = counts_to_offsets(np.diff(keys[suffixes]) != 0)
        if ranks[suffixes[-1]] == len(text) - 1:
            break
    lcp = np.zeros(len(text) - 1, np.int64)
    for power, ranks in reversed(list(enumerate(rank_history))):
        lcp += (ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp]) * (1 << power)
    return suffixes, lcp


def _find_nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """Find the index of the nearest smaller value in direction `step` for each interior element."""
    nearest = np.arange(len(values), dtype=np.int32) + step
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
