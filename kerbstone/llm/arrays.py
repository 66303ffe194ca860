"""NumPy helpers for Spark tasks. Nested lists are represented as flat values plus offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets, starting at zero and ending at the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty segment."""
    is_nonempty = offsets[:-1] < offsets[1:]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    totals = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    totals[is_nonempty] = nonempty_sums
    return totals


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges that each weigh at most `limit`, excluding their first item."""
    return pairwise(
        find_run_offsets(np.cumsum(weights, dtype=np.int64) // limit).tolist()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = (
            uint64_windows[positions] & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    lengths = stops - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], extra_chunks) + 8 * concat_ranges(
        1, extra_chunks
    )
    hashes[long_spans] += sum_segments(
        hash_chunks(positions, np.repeat(stops[long_spans], extra_chunks) - positions),
        counts_to_offsets(extra_chunks),
    )
    return hashes


class RollingHash:
    """Polynomial rolling hash that hashes any window of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray):
        self.prefixes = np.zeros(len(hashes) + 1, np.uint64)
        powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA, np.uint64))
        np.cumsum(hashes * powers, out=self.prefixes[1:])
        self.inverses = np.cumprod(
            np.full(len(hashes), pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a position-independent hash of each window, signed to match Spark's long type."""
        shifted = self.prefixes[starts + lengths] - self.prefixes[starts]
        return mix64(shifted * self.inverses[starts]).view(np.int64)
