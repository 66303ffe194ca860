"""Per-partition bin packing: best-fit decreasing, with lower bounds that can prove optimality.

See Fekete and Schepers, "New classes of fast lower bounds for bin packing problems" (2001).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa

from kerbstone.llm.arrays import counts_to_offsets, get_parent_indices, find_run_offsets

MAX_STEPS = 16

PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, partition long, lower_bound long,"
    " offered boolean"
)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, placing items largest first into the fullest bin they fit in."""
    bin_ids = np.empty(len(sizes), np.int64)
    num_bins = 0
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        if (index := bisect_left(free_spaces, size)) == len(free_spaces):
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
        bin_ids[item] = bin_id
    return bin_ids


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required by any packing.

    A dual feasible function rescales items so that any set that fits in a bin still fits, making
    the total rescaled volume a lower bound. This takes the best bound from composing two families:
    dropping the smallest items and rounding items that fit only with them up to full capacity,
    then rounding sizes down to one of a few steps.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    size_range = np.arange(capacity + 1)
    dual_functions = [size_range]
    for steps in range(1, MAX_STEPS + 1):
        quotient, remainder = np.divmod(size_range * (steps + 1), capacity)
        dual_functions.append(
            np.where(remainder == 0, size_range * steps, quotient * capacity)
        )
    small_cutoffs = np.arange(capacity // 2 + 1)
    large_cutoffs = capacity - small_cutoffs + 1
    large_counts = len(sizes) - counts_to_offsets(counts)[large_cutoffs]

    def compute_bound(scaled_sizes: np.ndarray) -> int:
        volumes = counts_to_offsets(counts * scaled_sizes)
        return int(
            (
                large_counts
                - (volumes[small_cutoffs] - volumes[large_cutoffs]) // scaled_sizes[-1]
            ).max()
        )

    return max(map(compute_bound, dual_functions))


def pack_partition(items: pa.Table, capacity: int, max_repack_items: int) -> pa.Table:
    """Pack one partition's items, keeping the existing assignment if it uses fewer sequences.

    Each sequence's id is its minimum item id. If the sequence count exceeds the lower bound, the
    least-filled sequences are marked as `offered` for repacking, up to `max_repack_items` items.
    """
    items = items.sort_by("item")
    item_ids, sizes, previous_sequence_ids = (
        items[name].to_numpy() for name in ("item", "length", "sequence_id")
    )
    packings = (
        best_fit_decreasing(sizes, capacity),
        np.unique(previous_sequence_ids, return_inverse=True)[1],
    )
    bin_ids = min(packings, key=np.max)
    min_bins = lower_bound(sizes, capacity)
    order = np.argsort(bin_ids, kind="stable")
    bin_offsets = find_run_offsets(bin_ids[order])
    cumulative_sizes = counts_to_offsets(sizes[order])
    bin_loads = np.diff(cumulative_sizes[bin_offsets])
    bin_indices = get_parent_indices(bin_offsets)
    load_order = np.argsort(bin_loads, kind="stable")
    can_repack = np.zeros(len(bin_loads), bool)
    can_repack[load_order] = (
        np.cumsum(np.diff(bin_offsets)[load_order]) <= max_repack_items
    )
    return pa.table(
        {
            "item": item_ids[order],
            "length": sizes[order],
            "sequence_id": item_ids[order][bin_offsets[bin_indices]],
            "offset": cumulative_sizes[:-1]
            - cumulative_sizes[bin_offsets[bin_indices]],
            "partition": items["partition"],
            "lower_bound": np.full(len(item_ids), min_bins),
            "offered": (
                can_repack & (bin_loads < capacity) & (len(bin_loads) > min_bins)
            )[bin_indices],
        }
    )
