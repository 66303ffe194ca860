"""Bottom-k sketches of word shingles, and pairwise comparison of document blocks within a task.

See Broder, "On the resemblance and containment of documents" (1997).
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbstone.llm.arrays import (
    RollingHash,
    counts_to_offsets,
    get_parent_indices,
    chunk_by_weight,
    concat_ranges,
    find_run_offsets,
    mix64,
    sum_segments,
)
from kerbstone.llm.batches import (
    hash_strings,
    split_batches,
    split_words,
    rebatch_by_group,
)

SKETCH_SCHEMA = "doc_id long, version long, n_shingles long, set_a long, set_b long, sketch array<long>"
CELL_KEYS = ["leader", "cell"]
EDGE_SCHEMA = "node long, root long"

ESTIMATE_STEPS = 8
MATRIX_ENTRIES = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for sketching and near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `threshold`. A sketch holds a set's `sketch_size` smallest hashes. The sketch filter's
    false negative rate is at most `miss_rate` at the threshold and much lower for more similar
    pairs. There are no false negatives when the union of the two sets fits in a sketch.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.threshold <= 1:
            raise ValueError("sizes must be positive and the threshold within (0, 1]")

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as (numerator, denominator) for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_matches(self) -> int:
        """Return the minimum shared hash count for a full union sketch (a binomial quantile)."""
        size, (numerator, denominator) = self.sketch_size, self.ratio()
        binomial_terms = (
            math.comb(size, n) * numerator**n * (denominator - numerator) ** (size - n)
            for n in range(size)
        )
        return max(
            sum(
                tail / denominator**size <= self.miss_rate
                for tail in accumulate(binomial_terms)
            ),
            1,
        )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with per-text offsets."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    widths = np.minimum(np.diff(word_offsets), shingle_words)
    counts = np.where(widths > 0, np.diff(word_offsets) - widths + 1, 0)
    hashes = RollingHash(hash_strings(words)).of(
        concat_ranges(word_offsets[:-1], counts), np.repeat(widths, counts)
    )
    shingle_offsets = counts_to_offsets(counts)
    for start, stop in pairwise(shingle_offsets.tolist()):
        hashes[start:stop].sort()
    run_offsets = find_run_offsets(hashes, get_parent_indices(shingle_offsets))
    return hashes[run_offsets[:-1]], np.searchsorted(run_offsets, shingle_offsets)


def sketch(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compute the size, 128-bit fingerprint and bottom-k sketch of each document's shingle set."""
    for batch in split_batches(batches, "text"):
        hashes, offsets = build_shingle_sets(batch["text"], rule.shingle_words)
        sketch_sizes = np.minimum(np.diff(offsets), rule.sketch_size)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "n_shingles": np.diff(offsets),
                "set_a": sum_segments(hashes, offsets),
                "set_b": sum_segments(mix64(hashes.view(np.uint64)), offsets).view(
                    np.int64
                ),
                "sketch": pa.ListArray.from_arrays(
                    counts_to_offsets(sketch_sizes),
                    hashes[concat_ranges(offsets[:-1], sketch_sizes)],
                ),
            }
        )


def link_cells(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting the `label`s of near duplicates in each cell.

    A cell is either one block of documents compared with itself or two blocks compared with each
    other. Each cell yields fewer edges than it has rows. The input must be sorted by `CELL_KEYS`
    and `block`.
    """
    filter_params = rule.ratio(), rule.sketch_size, rule.least_matches()
    for batch, cell_offsets in rebatch_by_group(batches, CELL_KEYS):
        hashes, offsets = build_shingle_sets(batch["text"], rule.shingle_words)
        blocks = batch["block"].to_numpy()
        original_labels = batch["label"].to_numpy()
        labels = original_labels.copy()
        for start, stop in pairwise(cell_offsets.tolist()):
            set_offsets = offsets[start : stop + 1]
            sets = _ShingleSets(
                hashes[set_offsets[0] : set_offsets[-1]],
                set_offsets - set_offsets[0],
                *filter_params,
            )
            _merge_labels(sets, labels[start:stop], blocks[start:stop])
        changed = labels != original_labels
        yield pa.record_batch(
            {"node": original_labels[changed], "root": labels[changed]}
        )


def _merge_labels(sets: _ShingleSets, labels: np.ndarray, blocks: np.ndarray) -> None:
    """Assign connected documents their minimum label in place, skipping pairs with equal labels."""
    second_block_start = int(np.searchsorted(blocks, blocks[-1]))
    left = np.arange(second_block_start or len(labels))
    right = np.arange(second_block_start, len(labels))
    is_candidate = (labels[left, None] != labels[right]) & (left[:, None] < right)
    for pair_filter in (sets.of_fitting_size, sets.estimated_alike, sets.exactly_alike):
        if not is_candidate.any():
            return
        is_candidate &= pair_filter(left, right)
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        is_candidate = is_candidate[left_mask][:, right_mask]
    for left_index, match_mask in zip(left, is_candidate, strict=True):
        matched_labels = np.append(labels[right[match_mask]], labels[left_index])
        if matched_labels.min() < matched_labels.max():
            labels[np.isin(labels, matched_labels)] = matched_labels.min()


class _ShingleSets:
    """A cell's shingle sets, with increasingly strict pair filters: size, sketch, exact Jaccard."""

    def __init__(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        ratio: tuple[int, int],
        sketch_size: int,
        min_matches: int,
    ):
        self.hashes = hashes
        self.starts = offsets[:-1]
        self.sizes = np.diff(offsets)
        self.ratio = ratio
        self.sketch_size = sketch_size
        self.least_matches = min_matches
        self.retained = np.minimum(self.sizes, sketch_size)

    def of_fitting_size(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_sizes = self.sizes[left, None]
        right_sizes = self.sizes[right]
        return self._reaches(left_sizes, right_sizes) & self._reaches(
            right_sizes, left_sizes
        )

    def estimated_alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that pass the sketch filter.

        The smallest hashes of two sketches form the sketch of their union. It is scanned in
        ascending order, and a pair is pruned once it has too many unshared hashes to reach
        `least_matches`.
        """
        is_candidate = True
        max_unshared = self.sketch_size - self.least_matches
        for shared, unshared in self._overlaps(left, right, self.retained):
            is_candidate &= (shared >= self.least_matches) | (unshared <= max_unshared)
        return is_candidate

    def exactly_alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ((shared, unshared),) = deque(
            self._overlaps(left, right, self.sizes, steps=1), maxlen=1
        )
        return self._reaches(
            shared.astype(np.int64), shared.astype(np.int64) + unshared
        )

    def _overlaps(
        self,
        left: np.ndarray,
        right: np.ndarray,
        counts: np.ndarray,
        steps: int = ESTIMATE_STEPS,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield running intersection and symmetric difference sizes for every pair of sets.

        Each set's `counts` smallest hashes are processed in ascending order, in `steps` or more
        chunks, with totals yielded after each. A chunk's posting lists form an incidence matrix,
        so one matrix product counts all pairwise overlaps.
        """
        set_indices = np.union1d(left, right)
        left_rows = np.searchsorted(set_indices, left)
        right_rows = np.searchsorted(set_indices, right)
        hashes = self.hashes[
            concat_ranges(self.starts[set_indices], counts[set_indices])
        ]
        order = np.argsort(hashes)
        postings = get_parent_indices(counts_to_offsets(counts[set_indices]))[order]
        posting_offsets = find_run_offsets(hashes[order])
        is_shared = np.diff(posting_offsets) > 1
        shared = np.zeros((len(left), len(right)), np.int32)
        chunk_size = min(
            is_shared.sum() // steps + 1, MATRIX_ENTRIES // len(set_indices)
        )
        for start, stop in chunk_by_weight(is_shared, chunk_size):
            shared_indices = start + np.flatnonzero(is_shared[start:stop])
            lengths = (
                posting_offsets[shared_indices + 1] - posting_offsets[shared_indices]
            )
            incidence = np.zeros((len(set_indices), len(shared_indices)), np.float32)
            incidence[
                postings[concat_ranges(posting_offsets[shared_indices], lengths)],
                get_parent_indices(counts_to_offsets(lengths)),
            ] = 1
            shared += (incidence[left_rows] @ incidence[right_rows].T).astype(np.int32)
            seen = np.bincount(
                postings[: posting_offsets[stop]], minlength=len(set_indices)
            ).astype(np.int32)
            yield shared, seen[left_rows, None] + seen[right_rows] - 2 * shared

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator * self.ratio[1] >= denominator * self.ratio[0]
