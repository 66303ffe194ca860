"""Exact top-k search with coarse-to-fine pruning on segment means and standard deviations.

Split two vectors into the same segments. For a segment of n components with means m, m' and
standard deviations s, s', the squared distance is at least n((m - m')^2 + (s - s')^2). Since the
vector norms are known, this lower bound on the distance gives an upper bound on the inner product:
the sum of n(mm' + ss'). Finer segments tighten it. Only pairs that pass every level are scored.

See Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding" (2012).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.vector_search import (
    BLOCK_VALUES,
    TopK,
    inner_products,
    search_shards,
)

FINEST_SEGMENT = 2
REFINEMENT = 4

# Tile size for comparing queries with rows. The first tiles are smaller, to raise the pruning
# threshold early.
TILE_QUERIES = 256
TILE_ROWS = 1024

# Bounds are relaxed by this fraction of the product of the norms, well above any rounding error.
MARGIN = 1e-9


def exact_top_k(
    vectors: DataFrame, queries: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, or all if there are fewer.

    See `search_shards` for the columns, tie-breaking, and handling of malformed or excluded rows.
    """
    return search_shards(vectors, queries, k, search_by_segments, block_values)


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize components to floor(scale * x). Non-finite ones become null; int64 overflow raises."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).when(
            F.abs(component) < np.inf,
            F.raise_error("a component is too large to be quantized"),
        )

    return F.transform(embedding, quantize_component)


def compute_segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return segment means and standard deviations for each level, coarsest first.

    Both are scaled by the square root of the segment length.
    """
    vectors, dim = vectors.astype(np.float64), vectors.shape[1]
    levels, segment_length = [], FINEST_SEGMENT
    while not levels or segment_length < dim:
        starts = np.arange(0, dim, segment_length)
        lengths = np.diff(starts, append=dim)
        means = np.add.reduceat(vectors, starts, axis=1) / lengths
        sum_squares = np.add.reduceat(
            (vectors - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1
        )
        levels.insert(0, np.hstack((means * np.sqrt(lengths), np.sqrt(sum_squares))))
        segment_length *= REFINEMENT
    return levels


def search_by_segments(points: np.ndarray, probes: np.ndarray, best: TopK) -> None:
    """Score the probe-point pairs not pruned at any level and update the top-k results in `best`."""
    levels = list(
        zip(
            compute_segment_statistics(probes),
            compute_segment_statistics(points),
            strict=True,
        )
    )
    probe_norms, point_norms = (np.linalg.norm(stats, axis=1) for stats in levels[0])
    margins = MARGIN * probe_norms * point_norms.max()
    for probe_start in range(0, len(probes), TILE_QUERIES):
        point_start = 0
        while point_start < len(points):
            point_stop = min(
                point_start + min(point_start + 2 * best.k, TILE_ROWS), len(points)
            )
            probe_indices = np.arange(
                probe_start, min(probe_start + TILE_QUERIES, len(probes))
            )
            point_indices = np.arange(point_start, point_stop)
            is_candidate = np.ones((len(probe_indices), len(point_indices)), bool)
            for probe_stats, point_stats in levels:
                is_full = best.rows[probe_indices, -1] >= 0
                thresholds = np.where(
                    is_full, best.bar(probe_indices) - margins[probe_indices], -np.inf
                )
                is_candidate &= (
                    probe_stats[probe_indices] @ point_stats[point_indices].T
                    >= thresholds[:, None]
                )
                probe_mask = is_candidate.any(axis=1)
                point_mask = is_candidate.any(axis=0)
                probe_indices = probe_indices[probe_mask]
                point_indices = point_indices[point_mask]
                is_candidate = is_candidate[probe_mask][:, point_mask]
            tile_rows, tile_cols = np.nonzero(is_candidate)
            pairs = probe_indices[tile_rows], point_indices[tile_cols]
            best.offer(*pairs, inner_products(probes, points, *pairs))
            point_start = point_stop
