"""Approximate nearest neighbours by inner product, with a vantage-point tree per shard.

A shard's vectors are augmented with one dimension to equalize their norms, so maximizing the inner
product minimizes the Euclidean distance. Each node splits its points at the median distance from
a vantage point, and the triangle inequality gives a lower bound on a query's distance to each child.
A child is pruned if that bound, times the relaxation factor, exceeds the current k-th best distance.
The recall loss depends on the data, so each shard can calibrate the factor on a sample of queries.

See Yianilos, "Data structures and algorithms for nearest neighbor search in general metric
spaces" (1993).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from kerbstone.llm.vector_search import (
    BLOCK_VALUES,
    TopK,
    inner_products,
    search_shards,
)

LEAF_SIZE = 128

# Per-shard recall calibration: queries to sample, and factors to try (decreasing towards 1).
TRIAL_QUERIES = 64
TRIAL_FACTORS = 6

# Tolerance well above the rounding error of distances on the unit sphere.
EPSILON = 1e-6


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    leaf_size: int = LEAF_SIZE,
    block_values: int = BLOCK_VALUES,
    least_recall: float = 0.0,
) -> DataFrame:
    """Find the top `k` vectors by inner product for each query, or all if there are fewer.

    A `relaxation` of 1 gives an exact search; higher values prune more. If `least_recall` is set,
    each shard lowers the factor until a sample of `TRIAL_QUERIES` queries reaches that recall.
    Scores are always exact inner products. Zero vectors have no direction and are excluded.
    See `search_shards` for the schema, tie-breaking and other edge cases.
    """
    if relaxation < 1 or leaf_size < 1:
        raise ValueError("relaxation and leaf_size must be at least 1")
    if not 0 <= least_recall <= 1:
        raise ValueError("least_recall must lie within [0, 1]")

    def search_shard(
        points: np.ndarray, query_vectors: np.ndarray, top_k: TopK
    ) -> None:
        tree = VantageTree(points, leaf_size)
        tree.search(
            query_vectors,
            top_k,
            tree.affordable(query_vectors, top_k, relaxation, least_recall),
        )

    is_nonzero = "exists(embedding, x -> x != 0)"
    return search_shards(
        vectors.filter(is_nonzero),
        queries.filter(is_nonzero),
        k,
        search_shard,
        block_values,
    )


@dataclass(frozen=True)
class _InternalNode:
    """A vantage point, two children (nodes or leaf row indices) and their min/max distances."""

    vantage: np.ndarray
    halves: tuple
    shells: tuple[tuple[float, float], ...]


class VantageTree:
    """A vantage-point tree that supports batched queries."""

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        self.points = points
        norms = np.linalg.norm(points, axis=1)
        self.scale = norms.max() or 1.0
        self.lifted = np.column_stack(
            (points / self.scale, np.sqrt(1 - (norms / self.scale) ** 2))
        )
        self.root = self._grow(np.arange(len(points)), leaf_size)

    def search(self, query_vectors: np.ndarray, top_k: TopK, relaxation: float) -> int:
        """Update `top_k` in place and return the number of query-point comparisons."""
        norms = np.maximum(np.linalg.norm(query_vectors, axis=1), 1e-150)
        augmented_queries = np.pad(query_vectors / norms[:, None], ((0, 0), (0, 1)))

        def get_min_cosine(query_idx: np.ndarray) -> np.ndarray:
            return top_k.bar(query_idx) / norms[query_idx] / self.scale - EPSILON

        def scan_leaf(rows: np.ndarray, query_idx: np.ndarray) -> int:
            cosines = augmented_queries[query_idx] @ self.lifted[rows].T
            query_pos, row_pos = np.nonzero(
                cosines >= get_min_cosine(query_idx)[:, None]
            )
            pairs = query_idx[query_pos], rows[row_pos]
            top_k.offer(*pairs, inner_products(query_vectors, self.points, *pairs))
            return cosines.size

        def visit(
            node, query_idx: np.ndarray, on_path: np.ndarray, backtrack: bool
        ) -> int:
            """Search a subtree; `on_path` marks queries that took the nearer child at every split."""
            if not isinstance(node, _InternalNode):
                return scan_leaf(node, query_idx[on_path != backtrack])
            distances = _distances(augmented_queries[query_idx], node.vantage)
            is_outside = distances > node.shells[0][1]
            comparisons = 0
            for side, (child, (min_dist, max_dist)) in enumerate(
                zip(node.halves, node.shells, strict=True)
            ):
                child_on_path = should_visit = on_path & (is_outside == side)
                if backtrack:
                    lower_bound = (
                        np.maximum(min_dist - distances, distances - max_dist) - EPSILON
                    )
                    should_visit = lower_bound * relaxation <= np.sqrt(
                        2 - 2 * get_min_cosine(query_idx)
                    )
                if should_visit.any():
                    comparisons += visit(
                        child,
                        query_idx[should_visit],
                        child_on_path[should_visit],
                        backtrack,
                    )
            return comparisons

        # Scan each query's own leaf first to get a search radius for pruning during backtracking.
        initial_state = np.arange(len(query_vectors)), np.ones(len(query_vectors), bool)
        return visit(self.root, *initial_state, backtrack=False) + visit(
            self.root, *initial_state, backtrack=True
        )

    def affordable(
        self,
        query_vectors: np.ndarray,
        template: TopK,
        relaxation: float,
        least_recall: float,
    ) -> float:
        """Return the largest tested factor up to `relaxation` that meets `least_recall` on a sample."""
        if relaxation == 1 or not least_recall:
            return relaxation
        sample_idx = np.linspace(
            0, len(query_vectors) - 1, min(len(query_vectors), TRIAL_QUERIES), dtype=int
        )

        def score_sample(factor: float) -> np.ndarray:
            top_k = TopK(template.k, template.own[sample_idx], query_vectors.dtype)
            self.search(query_vectors[sample_idx], top_k, factor)
            return top_k.scores

        exact_kth_scores = score_sample(1.0)[:, -1:]
        for factor in np.geomspace(relaxation, 1, TRIAL_FACTORS, endpoint=False):
            if np.mean(score_sample(factor) >= exact_kth_scores) >= least_recall:
                return float(factor)
        return 1.0

    def _grow(self, rows: np.ndarray, leaf_size: int):
        if len(rows) <= leaf_size:
            return rows
        # Rows are sorted by distance from the parent's vantage point; the farthest splits well.
        vantage = self.lifted[rows[-1]]
        distances = _distances(self.lifted[rows], vantage)
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        return _InternalNode(
            vantage,
            tuple(self._grow(rows[half], leaf_size) for half in halves),
            tuple((distances[half[0]], distances[half[-1]]) for half in halves),
        )


def _distances(unit_vectors: np.ndarray, vantage: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (unit_vectors @ vantage), 0))
