from __future__ import annotations

import math
from functools import partial

import numpy as np
import pytest

from kerbstone.llm import vector_search
from kerbstone.llm.exact_search import (
    exact_top_k,
    quantize,
    search_by_segments,
    compute_segment_statistics,
)
from kerbstone.llm.queries import NEIGHBOUR_RECALL, NEIGHBOUR_RELAXATION
from kerbstone.llm.vantage_trees import VantageTree, nearest_neighbours
from kerbstone.llm.vector_search import TopK, recall
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, make_df

DOUBLE_VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
INTEGER_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"
INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def brute_force_top_k(vectors: list[tuple], query_stride: int, k: int) -> list[tuple]:
    hits = []
    for query_id, query in vectors:
        if query_id % query_stride == 0:
            scored = [
                (-math.sumprod(query, v), vec_id)
                for vec_id, v in vectors
                if vec_id != query_id
            ]
            hits += [
                (query_id, rank, vec_id, -s)
                for rank, (s, vec_id) in enumerate(sorted(scored)[:k], 1)
            ]
    return hits


def make_empty_top_k(k: int, queries: np.ndarray) -> TopK:
    return TopK(k, np.full(len(queries), -1), queries.dtype)


@pytest.mark.parametrize(("width", "spread"), [(1, 3), (7, 2), (64, 300), (3, 10**9)])
def test_exact_search_handles_ties_across_blocks(spark, width, spread):
    points = np.random.default_rng(width).integers(-spread, spread, (300, width))
    points[::3] = points[0]
    vectors = list(enumerate(points.tolist(), -20))
    vectors_df = make_df(spark, INTEGER_VECTOR_SCHEMA, vectors)
    result_df = exact_top_k(
        vectors_df, vectors_df.filter("vec_id % 2 = 0"), 5, block_values=70 * width
    )
    assert_rows_equal(result_df, brute_force_top_k(vectors, 2, 5))


def test_skewed_id_does_not_create_oversized_shard(spark, monkeypatch):
    def size_checked_matrix(rows, width, original_matrix=vector_search._matrix):
        assert len(rows) <= 100
        return original_matrix(rows, width)

    monkeypatch.setattr(vector_search, "_matrix", size_checked_matrix)
    vectors = list(
        enumerate(np.random.default_rng(0).integers(-9, 9, (100, 4)).tolist())
    )
    vectors_df = make_df(
        spark,
        INTEGER_VECTOR_SCHEMA,
        vectors + [(0, [10, n, 0, 0]) for n in range(3000)],
    )
    result_df = exact_top_k(vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5)
    assert_rows_equal(result_df, brute_force_top_k(vectors, 10, 5))


def test_upper_bounds_hold_and_tighten_at_each_level():
    vectors = np.random.default_rng(1).normal(size=(40, 101))
    bounds = [
        level @ level.T for level in [*compute_segment_statistics(vectors), vectors]
    ]
    assert len(bounds) > 3
    assert (np.diff(bounds, axis=0) < 1e-9).all()


def test_bounds_prune_most_candidates_for_smooth_vectors(monkeypatch):
    walks = np.random.default_rng(2).normal(size=(3000, 64)).cumsum(axis=1)
    top_k = make_empty_top_k(5, walks[:50])
    scored_counts = []
    original_offer = top_k.offer
    monkeypatch.setattr(
        top_k,
        "offer",
        lambda *args: (scored_counts.append(len(args[0])), original_offer(*args)),
    )
    search_by_segments(walks, walks[:50], top_k)
    assert (top_k.rows == np.argsort(-walks[:50] @ walks.T)[:, :5]).all()
    assert sum(scored_counts) < 0.05 * 50 * len(walks)


def test_quantize_rounds_down_and_raises_on_overflow(spark):
    vectors_df = make_df(
        spark,
        DOUBLE_VECTOR_SCHEMA,
        [(1, [0.999, -0.001, math.nan, -math.inf, None]), (2, None)],
    )
    assert_rows_equal(
        vectors_df.select(quantize("embedding")),
        [([255, -1, None, None, None],), (None,)],
    )
    with pytest.raises(Exception, match="too large"):
        make_df(spark, DOUBLE_VECTOR_SCHEMA, [(1, [1e30])]).select(
            quantize("embedding")
        ).collect()


def test_large_vectors_raise_only_when_top_k_score_overflows(spark):
    vectors = list(
        enumerate([[256, 4], [256 * 20_000_000, 0], [2**56, 1 - 2**62], [-(2**62), 0]])
    )
    vectors_df = make_df(spark, INTEGER_VECTOR_SCHEMA, vectors)
    assert_rows_equal(
        exact_top_k(vectors_df, vectors_df.filter("vec_id = 0"), 2),
        brute_force_top_k(vectors, 9, 2),
    )
    large_doubles_df = make_df(spark, DOUBLE_VECTOR_SCHEMA, [(0, [1e200]), (1, [1.0])])
    for df in (vectors_df, large_doubles_df):
        with pytest.raises(Exception, match="too large"):
            exact_top_k(df, df.filter("vec_id = 0"), 3).collect()


@pytest.mark.parametrize("width", [2, 24])
def test_relaxation_of_one_is_exact_for_varying_norms(spark, width):
    rng = np.random.default_rng(width)
    points = rng.normal(size=(600, width)) * rng.lognormal(size=(600, 1))
    points[::3] = points[0]
    vectors = list(enumerate(points.tolist()))
    vectors_df = make_df(spark, DOUBLE_VECTOR_SCHEMA, vectors)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20, relaxation=1, leaf_size=4
    )
    assert_rows_equal(result_df, brute_force_top_k(vectors, 20, 20))


def test_higher_relaxation_visits_fewer_points():
    points = np.random.default_rng(3).normal(size=(4000, 4))
    tree = VantageTree(points, leaf_size=16)
    queries = points[:100]
    visited_counts = [
        tree.search(queries, make_empty_top_k(10, queries), factor)
        for factor in (1, 2, 8)
    ]
    assert (
        len(points) * len(queries) / 2
        > visited_counts[0]
        > visited_counts[1]
        > visited_counts[2]
    )


@pytest.mark.parametrize("clusters", [0, 12])
def test_recall_with_production_relaxation(spark, clusters):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(8000, 64))
    if clusters:
        points += rng.normal(size=(clusters, 64))[
            rng.integers(clusters, size=len(points))
        ]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = make_df(spark, DOUBLE_VECTOR_SCHEMA, list(enumerate(points.tolist())))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = nearest_neighbours(vectors_df, queries_df, 20, NEIGHBOUR_RELAXATION)
    assert result_df.count() == 20 * 400
    assert recall(result_df, exact_top_k(vectors_df, queries_df, 20)) >= 0.9


@pytest.mark.parametrize("width", [8, 12])
def test_shards_reduce_relaxation_to_meet_recall_target(spark, width):
    points = np.random.default_rng(width).normal(size=(16_000, width))
    vectors_df = make_df(spark, DOUBLE_VECTOR_SCHEMA, list(enumerate(points.tolist())))
    queries_df = vectors_df.filter("vec_id % 40 = 0")
    search = partial(
        nearest_neighbours, vectors_df, queries_df, 20, 4 * NEIGHBOUR_RELAXATION
    )
    ground_truth_df = exact_top_k(vectors_df, queries_df, 20)
    assert (
        recall(search(), ground_truth_df)
        < 0.9
        < recall(search(least_recall=NEIGHBOUR_RECALL), ground_truth_df)
    )


def test_relaxation_is_reduced_only_as_needed():
    points = np.random.default_rng(5).normal(size=(4000, 8))
    tree = VantageTree(points, leaf_size=16)
    queries = points[:200]
    factors = [
        tree.affordable(queries, make_empty_top_k(10, queries), 8, min_recall)
        for min_recall in (0.01, 0.9, 1)
    ]
    assert 8 == factors[0] > factors[1] > factors[2] >= 1


@pytest.mark.parametrize(
    "search",
    [
        exact_top_k,
        nearest_neighbours,
        partial(nearest_neighbours, relaxation=6, least_recall=0.9),
    ],
)
def test_edge_case_rows_and_empty_tables(spark, search):
    vectors = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [1.0, 1.0]),
        (2, [9.0, 9.0]),
    ]
    vectors += [
        (3, [0.0, -0.0]),
        (4, []),
        (None, [5.0, 5.0]),
        *enumerate(INVALID_VECTORS, 10),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, DOUBLE_VECTOR_SCHEMA, vectors))
    empty_df = make_df(spark, DOUBLE_VECTOR_SCHEMA, [])
    expected = [(0, 1, 1, 3.0), (0, 2, 2, 3.0)]
    if search is exact_top_k:
        expected += [(0, 3, 3, 0.0), (0, 4, 4, 0.0)]
    assert_rows_equal(
        search(vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 9), expected
    )
    assert (
        search(vectors_df, empty_df, 9).isEmpty()
        and search(empty_df, vectors_df, 9).isEmpty()
    )
    assert search(empty_df, empty_df, 9).isEmpty()
