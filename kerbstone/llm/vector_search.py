"""Shared vector search utilities: partitioning by shard and query block, and top-k tracking."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.arrays import counts_to_offsets, concat_ranges
from kerbstone.llm.batches import to_binary_array
from kerbstone.operators.ordering import top_n_per_key

# Approximate limit on vector components per shard or query block. A task holds one of each.
BLOCK_VALUES = 1 << 21

# Smaller tables are still split into a few shards for parallelism.
FEW_SHARDS = 8
LEAST_SHARD_ROWS = 256

PAIRS_AT_ONCE = 1 << 13

# Overflow sentinel: integer scores that don't fit in 64 bits are clamped to this magnitude.
TOO_LARGE = 2**63 - 1


class TopK:
    """Tracks each query's top `k` rows by descending score, breaking ties by lowest row index.

    `own` holds the row to exclude as each query's self-match, or -1 if there is none.
    """

    def __init__(self, k: int, own: np.ndarray, dtype: np.dtype):
        min_score = np.iinfo(dtype).min if dtype.kind == "i" else -np.inf
        self.k, self.own = k, own
        self.scores = np.full((len(own), k), min_score, dtype)
        self.rows = np.full((len(own), k), -1)

    def bar(self, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's k-th best score, the minimum a candidate must reach."""
        return self.scores[query_idx, -1]

    def offer(
        self, query_idx: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidate (query, row) pairs into the top k. Each pair may be offered only once."""
        is_candidate = (scores >= self.bar(query_idx)) & (rows != self.own[query_idx])
        affected_idx, counts = np.unique(query_idx[is_candidate], return_counts=True)
        query_idx = np.concatenate(
            (query_idx[is_candidate], np.repeat(affected_idx, self.k))
        )
        rows = np.concatenate((rows[is_candidate], self.rows[affected_idx].ravel()))
        scores = np.concatenate(
            (scores[is_candidate], self.scores[affected_idx].ravel())
        )
        ascending_order = np.lexsort((-rows, scores, query_idx))
        top_idx = ascending_order[
            counts_to_offsets(counts + self.k)[1:, None] - 1 - np.arange(self.k)
        ]
        self.scores[affected_idx], self.rows[affected_idx] = (
            scores[top_idx],
            rows[top_idx],
        )


ShardSearch = Callable[[np.ndarray, np.ndarray, TopK], None]


def inner_products(
    left: np.ndarray, right: np.ndarray, *pairs: np.ndarray
) -> np.ndarray:
    """Compute inner products of row pairs. Unlike matmul, equal pairs give bit-identical results."""
    products = np.empty(len(pairs[0]), left.dtype)
    for start in range(0, len(products), PAIRS_AT_ONCE):
        batch = slice(start, start + PAIRS_AT_ONCE)
        left_batch = left[pairs[0][batch]]
        right_batch = right[pairs[1][batch]]
        products[batch] = (left_batch * right_batch).sum(axis=1)
        if left.dtype.kind == "i":
            for row in np.flatnonzero(
                np.abs(left_batch * right_batch.astype(float)).sum(axis=1) > 2.0**62
            ):
                exact = math.sumprod(
                    left_batch[row].tolist(), right_batch[row].tolist()
                )
                products[start + row] = max(min(exact, TOO_LARGE), -TOO_LARGE)
    return products


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search_fn: ShardSearch,
    block_values: int,
) -> DataFrame:
    """Run `search_fn` on every shard and return the global top `k` hits for each query.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The output has `query_id`,
    `rank`, `vec_id` and `score`. Self-matches by id are excluded and ties go to the smaller id.
    Scores are longs if both inputs hold integers, and doubles otherwise.

    Shorter vectors are zero-padded, and ids are deduplicated by keeping the minimum embedding. Rows
    with a null, infinite or NaN id, vector or component are dropped. Empty input gives no hits.
    Rather than drop a finite vector, the search fails if a hit's score overflows 64 bits or the
    norm of a vector of doubles exceeds 1e150.
    """
    if k < 1:
        raise ValueError("k must be positive")
    dtypes = {
        df.schema["embedding"].dataType.simpleString() for df in (vectors, queries)
    }
    numeric_type = (
        "long" if all(dtype.endswith("int>") for dtype in dtypes) else "double"
    )
    vectors, queries = _select_valid_vectors(
        vectors, numeric_type, False
    ), _select_valid_vectors(queries, numeric_type, True)
    combined_df = vectors.union(queries)
    vector_count, query_count, width = combined_df.selectExpr(
        "count_if(NOT asks)", "count_if(asks)", "greatest(max(size(embedding)), 1)"
    ).first()
    min_shards = min(FEW_SHARDS, vector_count // LEAST_SHARD_ROWS)
    num_shards = max(math.ceil(vector_count * width / block_values), min_shards, 1)
    num_blocks = max(math.ceil(query_count * width / block_values), 1)

    def search_cell(cell: pa.Table) -> pa.Table:
        is_query = cell["asks"].to_numpy()
        ids, points = _matrix(cell.filter(~is_query), width)
        # Ties go to the smaller id, so duplicates beyond the first k + 1 can never be in the top k.
        is_candidate = _count_prior_duplicates(points) <= k
        ids = ids[is_candidate]
        points = points[is_candidate]
        query_ids, query_vectors = _matrix(cell.filter(is_query), width)
        self_match_rows = np.where(
            np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
        )
        top_k = TopK(k, self_match_rows, points.dtype)
        if len(ids) and len(query_ids):
            search_fn(points, query_vectors, top_k)
        query_idx, rank_idx = np.nonzero(top_k.rows >= 0)
        return pa.table(
            {
                "query_id": query_ids[query_idx],
                "vec_id": ids[top_k.rows[query_idx, rank_idx]],
                "score": top_k.scores[query_idx, rank_idx],
            }
        )

    # Replicate each vector to every query block, and each query to every shard.
    shard_expr, block_expr = (
        f"pmod(xxhash64(vec_id), {count})" for count in (num_shards, num_blocks)
    )
    cell_expr = (
        f"if(asks, other, {shard_expr}) * {num_blocks} + if(asks, {block_expr}, other)"
    )
    hits_df = (
        # Rows sharing an id would all land in one shard, so deduplicate them map-side to avoid skew.
        combined_df.groupBy("asks", "vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .selectExpr(
            "*",
            f"explode(sequence(0, if(asks, {num_shards}, {num_blocks}) - 1)) AS other",
        )
        .withColumn("cell", F.expr(cell_expr).cast("int"))
        .drop("other")
        .repartitionById(num_shards * num_blocks, "cell")
        .groupBy("cell")
        .applyInArrow(search_cell, f"query_id long, vec_id long, score {numeric_type}")
    )
    ranked_df = top_n_per_key(hits_df, ["query_id"], ["-score", "vec_id"], k, "rank")
    in_range = f"abs(score) < {TOO_LARGE}" if numeric_type == "long" else "true"
    score_expr = f"if({in_range}, score, raise_error('a score of query ' || query_id || ' is too large'))"
    return ranked_df.selectExpr("query_id", "rank", "vec_id", f"{score_expr} AS score")


def recall(results_df: DataFrame, ground_truth_df: DataFrame) -> float:
    """Return the fraction of ground-truth hits in `results_df`, or 1 if the ground truth is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = ground_truth_df.select(join_keys).join(
        results_df.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return joined_df.selectExpr("coalesce(avg(coalesce(hit, 0)), 1d)").first()[0]


def _select_valid_vectors(rows: DataFrame, number: str, is_query: bool) -> DataFrame:
    return rows.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS array<{number}>) AS embedding",
        f"{is_query} AS asks",
    ).filter(
        """CASE WHEN vec_id IS NULL THEN false
                WHEN aggregate(embedding, 0d, (s, x) -> s + double(x) * x) < 1e300d THEN true
                WHEN forall(embedding, x -> abs(x) < double('inf'))
                  THEN raise_error('vector ' || vec_id || ' is too large') END"""
    )


def _matrix(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their embeddings as a zero-padded matrix."""
    ids = rows["vec_id"].to_numpy()
    embeddings = rows["embedding"].combine_chunks()
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(ids), width), values.dtype)
    matrix.flat[
        concat_ranges(
            np.arange(len(ids)) * width, embeddings.value_lengths().to_numpy()
        )
    ] = values
    order = np.argsort(ids)
    return ids[order], matrix[order]


def _count_prior_duplicates(matrix: np.ndarray) -> np.ndarray:
    """Count the identical rows that precede each row."""
    binary_rows = to_binary_array(
        matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1)
    )
    group_ids = binary_rows.dictionary_encode().indices.to_numpy()
    prior_counts = np.empty(len(group_ids), np.int64)
    prior_counts[np.argsort(group_ids, kind="stable")] = concat_ranges(
        0, np.bincount(group_ids)
    )
    return prior_counts
