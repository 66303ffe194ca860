"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
nothing downstream reuses its partitioning, and it considers only input size. These joins have none
of those limitations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.sources.scratch import checkpointed

# Target output rows per salt bucket. Buckets per key are capped according to the parallelism.
ROWS_PER_SALT_BUCKET = 2_000
SALT_BUCKETS_PER_TASK = 8

# A hot key must account for more than 1 / MAX_HOT_KEYS of all rows, which bounds the broadcast
# list of hot keys. All other keys are joined without salting.
MAX_HOT_KEYS = 10_000

BROADCAST_THRESHOLD_BYTES = 32 << 20


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_share: int = ROWS_PER_SALT_BUCKET,
    counted_as: str | None = None,
) -> DataFrame:
    """Run a many-to-one join with salted hot keys; `right_df` should have about one row per key.

    Hot keys are detected by a count with map-side aggregation, unless `right_df` already has that
    count in the column `counted_as`. Their left rows are salted by the hash of `spread_by`, and
    only their right rows are replicated. Salting is skipped if Spark can auto-broadcast `right_df`.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins can be salted")
    keys = list(keys)
    if is_auto_broadcast(right_df):
        return left_df.join(right_df, keys, how)
    if counted_as:
        counts_df = right_df.selectExpr(*keys, f"double({counted_as}) AS _load")
    else:
        counts_df = _count_by_key(left_df, keys, "_load")
    hot_keys_df = F.broadcast(
        find_hot_keys(counts_df, keys, rows_per_share).drop("_load")
    )
    # Null join keys never match, so their rows can be spread across all salt buckets.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt_expr = _hash_salt_expr(
        spread_by, f"if({has_null_key}, {_max_salt_buckets(left_df)}, _shares)", "_salt"
    )
    salted_df = left_df.join(hot_keys_df, keys, "left").selectExpr(
        *left_df.columns, salt_expr
    )
    replicated_df = right_df.join(hot_keys_df, keys, "left").selectExpr(
        *right_df.columns, _explode_salt_expr("_shares", "_salt")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def grid_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    rows_per_share: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a salted inner join for keys that can have many distinct rows on both sides.

    A hot key's output is partitioned into a grid of nearly square cells. Each side is hashed along
    one axis and replicated along the other, which minimizes replication regardless of which side
    is skewed.
    """
    keys = list(keys)
    counts_df = _count_by_key(left_df, keys, "_left").join(
        _count_by_key(right_df, keys, "_right"), keys
    )
    hot_keys_df = F.broadcast(
        find_hot_keys(
            counts_df.selectExpr("*", "_left * _right AS _load"), keys, rows_per_share
        )
        .selectExpr(
            "*", "least(ceil(sqrt(_shares * _left / _right)), _shares) AS _width"
        )
        .selectExpr(*keys, "_width", "_shares div _width AS _height")
    )
    salted_left_df = left_df.join(hot_keys_df, keys, "left").selectExpr(
        *left_df.columns,
        _hash_salt_expr(left_df.columns, "_width", "_x"),
        _explode_salt_expr("_height", "_y"),
    )
    salted_right_df = right_df.join(hot_keys_df, keys, "left").selectExpr(
        *right_df.columns,
        _explode_salt_expr("_width", "_x"),
        _hash_salt_expr(right_df.columns, "_height", "_y"),
    )
    return salted_left_df.join(salted_right_df, [*keys, "_x", "_y"]).drop("_x", "_y")


class Lookup:
    """A lookup table with one row per key, checkpointed and sized once for reuse across joins.

    Uses a broadcast join if the table is small enough, and a salted join otherwise.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        max_broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ):
        self.rows = checkpointed(df)
        self.keys = list(keys)
        (size_bytes,) = self.rows.selectExpr(
            "sum(octet_length(to_json(struct(*))))"
        ).first()
        self.is_small = (size_bytes or 0) <= max_broadcast_bytes

    def attach(
        self, df: DataFrame, spread_by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the lookup table's columns to `df`."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), self.keys, how)
        return salted_join(df, self.rows, self.keys, spread_by, how)


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= sql_conf.autoBroadcastJoinThreshold()


def _count_by_key(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.expr(f"double(count(*)) AS {output_col}"))


def _max_salt_buckets(df: DataFrame) -> int:
    return SALT_BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def find_hot_keys(
    counts_df: DataFrame, keys: Sequence[str], rows_per_share: int
) -> DataFrame:
    """Return the keys whose `_load` requires salting, with their salt bucket count as `_shares`.

    Fewer than `MAX_HOT_KEYS` can pass the filter, so the limit drops no rows; it only gives the
    planner a size bound.
    """
    threshold = counts_df.selectExpr(
        f"greatest(sum(_load) / {MAX_HOT_KEYS}, {rows_per_share})"
    ).scalar()
    num_buckets_expr = (
        f"least(ceil(_load / {rows_per_share}), {_max_salt_buckets(counts_df)})"
    )
    return (
        counts_df.filter(F.col("_load") > threshold)
        .orderBy(F.desc("_load"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr("*", f"{num_buckets_expr} AS _shares")
    )


def _hash_salt_expr(
    columns: Sequence[str], num_buckets_expr: str, output_col: str
) -> str:
    return f"pmod(xxhash64({', '.join(columns)}), coalesce({num_buckets_expr}, 1)) AS {output_col}"


def _explode_salt_expr(num_buckets_expr: str, output_col: str) -> str:
    return f"explode(sequence(0L, coalesce({num_buckets_expr}, 1) - 1)) AS {output_col}"
