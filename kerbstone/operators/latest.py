"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key by the `order` columns, optionally with the key's row count.

    Uses an aggregation rather than a ranking window: each task shuffles only one candidate per
    key, so hot keys do not cause skew.
    """
    columns = df.columns
    value_cols = [column for column in columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.expr(
            f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order)})) AS _winner"
        ),
        F.expr("count(*) AS _rows"),
    )
    return latest_df.selectExpr(
        *(column if column in keys else f"_winner.{column}" for column in columns),
        *([f"_rows AS {count_as}"] if count_as else []),
    )
