"""Point-in-time joins: match each row to the versions that were valid at its timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.times import HOUR, floor_time, micros
from kerbstone.operators.latest import latest_per_key
from kerbstone.operators.skew import salted_join
from kerbstone.operators.slices import with_slices


@dataclass(frozen=True)
class History:
    """Timestamped record versions per key, each valid for at most `ttl`.

    The match is returned as a struct column called `name`. Versions with the same key and time
    are deduplicated by keeping the greatest `tie_break`; without it, key and time must be unique.
    """

    name: str
    rows: DataFrame
    ttl: timedelta
    tie_break: Sequence[str] = ()


def get_versions_as_of(
    lookups_df: DataFrame, histories: Sequence[History], key: str, time_col: str
) -> DataFrame:
    """Return each history's latest unexpired version for distinct (`key`, `time_col`) lookups.

    Lookups and versions are unioned and forward-filled, so all histories share one shuffle and
    lookups never fan out. The window is partitioned by key and time slice; with one version per
    timestamp, its size is bounded by the slice length rather than the data volume.
    """
    slice_length = max([HOUR, *(2 * history.ttl for history in histories)])
    combined_df = with_slices(
        lookups_df.selectExpr(key, time_col, "true AS _asked"), time_col, slice_length
    )
    for history in histories:
        history_df = history.rows.filter(f"{key} IS NOT NULL")
        if history.tie_break:
            history_df = latest_per_key(history_df, [key, time_col], history.tie_break)
        payload_cols = [
            column
            for column in history_df.columns
            if column not in (key, *history.tie_break)
        ]
        versions_df = history_df.selectExpr(
            key, time_col, f"struct({', '.join(payload_cols)}) AS {history.name}"
        )
        combined_df = combined_df.unionByName(
            with_slices(versions_df, time_col, slice_length, history.ttl),
            allowMissingColumns=True,
        )
    window = f"""(PARTITION BY {key}, slice_start ORDER BY {time_col}, _asked NULLS FIRST
                  ROWS UNBOUNDED PRECEDING)"""
    filled_df = combined_df.selectExpr(
        key,
        time_col,
        "_asked",
        *(
            f"last({history.name}, true) OVER {window} AS {history.name}"
            for history in histories
        ),
    )
    return filled_df.filter("_asked").selectExpr(
        key, time_col, *_build_ttl_exprs(histories, time_col, time_col)
    )


def as_of_join(
    df: DataFrame,
    histories: Sequence[History],
    key: str,
    row_time_col: str,
    version_time_col: str,
    granularity: timedelta,
) -> DataFrame:
    """Left-join each history's version as of `row_time_col`, without dropping or duplicating rows.

    Version timestamps must be multiples of `granularity`. Rows in the same time bucket then match
    the same version, so only distinct buckets are looked up, however many rows a hot key has. The
    input rows only pass through an equi-join, which is salted to handle skewed buckets.
    """
    bucketed_df = df.withColumn("_step", floor_time(row_time_col, granularity))
    lookups_df = (
        bucketed_df.selectExpr(key, f"_step AS {version_time_col}").dropna().distinct()
    )
    versions_df = get_versions_as_of(lookups_df, histories, key, version_time_col)
    versions_df = versions_df.withColumnRenamed(version_time_col, "_step")
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    joined_df = salted_join(
        bucketed_df, versions_df, [key, "_step"], spread_by=hashable_cols, how="left"
    )
    return joined_df.selectExpr(
        *df.columns, *_build_ttl_exprs(histories, row_time_col, version_time_col)
    )


def with_running_max_as_of(
    df: DataFrame,
    values_df: DataFrame,
    key: str,
    time_col: str,
    length: timedelta = HOUR,
) -> DataFrame:
    """Add the per-key running maximum of each value column in `values_df` as of each row's time.

    Unlike versions, later values need not supersede earlier ones, and timestamps can be arbitrary.
    Each window partition holds one time slice of a key plus one row summarizing earlier slices.
    """
    value_cols = values_df.drop(key, time_col).columns
    combined_df = df.selectExpr("*", "true AS _asked").unionByName(
        values_df.dropna(subset=[key, time_col]), allowMissingColumns=True
    )
    sliced_df = with_slices(combined_df, time_col, length)

    def build_running_max_exprs(
        partition_by: str, order_by: str, frame_end: str
    ) -> list[str]:
        window_prefix = f"PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING"
        return [
            f"max({name}) OVER ({window_prefix} AND {frame_end}) AS {name}"
            for name in value_cols
        ]

    prior_max_df = (
        sliced_df.groupBy(key, "slice_start")
        .agg(*(F.expr(f"max({name}) AS {name}") for name in value_cols))
        .selectExpr(
            key,
            "slice_start",
            *build_running_max_exprs(key, "slice_start", "1 PRECEDING"),
        )
    )
    slice_max_exprs = build_running_max_exprs(
        f"{key}, slice_start", f"{time_col}, _asked", "CURRENT ROW"
    )
    return (
        sliced_df.unionByName(prior_max_df, allowMissingColumns=True)
        .selectExpr(*df.columns, "_asked", *slice_max_exprs)
        .filter("_asked")
        .drop("_asked")
    )


def _build_ttl_exprs(
    histories: Sequence[History], row_time_col: str, version_time_col: str
) -> list[str]:
    return [
        f"""if(unix_micros({row_time_col}) - unix_micros({history.name}.{version_time_col})
               <= {micros(history.ttl)}, {history.name}, NULL) AS {history.name}"""
        for history in histories
    ]
