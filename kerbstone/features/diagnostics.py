"""Feature store health reports: coverage, completeness, freshness and serving skew."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.features.online import OnlineStore
from kerbstone.features.registry import (
    ENTITY,
    FEATURE_NAMES,
    ENTITY_KEY,
    SENSOR,
    TIME,
    VIEWS,
    ViewFrames,
)
from kerbstone.features.retrieval import DEFAULT_SPAN, get_feature_times
from kerbstone.functions.times import HOUR, at, micros, utc_date, in_time_range
from kerbstone.operators.latest import latest_per_key

STALE_AFTER = timedelta(seconds=600)
DEFAULT_PERCENTILES = (5, 50, 95, 99)
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Absolute tolerance for comparing online and offline feature values.
SKEW_TOLERANCE = 1e-6


def summarize_catalog_coverage(views: ViewFrames) -> DataFrame:
    """Return each view's registry metadata with its row count, vehicle count and time range."""
    summary_dfs = (
        df.selectExpr(
            f"'{view.name}' AS feature_view",
            f"'{ENTITY}' AS entity",
            f"'{ENTITY_KEY}' AS join_key",
            f"{view.ttl // HOUR} AS ttl_hours",
            f"array({', '.join(map(repr, view.refs))}) AS feature_refs",
            "count(*) AS row_count",
            f"count(DISTINCT {ENTITY_KEY}) AS vehicle_count",
            f"min({TIME}) AS first_timestamp",
            f"max({TIME}) AS last_timestamp",
        )
        for view, df in views.items()
    )
    return reduce(DataFrame.union, summary_dfs)


def profile_nulls(features_df: DataFrame, time_col: str) -> DataFrame:
    """Report view coverage, null counts per feature and non-null features per row, by UTC day.

    The number of features per row is bounded, so a small histogram gives the exact median.
    """

    def non_null_count_sql(columns: Sequence[str]) -> str:
        return " + ".join(f"int({name} IS NOT NULL)" for name in columns)

    def count_at_rank_sql(rank: str) -> str:
        return f"size(filter(at_most, seen -> seen < {rank}))"

    null_counts = ", ".join(f"count_if({name} IS NULL)" for name in FEATURE_NAMES)
    cumulative_counts = ", ".join(
        f"count_if(filled <= {count})" for count in range(len(FEATURE_NAMES))
    )
    daily_df = (
        features_df.selectExpr("*", f"{non_null_count_sql(FEATURE_NAMES)} AS filled")
        .groupBy(utc_date(time_col).alias("request_date"))
        .agg(
            F.expr("count(*) AS requests"),
            *(
                F.expr(
                    f"count_if({non_null_count_sql(v.feature_names)} > 0) AS {v.kind}_rows"
                )
                for v in VIEWS
            ),
            F.expr("count_if(filled = 0) AS empty_rows"),
            F.expr(f"array({null_counts}) AS null_counts"),
            F.expr(f"array({cumulative_counts}) AS at_most"),
        )
    )
    return daily_df.selectExpr(
        "* EXCEPT (at_most)",
        f"{count_at_rank_sql('1')} AS filled_min",
        f"""({count_at_rank_sql("(requests + 1) div 2")} + {count_at_rank_sql("requests div 2 + 1")}) / 2
            AS filled_median""",
        f"{count_at_rank_sql('requests')} AS filled_max",
    )


def compute_daily_quantiles(
    features_df: DataFrame,
    feature_names: Sequence[str],
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles using one mergeable sketch per UTC day and feature."""
    fractions = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    summaries = ", ".join(
        f"""struct('{name}' AS feature,
                   percentile_approx(double({name}), {fractions}, {QUANTILE_ACCURACY}) AS found)"""
        for name in feature_names
    )
    return (
        features_df.groupBy(utc_date(TIME).alias("event_date"))
        .agg(
            F.expr("count(*) AS row_count"), F.expr(f"array({summaries}) AS summaries")
        )
        .selectExpr("*", "inline(summaries)")
        .selectExpr("*", "posexplode(found) AS (place, estimate)")
        .selectExpr(
            "event_date",
            "feature",
            f"array({', '.join(map(str, percentiles))})[place] AS percentile",
            "row_count",
            "estimate",
        )
    )


def get_store_status(
    views: ViewFrames, online_store: OnlineStore, now: datetime
) -> DataFrame:
    """Report each vehicle's online availability and the age of its latest features in the last day."""
    recent_timestamp = F.when(in_time_range(TIME, now - DEFAULT_SPAN, now), F.col(TIME))
    online_df = online_store.read().selectExpr(ENTITY_KEY, "true AS served")
    return (
        get_feature_times(views)
        .groupBy(ENTITY_KEY)
        .agg(F.max(recent_timestamp).alias("latest_timestamp"))
        .selectExpr(
            "*",
            f"({micros(now)} - unix_micros(latest_timestamp)) div 1000000 age_seconds",
        )
        .join(online_df, ENTITY_KEY, "left")
        .selectExpr(
            "* EXCEPT (served)",
            f"""CASE WHEN age_seconds IS NULL THEN 'unknown'
                     WHEN age_seconds > {STALE_AFTER.total_seconds()} THEN 'stale'
                     ELSE 'healthy' END AS freshness""",
            "served IS TRUE AS online_available",
        )
        .withColumn("materialized_until", at(online_store.materialized_until()))
    )


def detect_serving_skew(sensor_df: DataFrame, online_df: DataFrame) -> DataFrame:
    """Compare each vehicle's latest offline sensor row with its online row.

    They diverge when a late-arriving point has a timestamp before the materialization watermark.
    """
    offline_df = latest_per_key(
        sensor_df.select(*SENSOR.columns), [ENTITY_KEY], [TIME]
    ).selectExpr(
        ENTITY_KEY,
        f"{TIME} AS offline_timestamp",
        f"struct({', '.join(SENSOR.feature_names)}) AS stored",
    )
    values_differ = " OR ".join(
        f"abs(stored.{name} - {name}) > {SKEW_TOLERANCE}"
        for name in SENSOR.feature_names
    )
    return (
        offline_df.join(
            online_df.withColumnRenamed(SENSOR.timestamp, "online_timestamp"),
            ENTITY_KEY,
            "left",
        )
        .selectExpr(
            "*",
            "unix_seconds(offline_timestamp) - unix_seconds(online_timestamp) AS lag_seconds",
        )
        .selectExpr(
            ENTITY_KEY,
            "offline_timestamp",
            "online_timestamp",
            "lag_seconds",
            f"""CASE WHEN online_timestamp IS NULL THEN 'missing'
                     WHEN lag_seconds > 0 THEN 'behind'
                     WHEN lag_seconds = 0 AND ({values_differ}) THEN 'changed'
                     ELSE 'equal' END AS status""",
        )
    )
