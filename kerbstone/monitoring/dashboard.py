"""Hourly rollup for the fleet dashboard, with one row per host and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.times import HOUR, MICROSECOND, bucket_number
from kerbstone.monitoring.signals import HOST_KEYS

HOURLY_AGGREGATES = {
    "up_minutes": "count_if(signal = 'up' AND round(value, 6) <> 0)",
    "down_minutes": "count_if(signal = 'up' AND round(value, 6) = 0)",
    "cpu_mean": "avg(value) FILTER (WHERE signal = 'cpu_busy')",
    "cpu_max": "max(value) FILTER (WHERE signal = 'cpu_busy')",
    "memory_mean": "avg(value) FILTER (WHERE signal = 'memory_used')",
    "memory_max": "max(value) FILTER (WHERE signal = 'memory_used')",
    "disk_max": "max(value) FILTER (WHERE signal = 'disk_used')",
}


def summarize_hosts_hourly(signals_df: DataFrame, episodes_df: DataFrame) -> DataFrame:
    """Aggregate availability, CPU, memory and disk usage, and firing alerts by host and UTC hour.

    `signals_df` holds the per-minute signals. Hours in which a host reported none are omitted.
    An alert counts if it was firing at any time in the hour. Each episode adds +1 to a running sum
    in its first hour and -1 after its last, which avoids exploding episodes into hourly rows.
    """
    metrics_df = signals_df.filter("signal <> 'disk_forecast'").select(
        *HOST_KEYS, bucket_number("eval_ts", HOUR).alias("hour"), "signal", "value"
    )
    alert_deltas_df = (
        episodes_df.withColumns(
            {
                "first": bucket_number("fired_at", HOUR),
                "after": bucket_number("resolved_at", HOUR, MICROSECOND - HOUR),
            }
        )
        .selectExpr(*HOST_KEYS, "stack(2, first, 1, after, -1) AS (hour, turn)")
        .filter("hour IS NOT NULL")
    )
    firing_count_expr = (
        f"sum(turn) OVER (PARTITION BY {', '.join(HOST_KEYS)} ORDER BY hour)"
    )
    return (
        metrics_df.unionByName(alert_deltas_df, allowMissingColumns=True)
        .groupBy(*HOST_KEYS, "hour")
        .agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in HOURLY_AGGREGATES.items()),
            F.expr("count(signal) > 0 AS reported"),
            F.expr("coalesce(sum(turn), 0) AS turn"),
        )
        .withColumn("alerts_firing", F.expr(firing_count_expr))
        .filter("reported")
        .selectExpr(
            *HOST_KEYS,
            "timestamp_seconds(hour * 3600) AS hour_start",
            *HOURLY_AGGREGATES,
            "alerts_firing",
        )
    )
