"""Per-minute signals computed from scraped host metrics.

A signal at `eval_ts` uses the samples with eval_ts - lookback < ts <= eval_ts. Labels are only
used as grouping keys, never as join keys, so missing (null) labels match each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.numbers import is_finite
from kerbstone.functions.times import MINUTE, micros, ceil_epoch_minute
from kerbstone.operators.slices import with_slices
from kerbstone.operators.trend import sliding_forecast

JOB = "ubuntu-node"
HOST_KEYS = ("instance", "hostname")
TARGET_KEYS = (*HOST_KEYS, "mountpoint")
SERIES_KEYS = ("job", *HOST_KEYS, "cpu", "mode", "mountpoint", "fstype")

LOOKBACK_MINUTES = 5
TREND_WINDOW = timedelta(hours=6)
TREND_HORIZON = timedelta(hours=24)

# Source metrics for the signals.
CPU_COUNTER = "node_cpu_seconds_total"
GAUGES = {
    "up": "up",
    "memory_available": "node_memory_MemAvailable_bytes",
    "memory_size": "node_memory_MemTotal_bytes",
    "disk_available": "node_filesystem_avail_bytes",
    "disk_size": "node_filesystem_size_bytes",
}

# Temporary and container file systems, identified by type or mount point prefix.
PSEUDO_FS_TYPES = ("tmpfs", "devtmpfs", "overlay", "squashfs", "fuse.lxcfs")
PSEUDO_MOUNTS = ("/run", "/snap", "/var/lib/docker/overlay2")

_EVAL_MINUTES = (
    f"explode(sequence(minute, minute + {LOOKBACK_MINUTES - 1})) AS eval_minute"
)
_IS_DISK = f"metric IN ('{GAUGES['disk_available']}', '{GAUGES['disk_size']}')"
_IS_PSEUDO_FS = " OR ".join(
    [
        f"fstype IN {PSEUDO_FS_TYPES}",
        *(f"startswith(mountpoint, '{path}')" for path in PSEUDO_MOUNTS),
    ]
)


def filter_monitored_samples(samples_df: DataFrame) -> DataFrame:
    """Keep finite samples from the monitored job, excluding pseudo file systems."""
    return samples_df.filter(is_finite("value")).filter(
        f"job = '{JOB}' AND ({_IS_DISK} AND ({_IS_PSEUDO_FS})) IS NOT TRUE"
    )


def used_percent(resource: str) -> str:
    """Build SQL for `memory` or `disk` usage over `pivot_latest_gauges`; null unless size > 0."""
    return f"if({resource}_size > 0, 100 * (1 - {resource}_available / {resource}_size), NULL)"


def pivot_latest_gauges(
    samples_df: DataFrame, gauges: Sequence[str] = tuple(GAUGES)
) -> DataFrame:
    """Pivot each gauge's latest value in the lookback window into a column, per target and minute.

    Missing gauges are null. Pivoting aligns separately scraped metrics without a join.
    """
    return (
        _gauges_per_minute(samples_df, gauges)
        .selectExpr("*", _EVAL_MINUTES)
        .groupBy(*TARGET_KEYS, F.expr("timestamp_seconds(eval_minute * 60) AS eval_ts"))
        .agg(
            *(
                F.expr(f"max_by({g}, minute) FILTER (WHERE {g} IS NOT NULL) {g}")
                for g in gauges
            )
        )
    )


def compute_memory_usage(samples_df: DataFrame) -> DataFrame:
    """Compute available memory, total memory and percent used per host and minute."""
    return (
        pivot_latest_gauges(samples_df, ["memory_available", "memory_size"])
        .selectExpr(
            *HOST_KEYS,
            "eval_ts",
            "memory_available AS available_bytes",
            "memory_size AS total_bytes",
            f"{used_percent('memory')} AS used_percent",
        )
        .filter("used_percent IS NOT NULL")
    )


def compute_disk_usage(samples_df: DataFrame) -> DataFrame:
    """Compute available space, total space and percent used per real file system and minute."""
    return (
        pivot_latest_gauges(samples_df, ["disk_available", "disk_size"])
        .selectExpr(
            *TARGET_KEYS,
            "eval_ts",
            "disk_available AS available_bytes",
            "disk_size AS size_bytes",
            f"{used_percent('disk')} AS used_percent",
        )
        .filter("used_percent IS NOT NULL")
    )


def disk_forecast(samples_df: DataFrame) -> DataFrame:
    """Forecast each real file system's free space a day ahead from its trailing six-hour trend."""
    free_space_df = _deduplicate_samples(
        filter_monitored_samples(samples_df), GAUGES["disk_available"]
    )
    forecast_df = sliding_forecast(
        free_space_df, TARGET_KEYS, TREND_WINDOW, TREND_HORIZON
    )
    return forecast_df.withColumnRenamed("predicted", "predicted_bytes")


def compute_counter_rates(
    samples_df: DataFrame,
    metric: str = CPU_COUNTER,
    slice_length: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Compute a counter's per-second rate from the first to last sample of each lookback window.

    A decrease is treated as a counter reset to 0. Each series is sorted within overlapping time
    slices, so a long series spans many tasks, and the aggregation reuses that partitioning.
    """
    lookback = LOOKBACK_MINUTES * MINUTE
    window = f"(PARTITION BY {', '.join(SERIES_KEYS)}, slice_start ORDER BY ts)"
    lagged_df = (
        with_slices(
            _deduplicate_samples(samples_df, metric), "ts", slice_length, lookback
        )
        .withColumn("minute", ceil_epoch_minute("ts"))
        .selectExpr(
            "*",
            "unix_micros(ts) AS at",
            f"lag(unix_micros(ts)) OVER {window} AS previous_at",
            f"lag(value) OVER {window} AS previous",
        )
    )
    return (
        lagged_df.selectExpr("*", _EVAL_MINUTES)
        .selectExpr("*", f"eval_minute * {micros(MINUTE)} AS eval_at")
        .filter(
            f"eval_at >= slice_start AND eval_at < slice_start + {micros(slice_length)}"
        )
        .groupBy(*SERIES_KEYS, "slice_start", "eval_at")
        .agg(
            F.expr("count(*) AS samples"),
            F.expr(
                f"""sum(if(value < previous, value, value - previous))
                    FILTER (WHERE previous_at > eval_at - {micros(lookback)}) AS growth"""
            ),
            F.expr("(max(at) - min(at)) / 1e6 AS seconds"),
        )
        .filter("samples >= 2")
        .selectExpr(
            *SERIES_KEYS,
            "timestamp_micros(eval_at) AS eval_ts",
            "samples",
            "try_divide(growth, seconds) AS rate",
        )
    )


def cpu_busy(samples_df: DataFrame) -> DataFrame:
    """Compute CPU utilization per host and minute as the percentage of non-idle core time."""
    idle_rates_df = compute_counter_rates(
        samples_df.filter(f"job = '{JOB}' AND mode = 'idle'")
    )
    return idle_rates_df.groupBy(*HOST_KEYS, "eval_ts").agg(
        F.expr("count(*) AS cores"), F.expr("100 * (1 - avg(rate)) AS busy_percent")
    )


def compute_availability_runs(samples_df: DataFrame) -> DataFrame:
    """Collapse each host's history into runs of consecutive `up`, `down` or `no_data` minutes.

    Each scraped minute emits one interval for its state and one for any following gap, so gaps are
    never exploded. The windows process at most two rows per host and minute and share one shuffle.
    """
    partition_clause = f"PARTITION BY {', '.join(HOST_KEYS)}"
    window = f"({partition_clause} ORDER BY first)"
    next_scrape_minute = f"lead(minute) OVER ({partition_clause} ORDER BY minute)"
    intervals_df = (
        _gauges_per_minute(samples_df, ["up"])
        .selectExpr("*", f"coalesce({next_scrape_minute} - 1, minute) AS stop")
        .selectExpr(
            *HOST_KEYS,
            f"""stack(2, if(up = 0, 'down', 'up'), minute,
                         least(minute + {LOOKBACK_MINUTES - 1}, stop),
                         'no_data', minute + {LOOKBACK_MINUTES}, stop) AS (state, first, last)""",
        )
        .filter("first <= last")
    )
    return (
        intervals_df.selectExpr(
            "*", f"NOT state <=> lag(state) OVER {window} AS changed"
        )
        .selectExpr("*", f"max(if(changed, first, NULL)) OVER {window} AS run")
        .groupBy(*HOST_KEYS, "run", "state")
        .agg(F.expr("max(last) AS last"))
        .selectExpr(
            *HOST_KEYS,
            "timestamp_seconds(run * 60) AS first_minute",
            "timestamp_seconds(last * 60) AS last_minute",
            "state",
            "last - run + 1 AS minutes",
        )
    )


def _deduplicate_samples(samples_df: DataFrame, metric: str) -> DataFrame:
    valid_df = samples_df.filter((F.col("metric") == metric) & is_finite("value"))
    return valid_df.selectExpr(*SERIES_KEYS, "ts", "value").distinct()


def _gauges_per_minute(samples_df: DataFrame, gauges: Sequence[str]) -> DataFrame:
    """Return each gauge's latest value per target and minute (rounded up), taking the max on ties."""
    latest_exprs = (
        F.expr(
            f"(max(struct(ts, value)) FILTER (WHERE metric = '{GAUGES[g]}')).value AS {g}"
        )
        for g in gauges
    )
    return (
        filter_monitored_samples(samples_df)
        .filter(F.col("metric").isin([GAUGES[gauge] for gauge in gauges]))
        .withColumn("mountpoint", F.expr(f"if({_IS_DISK}, mountpoint, NULL)"))
        .groupBy(*TARGET_KEYS, ceil_epoch_minute("ts").alias("minute"))
        .agg(*latest_exprs)
    )
