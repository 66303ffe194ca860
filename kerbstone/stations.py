"""Downsample station time series to means over UTC windows, offset windows and local days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.numbers import is_finite
from kerbstone.functions.times import (
    DAY,
    at,
    bucket_number,
    local_date,
    local_midnight,
    micros,
    utc_date,
    in_time_range,
)
from kerbstone.operators.gaps import fill_gaps

SERIES = ("location", "measurement", "field")

# Absolute tolerance for comparing means.
TOLERANCE = 1e-6


def clean_readings(readings: DataFrame) -> DataFrame:
    """Filter to readings with finite values and deduplicate them."""
    return readings.filter(is_finite("value")).select(*SERIES, "ts", "value").distinct()


def compute_window_means(
    readings: DataFrame,
    every: timedelta = DAY,
    offset: timedelta = timedelta(0),
    span: tuple[datetime, datetime] | None = None,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Average each series over tumbling windows of length `every`, aligned to epoch + `offset`.

    `span` is a half-open range [start, stop) that filters readings and clips the edge windows.
    `keep_empty` fills gaps in each series with empty windows, across the whole span if given.
    """
    start, stop = span or (None, None)
    filtered_df = clean_readings(readings).filter(
        in_time_range("ts", start, stop, include_end=False)
    )
    means_df = _aggregate_means(
        filtered_df.withColumn("bucket", bucket_number("ts", every, offset)), SERIES
    )
    if keep_empty:
        bucket_range = span and tuple(
            (bound - micros(offset)) // micros(every)
            for bound in (micros(start), micros(stop) - 1)
        )
        means_df = fill_gaps(means_df, SERIES, "bucket", bucket_range)

    def get_bucket_start(bucket_expr: str):
        return F.expr(
            f"timestamp_micros(({bucket_expr}) * {micros(every)} + {micros(offset)})"
        )

    return means_df.select(
        *SERIES,
        F.greatest(get_bucket_start("bucket"), at(start)).alias("window_start"),
        F.least(get_bucket_start("bucket + 1"), at(stop)).alias("window_stop"),
        F.expr("coalesce(readings, 0) AS readings"),
        "mean_value",
    )


def compute_local_daily_means(
    readings: DataFrame, time_zones: Sequence[str]
) -> DataFrame:
    """Compute daily means per series and time zone, filling gaps between the first and last day.

    Days run from local midnight to local midnight, so DST changes can make them 23 or 25 hours.
    """
    bucketed_df = (
        clean_readings(readings)
        .withColumn("time_zone", F.explode(F.lit(list(dict.fromkeys(time_zones)))))
        .withColumn("bucket", F.unix_date(local_date("ts", "time_zone")))
    )
    group_keys = [*SERIES, "time_zone"]
    return (
        fill_gaps(_aggregate_means(bucketed_df, group_keys), group_keys, "bucket")
        .selectExpr("*", "date_from_unix_date(bucket) AS local_date")
        .select(
            *group_keys,
            "local_date",
            local_midnight("local_date", "time_zone").alias("window_start"),
            local_midnight("local_date + 1", "time_zone").alias("window_stop"),
            F.expr("coalesce(readings, 0) AS readings"),
            "mean_value",
        )
    )


def compare_utc_and_local_means(readings: DataFrame, time_zone: str) -> DataFrame:
    """Compare each series' daily means in UTC and in `time_zone`, in a single pass."""
    return (
        clean_readings(readings)
        .withColumn("zone", F.lit(time_zone))
        .withColumns({"utc_day": utc_date("ts"), "local_day": local_date("ts", "zone")})
        .selectExpr(
            "*", "explode(array_distinct(array(utc_day, local_day))) AS calendar_date"
        )
        .groupBy(*SERIES, "calendar_date")
        .agg(
            F.expr("avg(value) FILTER (WHERE utc_day = calendar_date) AS utc_mean"),
            F.expr("avg(value) FILTER (WHERE local_day = calendar_date) AS local_mean"),
        )
        .selectExpr(
            "*", f"coalesce(abs(utc_mean - local_mean) > {TOLERANCE}, true) AS differs"
        )
    )


def _aggregate_means(readings: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return readings.groupBy(*group_keys, "bucket").agg(
        F.expr("count(*) AS readings"), F.expr("avg(value) AS mean_value")
    )
