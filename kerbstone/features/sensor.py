"""Sensor features: readings aggregated per vehicle and tumbling window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.features.registry import ENTITY_KEY, SENSOR, TIME, WINDOW
from kerbstone.functions.numbers import is_finite
from kerbstone.functions.times import floor_time
from kerbstone.operators.latest import latest_per_key
from kerbstone.vehicles.readings import FIELDS

# Aggregate expression for each measure. All measures must be non-negative.
MEASURES = {
    "avg_speed_10s": "avg(speed)",
    "accel_std_10s": "stddev_samp(acceleration)",
    "obstacle_distance_min": "min(obstacle_distance)",
    "lidar_point_count": "try_sum(lidar_points)",
}


def build_window_aggregates(
    count_column: str = "*", over_clause: str = ""
) -> list[Column]:
    """Build the raw per-window aggregates shared by batch and streaming jobs.

    A field that is null for the entire window is treated as a sensor that isn't installed, and is
    excluded from the missing rate. If a reading spans multiple rows, `count_column` must be
    non-null in exactly one of them. Pass `over_clause` to compute running aggregates.
    """
    sensor_count = " + ".join(
        f"int(count({field}) {over_clause} > 0)" for field in FIELDS
    )
    actual_count = " + ".join(f"count({field}) {over_clause}" for field in FIELDS)
    expected_count = f"count({count_column}) {over_clause} * ({sensor_count})"
    missing_rate = f"coalesce(try_divide({expected_count} - ({actual_count}), {expected_count}), 1)"
    return [
        *(
            F.expr(f"{aggregate} {over_clause} AS {name}")
            for name, aggregate in MEASURES.items()
        ),
        F.expr(f"{missing_rate} AS sensor_missing_rate"),
        F.expr(f"count({count_column}) {over_clause} AS readings"),
    ]


def aggregate_windows(readings_df: DataFrame, window: timedelta = WINDOW) -> DataFrame:
    """Compute raw measures per vehicle and window; `event_timestamp` is the window start.

    NaN and infinite values are treated as missing.
    """
    sanitized_df = readings_df.withColumns(
        {field: F.when(is_finite(field), F.col(field)) for field in FIELDS}
    )
    return sanitized_df.groupBy(ENTITY_KEY, floor_time("ts", window).alias(TIME)).agg(
        *build_window_aggregates()
    )


def clean_measures(
    windows_df: DataFrame, *passthrough_columns: str, keep_undefined: bool = False
) -> DataFrame:
    """Clamp negative measures to 0 and, unless `keep_undefined` is set, fill undefined ones with 0.

    Preserving nulls is safer for new models, because a distance of 0 implies a collision.
    """
    clamp_template = (
        "if({0} < 0, 0, {0})"
        if keep_undefined
        else "if({0} > 0 AND NOT isnan({0}), {0}, 0)"
    )
    return windows_df.selectExpr(
        ENTITY_KEY,
        TIME,
        *(f"{clamp_template.format(name)} AS {name}" for name in SENSOR.feature_names),
        *passthrough_columns,
    )


def sensor_features(
    readings_df: DataFrame, window: timedelta = WINDOW, *, keep_undefined: bool = False
) -> DataFrame:
    """Compute the sensor feature view from readings."""
    return clean_measures(
        aggregate_windows(readings_df, window), keep_undefined=keep_undefined
    )


def find_negative_measures(
    readings_df: DataFrame, window: timedelta = WINDOW
) -> DataFrame:
    """Return the negative measures that cleaning clamps to 0, which indicate a failing sensor."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in MEASURES)
    return (
        aggregate_windows(readings_df, window)
        .selectExpr(
            ENTITY_KEY,
            TIME,
            f"stack({len(MEASURES)}, {stack_args}) AS (feature, raw_value)",
            "0D AS corrected_value",
            "readings",
        )
        .filter("raw_value < 0")
    )


def downsample(features_df: DataFrame, interval: timedelta) -> DataFrame:
    """Return the latest row per vehicle and time bucket, with the bucket's source row count."""
    bucketed_df = features_df.select(
        ENTITY_KEY,
        floor_time(TIME, interval).alias("bucket_start"),
        *features_df.drop(ENTITY_KEY).columns,
    )
    return latest_per_key(
        bucketed_df, [ENTITY_KEY, "bucket_start"], [TIME], count_as="source_rows"
    )
