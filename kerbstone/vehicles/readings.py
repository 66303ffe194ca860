"""Queries over the sensor store, which exports points in long format with one row per field."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.numbers import is_finite
from kerbstone.functions.times import HOUR, utc_date, in_time_range
from kerbstone.operators.ordering import top_n_per_key, number_within

MEASUREMENT = "vehicle-sensors"
FIELD_TYPES = {
    "speed": "double",
    "acceleration": "double",
    "obstacle_distance": "double",
    "lidar_points": "bigint",
}
FIELDS = tuple(FIELD_TYPES)
READING_SCHEMA = "vehicle_id string, ts timestamp, " + ", ".join(
    f"{field} {data_type}" for field, data_type in FIELD_TYPES.items()
)

# 2^14 hashes per sketch: exact up to that many values, and a standard error of 0.8% beyond.
SKETCH_BITS = 14


def _filter_vehicle_points(points: DataFrame) -> DataFrame:
    return points.filter(f"measurement = '{MEASUREMENT}'")


def to_sparse_readings(points: DataFrame) -> DataFrame:
    """Filter points to the four sensor fields and add a column per field.

    Each row populates only its own field's column, and only if the value is valid.
    """
    return (
        _filter_vehicle_points(points)
        .filter(F.col("field").isin(*FIELDS))
        .withColumn("value", F.when(is_finite("value"), F.col("value")))
        .selectExpr(
            "*",
            *(
                f"try_cast(if(field = '{field}', value, NULL) AS {data_type}) AS {field}"
                for field, data_type in FIELD_TYPES.items()
            ),
        )
    )


def pivot_readings(points: DataFrame) -> DataFrame:
    """Pivot to one row per vehicle and timestamp with a column per field; invalid values are null.

    Duplicate points have equal values, so `max` deduplicates them without a separate pass.
    """
    aggregations = (F.expr(f"max({field}) AS {field}") for field in FIELDS)
    return to_sparse_readings(points).groupBy("vehicle_id", "ts").agg(*aggregations)


def range_scan(
    points: DataFrame,
    start: datetime,
    stop: datetime,
    limit: int | None = None,
    vehicles: Sequence[str] | None = None,
) -> DataFrame:
    """Return valid points with start <= ts < stop, numbered per vehicle and field up to `limit`."""
    valid = _filter_vehicle_points(points).filter(
        in_time_range("ts", start, stop, include_end=False) & is_finite("value")
    )
    series = (
        filter_vehicles(valid, vehicles)
        .select("vehicle_id", "field", "ts", "value")
        .distinct()
    )
    if limit is None:
        return number_within(
            series, ["vehicle_id", "field"], ["ts", "value"], "point_number"
        )
    return top_n_per_key(series, ["vehicle_id", "field"], ["ts"], limit, "point_number")


def filter_vehicles(df: DataFrame, vehicles: Sequence[str] | None) -> DataFrame:
    """Filter to the given vehicles, or return all rows if `vehicles` is None."""
    return (
        df if vehicles is None else df.filter(F.col("vehicle_id").isin(list(vehicles)))
    )


def estimate_daily_activity(points: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct vehicle and reading counts per UTC day.

    Theta sketches keep the smallest hashes seen, so estimates are unaffected by duplicates or row
    order, and each task shuffles only one sketch per day for each estimate.
    """

    def estimate_distinct(columns: str, alias: str):
        sketch = f"theta_sketch_agg(xxhash64({columns}), {SKETCH_BITS})"
        return F.expr(f"theta_sketch_estimate({sketch}) AS {alias}")

    return (
        _filter_vehicle_points(points)
        .groupBy(utc_date("ts").alias("event_date"))
        .agg(
            F.expr("count(*) AS row_count"),
            estimate_distinct("vehicle_id", "vehicles"),
            estimate_distinct("vehicle_id, ts", "readings"),
        )
    )


def raw_store_status(points: DataFrame, objects: DataFrame, now: datetime) -> DataFrame:
    """Return a single row with counts of sensor values, sensor readings and media objects."""
    valid = _filter_vehicle_points(points).filter(is_finite("value"))
    # Aggregate each reading's known fields into a bitmask before the shuffle, deduplicating them.
    field_position = f"array_position(array({', '.join(map(repr, FIELDS))}), field)"
    sensor_counts = (
        valid.selectExpr("*", f"int({field_position}) AS bit")
        .groupBy("vehicle_id", "ts", F.expr("if(bit = 0, field, NULL) AS other_field"))
        .agg(F.expr("bit_count(bit_or(shiftleft(1, bit))) AS fields"))
        .groupBy("vehicle_id", "ts")
        .agg(F.expr("sum(fields) AS sensor_values"))
        .withColumn("recent", in_time_range("ts", now - HOUR, now, include_end=False))
        .selectExpr(
            "sensor_values",
            "1 AS sensor_readings",
            "if(recent, sensor_values, 0) AS sensor_values_last_hour",
        )
    )
    media_counts = objects.selectExpr(
        "int(startswith(object_path, 'raw/images/')) AS image_objects",
        "int(startswith(object_path, 'raw/audio/')) AS audio_objects",
    )
    counts = sensor_counts.unionByName(media_counts, allowMissingColumns=True)
    return counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts.columns)
    )
