"""Queries that downsample the station time series."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from kerbstone import stations
from kerbstone.functions.times import HOUR, micros, utc_date
from kerbstone.sources.inputs import read_table
from kerbstone.sources.scratch import create_scratch_folder
from kerbstone.streaming.replay import replay_table
from kerbstone.streaming.stations import DailyMeanStream

HOME_ZONE = "Asia/Seoul"
HOME_OFFSET = 9 * HOUR
ZONES = (HOME_ZONE, "America/Los_Angeles")
REPORT_SPAN = (
    datetime(2026, 2, 9, tzinfo=timezone(HOME_OFFSET)),
    datetime(2026, 3, 16, 22, tzinfo=timezone(HOME_OFFSET)),
)


def _read_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_readings")


def daily_mean_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each series for every UTC day that has readings."""
    return stations.compute_window_means(_read_station_readings(spark, data_dir))


def daily_mean_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute UTC daily means, keeping empty days and clipping windows to the report range."""
    return stations.compute_window_means(
        _read_station_readings(spark, data_dir), span=REPORT_SPAN, keep_empty=True
    )


def daily_mean_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means over the report range, aligning windows to the fixed `HOME_OFFSET`."""
    means_df = stations.compute_window_means(
        _read_station_readings(spark, data_dir),
        offset=-HOME_OFFSET,
        span=REPORT_SPAN,
        keep_empty=True,
    )
    local_date = utc_date(
        f"timestamp_micros(unix_micros(window_start) + {micros(HOME_OFFSET)})"
    )
    return means_df.withColumn("local_date", local_date).select(
        *stations.SERIES,
        "window_start",
        "window_stop",
        "local_date",
        "readings",
        "mean_value",
    )


def daily_mean_time_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means per local date in each named time zone, accounting for DST transitions."""
    return stations.compute_local_daily_means(
        _read_station_readings(spark, data_dir), ZONES
    )


def daily_mean_zone_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily means in UTC and `HOME_ZONE`, flagging the dates where they differ."""
    return stations.compare_utc_and_local_means(
        _read_station_readings(spark, data_dir), HOME_ZONE
    )


def daily_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily means in `HOME_ZONE` from a stream of readings."""
    job = DailyMeanStream(spark, create_scratch_folder(spark, "means"), HOME_ZONE)
    job.sized_for(data_dir, "station_readings")
    return job.run(replay_table(spark, data_dir, "station_readings"))
