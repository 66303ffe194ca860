"""Schemas and Parquet readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbstone.sources import files

SCHEMAS = {
    "sensor_points": (
        "vehicle_id string, ts timestamp, measurement string, field string, value double,"
        " written_at timestamp"
    ),
    "vehicle_messages": (
        "message_id bigint, received_at timestamp, message_key string, value string"
    ),
    "media_objects": "object_path string, written_at timestamp, body string",
    "feature_requests": (
        "request_id bigint, requested_at timestamp, vehicle_id string, start_date string,"
        " end_date string, interval_minutes int, features array<string>"
    ),
    "metric_samples": (
        "metric string, job string, instance string, hostname string, cpu string, mode string,"
        " mountpoint string, fstype string, ts timestamp, value double"
    ),
    "station_readings": (
        "location string, measurement string, field string, ts timestamp, value double"
    ),
    "device_records": (
        "record_id bigint, ts timestamp, topic string, record_key string, value string"
    ),
    "subscription_log": (
        "entry_id bigint, ts timestamp, user_id string, kind string, device_ids string"
    ),
    "teams": "team_id bigint, name string",
    "team_members": "member_id bigint, name string, age int, team_id bigint",
    "team_sponsors": "sponsor_id bigint, name string, team_id bigint",
    "zip_uploads": "upload_id bigint, uploaded_at timestamp, dst_path string, content binary",
    "documents": "doc_id bigint, text string",
    "conversations": "conv_id bigint, text string",
    "lineitem": (
        "l_linenumber int, l_extendedprice double, l_discount double, l_returnflag string,"
        " l_linestatus string"
    ),
}

ROW_GROUP_BYTES = 128 << 20
MIN_SPLIT_BYTES = 4 << 20
MIN_TASK_BYTES = 128 << 10


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of `<table_name>.parquet`, which may be a single file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema; `spread` applies `ensure_parallelism`."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        files.literal(table_path(data_dir, table_name))
    )
    return ensure_parallelism(df, data_dir, table_name) if spread else df


def ensure_parallelism(df: DataFrame, data_dir: str, table_name: str) -> DataFrame:
    """Repartition a table if needed before expensive per-row work such as parsing.

    The table is only repartitioned if it has so few row groups that most cores would sit idle.
    Otherwise the scan is already parallel enough and the shuffle is skipped.
    """
    spark = df.sparkSession
    path = table_path(data_dir, table_name)
    file_count, size_bytes = files.get_file_count_and_size(spark, path)
    target_tasks = estimate_task_count(spark, size_bytes)
    if (
        target_tasks < 2 * file_count
        or size_bytes > ROW_GROUP_BYTES * spark.sparkContext.defaultParallelism
    ):
        return df
    input_files = (
        spark.read.schema(SCHEMAS[table_name]).parquet(files.literal(path)).inputFiles()
    )
    row_group_count = sum(files.count_row_groups(spark, uri) for uri in input_files)
    scan_tasks = min(row_group_count, file_count + size_bytes // MIN_SPLIT_BYTES)
    return df.repartition(target_tasks) if target_tasks >= 2 * scan_tasks else df


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the task count for Parquet input: one per core, subject to task size limits."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    return max(1, parallelism, size_bytes // ROW_GROUP_BYTES)
