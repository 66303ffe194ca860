"""Immutable Parquet outputs: each job run writes to a new folder.

A run is committed once Spark writes its `_SUCCESS` marker, so readers never see a failed job's
output or have files deleted mid-read. Each job supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbstone.sources import files

SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_RUN_GLOB = f"run={'[0-9]' * 9}"


def list_completed_runs(spark: SparkSession, path: str, below: str = "") -> list[str]:
    """List completed run folders in `path`, or in subfolders matching `below`, oldest first."""
    markers = files.glob(
        spark, f"{files.literal(path)}/{below}/{_RUN_GLOB}/{SUCCESS_MARKER}"
    )
    return [marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers]


def create_run(spark: SparkSession, path: str, note: str | None = None) -> str:
    """Return the next run folder under `path`, writing `note` as run metadata if given."""
    existing_runs = files.glob(spark, f"{files.literal(path)}/{_RUN_GLOB}")
    folder = f"{path}/run={parse_run_number(existing_runs[-1]) + 1 if existing_runs else 0:09d}"
    if note is not None:
        files.write_text(spark, f"{folder}/_note", note)
    return folder


def parse_run_number(folder: str) -> int:
    """Parse a run folder's sequence number, which readers see as the `run` partition column."""
    return int(folder.rpartition("=")[2])


def read_run_note(spark: SparkSession, folder: str) -> str:
    """Read the metadata note written when the run was created."""
    return files.read_text(spark, f"{folder}/_note")


def write_run(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), note: str | None = None
) -> str:
    """Write `df` as the next run under `path` and return its folder."""
    folder = create_run(df.sparkSession, path, note)
    df.write.mode("append").options(**_SUCCESS_MARKER_OPTIONS).partitionBy(
        *partition_by
    ).parquet(folder)
    return folder


def read_folders(
    spark: SparkSession, path: str, folders: Sequence[str], schema: str, **options: str
) -> DataFrame:
    """Read the `schema` columns from zero or more folders, discovering partitions under `path`."""
    reader = spark.read.schema(schema).options(
        **options, **({"basePath": path} if folders else {})
    )
    df = reader.parquet(*map(files.literal, folders))
    return df.selectExpr(*StructType.fromDDL(schema).names)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if it does not exist."""
    return read_folders(
        spark, path, [path] if files.exists(spark, path) else [], schema
    )
