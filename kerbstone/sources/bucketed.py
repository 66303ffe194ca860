"""Bucketed Parquet datasets, enabling bucket pruning and shuffle-free joins on the bucket key.

Spark only supports bucketing through its catalog. Each folder is registered as an external table
just long enough to plan a read or write, so no metastore is required and no tables are left behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbstone.sources import files
from kerbstone.sources.folders import SUCCESS_MARKER, create_run, read_run_note

# Reads and writes share one table location, so disable globbing instead of escaping the path.
_GLOB_PATHS_OPTION = "__globPaths__"


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> str:
    """Write a new run under `path`, one file per bucket sorted by `key`, and return its folder."""
    spark = df.sparkSession
    folder = files.qualify_path(spark, create_run(spark, path, note=str(buckets)))
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=f"{folder}/rows",
            **{_GLOB_PATHS_OPTION: False},
        )
    files.write_text(spark, f"{folder}/{SUCCESS_MARKER}", "")
    return folder


def get_bucket_count(spark: SparkSession, folder: str) -> int:
    """Return the number of buckets the folder was written with."""
    return int(read_run_note(spark, folder))


def read_bucketed(spark: SparkSession, folder: str, schema: str, key: str) -> DataFrame:
    """Read a folder written by `write_bucketed`."""
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {get_bucket_count(spark, folder)} BUCKETS"
    with _temp_table_name(spark) as table_name:
        table_ddl = f"{table_name} ({schema}) USING parquet OPTIONS ({_GLOB_PATHS_OPTION} false) {bucket_spec}"
        spark.sql(
            f"CREATE TABLE {table_ddl} LOCATION :folder", {"folder": f"{folder}/rows"}
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"kerbstone_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # Dropping an external table does not delete its data files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
