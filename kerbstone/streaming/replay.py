"""Replay stored rows as a stream, for backfills and for testing jobs."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession

from kerbstone.sources import files
from kerbstone.sources.inputs import (
    ROW_GROUP_BYTES,
    SCHEMAS,
    read_table,
    ensure_parallelism,
    table_path,
    estimate_task_count,
)
from kerbstone.sources.scratch import create_scratch_folder
from kerbstone.sources.topics import MAX_FILE_AGE

# Caps how much of a backlog one micro-batch reads, which limits the work lost in a crash.
TASKS_PER_CORE = 8


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    *,
    spread: bool = False,
) -> DataFrame:
    """Read an input table as a file stream, oldest file first. See `read_table` for `spread`."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", _tasks_per_batch(spark) * ROW_GROUP_BYTES
        )
    # A file stream needs a directory or a glob pattern, but the table may be a single file.
    folder, _, table = table_path(data_dir, name).rpartition("/")
    pattern = f"{files.literal(folder)}/{{{table}}}"
    if not files.glob(spark, pattern):
        raise FileNotFoundError(f"{folder}/{table} does not exist")
    df = reader.parquet(pattern)
    return ensure_parallelism(df, data_dir, name) if spread else df


def replay_table(
    spark: SparkSession, data_dir: str, name: str, batches: int = 3
) -> DataFrame:
    """Replay an input table in about `batches` micro-batches, or more if it is large.

    A table with enough files is streamed in place. Otherwise it is first split into more files,
    preserving the stored order so that rows that were exported late also arrive late.
    """
    df = read_table(spark, data_dir, name)
    file_count = len(df.inputFiles())
    if file_count >= batches:
        return stream_table(
            spark, data_dir, name, _files_per_batch(spark, file_count, batches)
        )
    _, size = files.get_file_count_and_size(spark, table_path(data_dir, name))
    target_file_count = batches * estimate_task_count(spark, size // batches)
    return _stage_as_stream(
        df, batches, rows_per_file=math.ceil(df.count() / target_file_count)
    )


def replay(df: DataFrame, order: str, batches: int = 3) -> DataFrame:
    """Replay a DataFrame as a stream whose micro-batches are ordered by the `order` column."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _stage_as_stream(
        df.repartitionByRange(batches * shuffle_partitions, order), batches
    )


def _stage_as_stream(df: DataFrame, batches: int, rows_per_file: int = 0) -> DataFrame:
    """Write the rows to scratch files and stream them in file name order."""
    spark = df.sparkSession
    folder = f"{create_scratch_folder(spark, 'replay')}/rows"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    part_files = files.glob(spark, f"{files.literal(folder)}/part-*")
    now = int(time.time())
    for age_seconds, part_file in enumerate(reversed(part_files)):
        files.set_modification_time(spark, part_file, (now - age_seconds) * 1000)
    reader = spark.readStream.schema(df.schema).option("maxFileAge", MAX_FILE_AGE)
    files_per_batch = _files_per_batch(spark, len(part_files), batches)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        files.literal(folder)
    )


def _files_per_batch(spark: SparkSession, file_count: int, batches: int) -> int:
    return max(1, min(math.ceil(file_count / batches), _tasks_per_batch(spark)))


def _tasks_per_batch(spark: SparkSession) -> int:
    return TASKS_PER_CORE * spark.sparkContext.defaultParallelism
