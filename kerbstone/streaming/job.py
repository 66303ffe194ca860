"""Base classes for streaming jobs: per-job checkpoints, RocksDB state and sinks."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from kerbstone.session import changed_settings
from kerbstone.sources import files
from kerbstone.sources.inputs import table_path

log = logging.getLogger(__name__)

# State is stored on executor disks, and each batch uploads only its changes to the checkpoint.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Target input size per state partition when replaying a table.
PARTITION_BYTES = 16 << 20


class StateSize(NamedTuple):
    """The size of a job's state in Spark's state store."""

    rows: int = 0
    bytes: int = 0


class StreamJob(ABC):
    """A single streaming query that stores its output and checkpoint under `path`."""

    settings = STATE_SETTINGS

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.output = f"{path}/rows"
        self.progress: list[dict] = []

    def sized_for(self, data_dir: str, table: str) -> None:
        """Cap the initial number of state partitions based on the size of the table to replay.

        Spark never coalesces state partitions, and each adds a task and a commit to every batch.
        """
        _, size = files.get_file_count_and_size(self.spark, table_path(data_dir, table))
        max_partitions = max(
            self.spark.sparkContext.defaultParallelism, size // PARTITION_BYTES
        )
        partitions = min(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), max_partitions
        )
        self.settings = {
            **self.settings,
            "spark.sql.shuffle.partitions": str(partitions),
        }

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Combine the source streams into the job's input. By default, expects exactly one."""
        (stream,) = streams
        return stream

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's transformations to its input stream."""
        return stream

    @abstractmethod
    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the transformed rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint; run until caught up, or indefinitely at interval `every`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.sink(self.prepare(stream)).trigger(**trigger)
        with changed_settings(stream.sparkSession, self.settings):
            return writer.start(checkpointLocation=f"{self.path}/checkpoint")

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available input."""
        query = self.start(stream)
        query.awaitTermination()
        self.record_progress(query)

    def run(self, stream: DataFrame) -> DataFrame:
        """Process a bounded stream and return the result."""
        self.catch_up(stream)
        return self.result()

    def record_progress(self, query: StreamingQuery) -> None:
        """Save the progress reports for the query's recent batches and log its state size."""
        self.progress = [
            p for p in query.recentProgress if "addBatch" in p["durationMs"]
        ]
        log.info("%s holds %d state rows in %d bytes", self.path, *self.state_size())

    def state_size(self) -> StateSize:
        """Return the state size after the last batch run by this instance."""
        operators = self.progress[-1]["stateOperators"] if self.progress else []
        return StateSize(
            sum(operator["numRowsTotal"] for operator in operators),
            sum(operator["memoryUsedBytes"] for operator in operators),
        )


class FileSinkJob(StreamJob):
    """Appends rows matching `schema` through Spark's Parquet sink, with exactly-once semantics.

    The sink records each committed batch's files in its metadata log, which readers follow, so they
    never see partial or duplicate batches. `partition_by` lists the partition columns. `find_by`
    lists lookup columns whose cardinality is too high for partitioning; their dictionaries and
    Bloom filters let queries skip row groups that don't contain the value.
    """

    schema: str
    partition_by: Sequence[str] = ()
    find_by: Sequence[str] = ()

    def sink(self, df: DataFrame) -> DataStreamWriter:
        bloom_options = {
            f"parquet.bloom.filter.enabled#{column}": "true" for column in self.find_by
        }
        return (
            df.selectExpr(*StructType.fromDDL(self.schema).names)
            .writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .options(
                path=self.output,
                **bloom_options,
                **{"parquet.bloom.filter.adaptive.enabled": True},
            )
        )

    def stored(self) -> DataFrame:
        """Read the rows of all committed batches."""
        has_metadata = files.exists(self.spark, f"{self.output}/_spark_metadata")
        df = self.spark.read.schema(self.schema).parquet(*[self.output] * has_metadata)
        return df.selectExpr(*StructType.fromDDL(self.schema).names)

    def result(self) -> DataFrame:
        return self.stored()


class BatchSinkJob(StreamJob):
    """Passes each batch's new or updated rows to `handle`, for writes the file sink can't do."""

    # No-data batches would only evict expired state, which can wait for the next batch with input.
    settings = {
        **STATE_SETTINGS,
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since the batch is retried after a crash."""

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.outputMode("update").foreachBatch(self.handle)
