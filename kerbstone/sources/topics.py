"""Topics of keyed text messages, backed by Kafka or by files in a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbstone.sources import files

# Micro-batch size limits; any remaining backlog is deferred to the next trigger.
RECORDS_PER_BATCH = 5_000_000
BYTES_PER_BATCH = 4 << 30
# By default, the streaming file source ignores files over a week older than the newest file.
MAX_FILE_AGE = "36500d"

MESSAGE_SCHEMA = "message_key string, value string"

# Unique within a topic and ordered by offset within each partition.
_PARTITION_OFFSET_EXPR = "shiftleft(bigint(partition), 48) + offset"


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic that stores messages as UTF-8 JSON Lines."""

    path: str
    bytes_per_batch: int = BYTES_PER_BATCH

    def publish(self, messages: DataFrame) -> None:
        """Append the `message_key` and `value` columns to the topic."""
        messages.select("message_key", "value").write.mode("append").json(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        options = {
            "maxBytesPerTrigger": self.bytes_per_batch,
            "maxFileAge": MAX_FILE_AGE,
        }
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**options)
        return reader.json(files.literal(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        folders = [files.literal(self.path)] if files.exists(spark, self.path) else []
        return spark.read.schema(MESSAGE_SCHEMA).json(folders)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, or topic pattern if `is_pattern` is set; requires Spark's Kafka connector."""

    servers: str
    name: str
    is_pattern: bool = False
    records_per_batch: int = RECORDS_PER_BATCH

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribePattern" if self.is_pattern else "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.records_per_batch),
        }

    def writer_options(self) -> dict[str, str]:
        if self.is_pattern:
            raise ValueError("messages cannot be published to a pattern")
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }

    def publish(self, messages: DataFrame) -> None:
        """Publish the `message_key` and `value` columns to the topic."""
        records = messages.selectExpr("message_key AS key", "value")
        records.write.format("kafka").options(**self.writer_options()).save()

    def records(self, spark: SparkSession) -> DataFrame:
        """Stream raw Kafka records, starting from the earliest offsets."""
        return spark.readStream.format("kafka").options(**self.reader_options()).load()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        records = spark.read.format("kafka").options(**self.reader_options()).load()
        return as_vehicle_messages(records).select("message_key", "value")


Topic = FolderTopic | KafkaTopic


def as_vehicle_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records from a single topic to the `vehicle_messages` schema."""
    return records.selectExpr(
        f"{_PARTITION_OFFSET_EXPR} AS message_id",
        "timestamp AS received_at",
        "string(key) AS message_key",
        "string(value) AS value",
    )


def as_device_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the `device_records` schema.

    Records are identified by the composite key (`topic`, `record_id`). IDs are offset by a hash of
    the topic name, so collisions across topics are also unlikely.
    """
    return records.selectExpr(
        f"shiftrightunsigned(xxhash64(topic), 2) + {_PARTITION_OFFSET_EXPR} AS record_id",
        "timestamp AS ts",
        "topic",
        "string(key) AS record_key",
        "string(value) AS value",
    )
