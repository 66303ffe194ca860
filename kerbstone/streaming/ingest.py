"""Consumers of the vehicle event topic. Each has its own checkpoint and its own quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.times import utc_date
from kerbstone.operators.latest import latest_per_key
from kerbstone.sources.inputs import SCHEMAS
from kerbstone.streaming.job import FileSinkJob
from kerbstone.vehicles.envelopes import (
    parse_envelopes,
    with_documents,
    with_sensor_fields,
)
from kerbstone.vehicles.publishing import decode_readings
from kerbstone.vehicles.readings import FIELDS, READING_SCHEMA

ARRIVAL_ORDER_COLUMNS = ("received_at", "message_id")
_MESSAGE_SCHEMA = f"{SCHEMAS['vehicle_messages']}, outcome string"
_QUARANTINE_EXPRS = (
    *ARRIVAL_ORDER_COLUMNS,
    "message_key",
    "if(rejection IS NULL, NULL, value) AS value",
    "coalesce(rejection, 'accepted') AS outcome",
)


class EnvelopeConsumer(FileSinkJob):
    """Partitions messages by `outcome`, so one commit covers accepted and quarantined rows."""

    def accepted(self) -> DataFrame:
        """Return all stored rows from accepted messages, including superseded ones."""
        return self.stored().filter("outcome = 'accepted'")

    def quarantine(self) -> DataFrame:
        """Return the quarantined messages, with the reason in `rejection`."""
        rejected = self.stored().filter("outcome <> 'accepted'")
        return rejected.selectExpr(
            "message_id", "received_at", "message_key", "value", "outcome AS rejection"
        )

    def latest(self, keys: Sequence[str], *columns: str) -> DataFrame:
        """Return `columns` of the last message received per key, pruning the rest at the scan."""
        df = self.accepted().select(*keys, *columns, *ARRIVAL_ORDER_COLUMNS)
        return latest_per_key(df, keys, ARRIVAL_ORDER_COLUMNS).drop("received_at")


class SensorIngest(EnvelopeConsumer):
    """Ingests readings partitioned by day; the last one received per vehicle and timestamp wins."""

    schema = f"{READING_SCHEMA}, {_MESSAGE_SCHEMA}, day date"
    partition_by = ["outcome", "day"]
    find_by = ["vehicle_id"]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            with_sensor_fields(parse_envelopes(stream))
            .filter("has_sensor OR rejection IS NOT NULL")
            .selectExpr(*_QUARANTINE_EXPRS, "vehicle_id", "ts", *FIELDS)
            .withColumn("day", utc_date("ts"))
            .hint("rebalance", "day")
        )

    def readings(self) -> DataFrame:
        """Return the current readings, including the `day` column for partition pruning."""
        return self.latest(["day", "vehicle_id", "ts"], *FIELDS)

    def result(self) -> DataFrame:
        return self.readings().drop("day")


class MediaIngest(EnvelopeConsumer):
    """Keeps one JSON document per object key.

    Documents are partitioned by media type and day, and can be looked up by vehicle.
    """

    schema = (
        "object_key string, vehicle_id string, event_id string, timestamp_text string,"
        f" body string, {_MESSAGE_SCHEMA}, media_type string, day date"
    )
    partition_by = ["outcome", "media_type", "day"]
    find_by = ["vehicle_id"]

    def prepare(self, stream: DataFrame) -> DataFrame:
        id_cols = ("vehicle_id", "event_id", "timestamp_text")
        explode_documents_sql = "inline_outer(if(rejection IS NULL, documents, NULL))"
        return (
            with_documents(parse_envelopes(stream))
            .selectExpr(*_QUARANTINE_EXPRS, *id_cols, explode_documents_sql)
            .filter("object_key IS NOT NULL OR outcome <> 'accepted'")
            .hint("rebalance", "media_type", "day")
        )

    def documents(self) -> DataFrame:
        """Return the current documents, including the `day` column for partition pruning."""
        keys = ["media_type", "day", "object_key"]
        return self.latest(keys, "vehicle_id", "event_id", "timestamp_text", "body")

    def result(self) -> DataFrame:
        id_cols = ("object_key", "media_type", "vehicle_id", "event_id")
        return self.documents().select(*id_cols, "timestamp_text", "message_id", "body")


class EventDedup(EnvelopeConsumer):
    """Deduplicates events, no matter how far apart their retries arrive.

    The state store retains one key per event indefinitely, but not the message payloads.
    """

    EVENT = ("event_id", "vehicle_id", "ts")
    schema = f"event_id string, vehicle_id string, ts timestamp, {_MESSAGE_SCHEMA}"
    partition_by = ["outcome"]
    find_by = ["vehicle_id"]

    def prepare(self, stream: DataFrame) -> DataFrame:
        outcome_sql = (
            "coalesce(rejection, if(sent_event_id IS NULL, 'no_event_id', 'accepted'))"
        )
        return (
            parse_envelopes(stream)
            .selectExpr(*stream.columns, *self.EVENT, f"{outcome_sql} AS outcome")
            .withColumn(
                "rejected_id", F.expr("if(outcome = 'accepted', NULL, message_id)")
            )
            .dropDuplicates([*self.EVENT, "rejected_id"])
        )

    def result(self) -> DataFrame:
        return self.accepted().select(*self.EVENT, "message_id", "value")


class PublishedReadingsConsumer(FileSinkJob):
    """Consumes a topic of published readings, keeping every message."""

    schema = f"message_key string, event_id string, {READING_SCHEMA}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_readings(stream)
