"""Streaming jobs that route device records and deliver them to subscribers."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbstone.devices.grid import CELL_KEYS, Grid
from kerbstone.devices.routing import classify_records, get_routed_records
from kerbstone.devices.subscriptions import (
    get_effective_entries,
    explode_watched_devices,
)
from kerbstone.functions.times import MINUTE, micros
from kerbstone.operators.skew import is_auto_broadcast
from kerbstone.sources import files
from kerbstone.streaming.changelog import ChangelogJob
from kerbstone.streaming.delivery_tasks import DeliveryProcessor, SubscriptionTracker
from kerbstone.streaming.job import FileSinkJob

_SUBSCRIPTION_CHANGE_SCHEMA = (
    "user_id string, device_ids string, at bigint, was_until bigint, until bigint"
)
_DELIVERY_SCHEMA = (
    "record_id bigint, user_id string, device_id string, name string, at bigint, since bigint,"
    " payload string, delta int"
)


class DeviceRouter(FileSinkJob):
    """Writes records partitioned by outcome, with routed messages searchable by destination."""

    schema = (
        "record_id bigint, ts timestamp, topic string, value string, device_id string,"
        " name string, destination string, payload string, outcome string"
    )
    partition_by = ["outcome"]
    find_by = ["destination"]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return classify_records(stream).selectExpr(
            "* EXCEPT (value)", "if(outcome = 'routed', NULL, value) AS value"
        )

    def result(self) -> DataFrame:
        messages = self.stored().where("outcome = 'routed'")
        return messages.select(
            "topic", "record_id", "device_id", "name", "destination", "payload"
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined records, with the rejection reason in `outcome`."""
        rejected = self.stored().where("outcome <> 'routed'")
        return rejected.select("record_id", "ts", "topic", "value", "outcome")


class SubscriptionFanOut(FileSinkJob):
    """Writes one delivery per routed message and subscriber, using a static subscription table."""

    schema = (
        "topic string, record_id bigint, user_id string, device_id string, name string,"
        " payload string"
    )
    find_by = ["user_id"]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        subscriptions: DataFrame,
        grid: Grid = Grid(16, 4),
    ):
        super().__init__(spark, path)
        self.watchers = subscriptions.select("user_id", "device_id")
        self.grid = grid

    def prepare(self, stream: DataFrame) -> DataFrame:
        if is_auto_broadcast(self.watchers):
            return get_routed_records(stream).join(self.watchers, "device_id")
        salted_messages = self.grid.of_messages(get_routed_records(stream))
        return salted_messages.join(
            self.grid.of_watchers(self.watchers), list(CELL_KEYS)
        )


class LiveDeliveries(ChangelogJob):
    """Joins streaming messages to the streaming subscriptions active at each message's timestamp.

    Matching uses event time with no lateness limit: late data adds or retracts deliveries. The
    `grid` determines state partitioning, so the initial one is persisted and reused on restart.
    """

    schema = (
        "record_id bigint, user_id string, device_id string, name string, ts timestamp,"
        " subscribed_at timestamp, payload string, delta int"
    )
    find_by = ["user_id"]

    def __init__(self, spark: SparkSession, path: str, grid: Grid = Grid()):
        super().__init__(spark, path)
        if not files.exists(spark, grid_path := f"{path}/grid.json"):
            files.write_text(spark, grid_path, json.dumps(asdict(grid)))
        self.grid = Grid(**json.loads(files.read_text(spark, grid_path)))

    def combine(self, records: DataFrame, subscription_log: DataFrame) -> DataFrame:
        """Build the job's input from the device record and subscription log streams."""
        schema = StructType.fromDDL(_SUBSCRIPTION_CHANGE_SCHEMA)
        changes = (
            get_effective_entries(
                subscription_log.dropna(subset=["user_id", "ts", "entry_id"])
            )
            .selectExpr(
                "user_id",
                "unix_micros(ts) at",
                "entry_id",
                "nvl(device_ids, '') devices",
            )
            .select(self.grid.bucket("user_id"), "*")
            .groupBy("bucket")
            .transformWithStateInPandas(
                SubscriptionTracker(schema.names), schema, "append", "none"
            )
        )
        watchers = self.grid.of_watchers(
            explode_watched_devices(changes, "at", "was_until", "until")
        )
        messages = get_routed_records(
            records.dropna(subset=["record_id", "ts"])
        ).selectExpr(
            "device_id", "unix_micros(ts) AS at", "record_id", "name", "payload"
        )
        # Fill nulls, or pandas would cast the integer columns to float and lose precision.
        combined = self.grid.of_messages(messages).unionByName(
            watchers, allowMissingColumns=True
        )
        return combined.fillna(0)

    def prepare(self, stream: DataFrame) -> DataFrame:
        value_cols = (
            "at",
            "record_id",
            "name",
            "payload",
            "user_id",
            "was_until",
            "until",
        )
        processor = DeliveryProcessor(micros(self.grid.block_minutes * MINUTE))
        device_col, *salt_cols = CELL_KEYS
        return (
            stream.select(
                self.grid.bucket(device_col), *salt_cols, device_col, *value_cols
            )
            .groupBy("bucket", *salt_cols)
            .transformWithStateInPandas(processor, _DELIVERY_SCHEMA, "append", "none")
            .selectExpr(
                "*",
                "timestamp_micros(at) AS ts",
                "timestamp_micros(since) subscribed_at",
            )
        )
