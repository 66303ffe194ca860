"""Pipeline from raw event messages to online features and risk scores, on one persistent store."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.features.build import LOOKBACK, Build, build_views
from kerbstone.features.offline import OfflineStore
from kerbstone.features.online import OnlineStore, materialize
from kerbstone.features.registry import ENTITY_KEY, VIEWS, WINDOW
from kerbstone.features.risk import predict
from kerbstone.functions.times import DAY, as_utc, floor_instant
from kerbstone.session import run_concurrently
from kerbstone.streaming.ingest import MediaIngest, SensorIngest
from kerbstone.vehicles.media import get_distinct_vehicles


class FleetStore:
    """The sensor and media consumers and the offline and online feature stores under one `path`.

    Each stage reads only the persisted output of the previous one, so stages can be scheduled
    independently and safely rerun after an interruption at any point.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.sensors = SensorIngest(spark, f"{path}/sensors")
        self.media = MediaIngest(spark, f"{path}/media")
        self.offline = OfflineStore(spark, f"{path}/offline")
        self.online = OnlineStore(spark, f"{path}/online")

    def consume(self, messages: DataFrame) -> None:
        """Run both consumers concurrently until they catch up with the message stream."""
        consumers = self.sensors, self.media
        run_concurrently(
            self.spark,
            *(partial(consumer.catch_up, messages) for consumer in consumers),
        )

    def build(self, spec: Build) -> None:
        """Build all feature views from the data ingested so far."""
        readings_df = self.sensors.readings().filter(_build_partition_filter(spec))
        documents_df = self.media.documents().filter(_build_partition_filter(spec))
        build_views(
            self.offline,
            readings_df,
            documents_df.withColumnRenamed("object_key", "uri"),
            spec,
        )

    def vehicles(self) -> DataFrame:
        """Return the distinct vehicles ingested by either consumer."""
        return get_distinct_vehicles(self.sensors.accepted(), self.media.accepted())


def events_to_risk(messages: DataFrame, path: str, now: datetime) -> DataFrame:
    """Ingest a stream of messages, build the views, materialize them and predict, in one run."""
    store = FleetStore(messages.sparkSession, path)
    store.consume(messages)
    # The window that starts at `now` is served too, so its readings are needed.
    store.build(Build(now, floor_instant(now - LOOKBACK, WINDOW), now + WINDOW))
    materialize(store.offline, store.online, now)
    latest_timestamp = F.greatest(*(view.timestamp for view in VIEWS))
    online_df = store.online.read().withColumn("latest_timestamp", latest_timestamp)
    return predict(online_df, ENTITY_KEY, "latest_timestamp")


def _build_partition_filter(spec: Build) -> Column:
    """Build the `day` partition filter, padded by a day because documents use local dates."""
    predicate = F.lit(True)
    if spec.start:
        predicate &= F.col("day") >= as_utc(spec.start - DAY).date()
    if spec.end:
        predicate &= F.col("day") <= as_utc(spec.end + DAY).date()
    return predicate
