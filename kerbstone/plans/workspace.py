"""Telemetry tables from one data directory, and a scratch feature store to run queries against."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kerbstone.features.build import (
    LOOKBACK,
    Build,
    build_sensor_view,
    build_views,
    compute_views,
)
from kerbstone.features.offline import OfflineStore
from kerbstone.features.online import OnlineStore, materialize
from kerbstone.features.registry import ViewFrames
from kerbstone.functions.times import DAY, in_time_range
from kerbstone.sources.inputs import read_table
from kerbstone.sources.scratch import create_scratch_folder
from kerbstone.vehicles.media import select_current_documents
from kerbstone.vehicles.readings import pivot_readings


@dataclass
class Workspace:
    """Lazily initialized input tables, feature views and feature stores."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def points(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "sensor_points")

    @cached_property
    def readings(self) -> DataFrame:
        return pivot_readings(self.points)

    @cached_property
    def objects(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "media_objects", spread=True)

    @cached_property
    def documents(self) -> DataFrame:
        return select_current_documents(self.objects)

    @cached_property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "feature_requests")

    @cached_property
    def views(self) -> ViewFrames:
        return compute_views(self.readings, self.documents)

    @cached_property
    def folder(self) -> str:
        return create_scratch_folder(self.spark, "store")

    @cached_property
    def offline(self) -> OfflineStore:
        return OfflineStore(self.spark, f"{self.folder}/offline")

    @cached_property
    def online(self) -> OnlineStore:
        return OnlineStore(self.spark, f"{self.folder}/online")

    def built(self, now: datetime, since: datetime | None = None) -> OfflineStore:
        """Build all feature views from `since` onward and return the offline store."""
        build_views(self.offline, self.readings, self.documents, Build(now, since))
        return self.offline

    def materialized(self, now: datetime, since: datetime | None = None) -> OnlineStore:
        """Build all views, materialize yesterday's and today's increments, and return the online store."""
        offline_store = self.built(now, since)
        for end in (now - DAY, now):
            materialize(offline_store, self.online, end)
        return self.online

    def nightly_sensor_build(self, built_at: datetime) -> None:
        """Replay a past build of the sensor view, using only the points written by `built_at`."""
        readings_df = pivot_readings(
            self.points.filter(in_time_range("written_at", None, built_at))
        )
        build_sensor_view(
            self.offline, readings_df, Build(built_at, built_at - LOOKBACK, built_at)
        )
