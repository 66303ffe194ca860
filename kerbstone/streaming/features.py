"""Streaming jobs that update sensor features, the online table and risk predictions."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.features.media import extract_media_features
from kerbstone.features.online import (
    STACKED_SCHEMA,
    TIE_BREAKS,
    OnlineStore,
    pivot_latest_views,
    union_views,
)
from kerbstone.features.registry import (
    ENTITY_KEY,
    MEDIA_VIEWS,
    PREDICTION_INPUTS,
    SENSOR,
    TIME,
    WINDOW,
)
from kerbstone.features.risk import Scorer, score_by_rules
from kerbstone.features.sensor import clean_measures, build_window_aggregates
from kerbstone.features.serving import predict_requests
from kerbstone.functions.strings import is_blank
from kerbstone.functions.times import HOUR, floor_time, micros, utc_date, in_time_range
from kerbstone.operators.latest import latest_per_key
from kerbstone.session import cached
from kerbstone.sources import files
from kerbstone.sources.folders import (
    list_completed_runs,
    read_folders,
    read_or_empty,
    write_run,
)
from kerbstone.sources.inputs import SCHEMAS
from kerbstone.streaming.job import BatchSinkJob
from kerbstone.vehicles.media import select_current_documents
from kerbstone.vehicles.readings import FIELD_TYPES, FIELDS, to_sparse_readings

_READING_STRUCT = f"struct(ts, {', '.join(FIELDS)})"
_FIELD_TYPES_DDL = ", ".join(
    f"{field}: {data_type}" for field, data_type in FIELD_TYPES.items()
)
_VERSION_SCHEMA = f"parts array<struct<ts: timestamp, {_FIELD_TYPES_DDL}>>, batch_id bigint, day int, early boolean"


class SensorFeatureStream(BatchSinkJob):
    """Computes windowed sensor features from a stream of points, with no lateness limit.

    A streaming aggregation collects each window's distinct points, and every batch appends a new
    version of the windows it changed. Only points within `horizon` of their `arrival` time share a
    window's state, which is evicted three horizons later to keep the state bounded.

    Any other point, late or future-dated, is keyed by its arrival time instead, so it neither falls
    behind the watermark nor advances it prematurely. Its window is completed from that day's stored
    versions. `arrival` is a SQL timestamp expression that must never go back by more than `horizon`.
    """

    schema = f"{SENSOR.schema}, {_VERSION_SCHEMA}"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        horizon: timedelta = HOUR,
        arrival: str = "current_timestamp()",
    ):
        super().__init__(spark, path)
        if horizon < WINDOW:
            raise ValueError("the horizon must be at least one window long")
        self.horizon = horizon
        self.arrival = arrival

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.open_windows(stream)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Cache only if there are stored versions, since looking them up reads the batch again.
        with cached(batch_df) if self._has_versions() else nullcontext():
            self.append(self.features_of(batch_df), batch_id)

    def result(self) -> DataFrame:
        versions = self.versions().select(*SENSOR.columns, "batch_id")
        return latest_per_key(versions, SENSOR.row_key, ["batch_id"]).drop("batch_id")

    def open_windows(self, points: DataFrame) -> DataFrame:
        """Aggregate points into `parts` per window, separating on-time, `early` and `late` data."""
        time_diff_sql = f"abs(unix_micros({TIME}) - unix_micros({self.arrival}))"
        state_time_sql = (
            f"if({time_diff_sql} < {micros(self.horizon)}, {TIME}, {self.arrival})"
        )
        return (
            to_sparse_readings(points)
            .withColumn(TIME, floor_time("ts", WINDOW))
            .withColumn("held", F.expr(state_time_sql))
            .withWatermark("held", f"{3 * micros(self.horizon)} microseconds")
            .groupBy(ENTITY_KEY, TIME, "held")
            .agg(F.expr(f"collect_set({_READING_STRUCT}) AS parts"))
            .selectExpr(
                ENTITY_KEY,
                TIME,
                "parts",
                f"held < {TIME} AS early",
                f"held > {TIME} AS late",
            )
        )

    def features_of(self, windows: DataFrame) -> DataFrame:
        """Compute features for the changed windows, keeping all their readings in `parts`."""
        prior_versions = self.missed_by(windows).join(
            windows, [ENTITY_KEY, TIME], "left_semi"
        )
        parts = windows.selectExpr(ENTITY_KEY, TIME, "parts", "early").union(
            prior_versions.selectExpr(ENTITY_KEY, TIME, "parts", "false")
        )
        max_aggs = [F.expr(f"max({name}) AS {name}") for name in (*FIELDS, "early")]
        summaries = (
            parts.repartition(ENTITY_KEY, TIME)
            .selectExpr(ENTITY_KEY, TIME, "early", "inline(parts)")
            .groupBy(ENTITY_KEY, TIME, "ts")
            .agg(*max_aggs)
            .groupBy(ENTITY_KEY, TIME)
            .agg(
                *build_window_aggregates(),
                max_aggs[-1],
                F.expr(f"collect_list({_READING_STRUCT}) AS parts"),
            )
        )
        return clean_measures(summaries, "parts", "early")

    def missed_by(self, windows: DataFrame) -> DataFrame:
        """Read the stored versions that may contain points missing from these windows' state.

        A late window needs all versions for its day; other windows need only the early ones. An
        on-time batch therefore reads nothing, unless future-dated points were stored for its day.
        """
        days = windows.groupBy(F.unix_date(utc_date(TIME))).agg(F.expr("any(late)"))
        days_to_read = days.collect() if self._has_versions() else []
        partitions = [
            f"day={day}/early={'*' if late else 'true'}" for day, late in days_to_read
        ]
        pattern = f"{files.literal(self.output)}/{{{','.join(partitions)}}}"
        folders = files.glob(self.spark, pattern) if partitions else []
        stored = read_folders(windows.sparkSession, self.output, folders, self.schema)
        # Spark doesn't infer that a scan of no files is empty; limit(0) avoids a shuffle in the join.
        return stored if folders else stored.limit(0)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append new versions. Readers use the latest version of each row, so retries are safe."""
        versions = df.withColumns(
            {"batch_id": F.expr(f"{batch_id}L"), "day": F.unix_date(utc_date(TIME))}
        )
        sorted_df = versions.hint("rebalance", "day").sortWithinPartitions(
            "day", "early", ENTITY_KEY, TIME
        )
        sorted_df.write.mode("append").partitionBy("day", "early").parquet(self.output)

    def versions(self) -> DataFrame:
        """Read all stored versions, partitioned by `day` (days since the epoch)."""
        return read_or_empty(self.spark, self.output, self.schema)

    def _has_versions(self) -> bool:
        return files.exists(self.spark, self.output)


class OnlineStream(SensorFeatureStream):
    """Builds the online table directly from raw data, ignoring rows after `until` if given.

    Each batch appends only its latest row per vehicle and feature view.
    """

    schema = f"{STACKED_SCHEMA}, {_VERSION_SCHEMA}"

    def __init__(
        self, spark: SparkSession, path: str, until: datetime | None = None, **kwargs
    ):
        super().__init__(spark, path, **kwargs)
        self.until = until

    def combine(self, points: DataFrame, objects: DataFrame) -> DataFrame:
        """Union sensor windows and media feature view rows into one input stream."""
        documents = select_current_documents(objects)
        media = union_views(
            {view: extract_media_features(documents, view) for view in MEDIA_VIEWS}
        )
        windows = self.open_windows(points).withColumn(
            "feature_view", F.lit(SENSOR.name)
        )
        return windows.unionByName(media, allowMissingColumns=True)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(in_time_range(TIME, None, self.until))

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark applies the rank limit in each task before shuffling, reducing skew from hot keys.
        rank_sql = f"rank() OVER (PARTITION BY {ENTITY_KEY}, feature_view ORDER BY {TIME} DESC, uri DESC)"
        with cached(
            batch_df.selectExpr("*", f"{rank_sql} recency").filter("recency = 1")
        ) as latest:
            sensor = self.features_of(latest.filter("parts IS NOT NULL"))
            media = latest.filter("parts IS NULL").drop("late", "recency")
            features = sensor.withColumn(
                "feature_view", F.lit(SENSOR.name)
            ).unionByName(
                media.withColumn("early", F.lit(False)), allowMissingColumns=True
            )
            self.append(features, batch_id)

    def result(self) -> DataFrame:
        return pivot_latest_views(self.versions(), "batch_id").drop(*TIE_BREAKS)

    def publish(self, store: OnlineStore) -> None:
        """Upsert the job's latest features into a bucketed online store."""
        store.merge(pivot_latest_views(self.versions(), "batch_id"))


class RiskAnswers(BatchSinkJob):
    """Scores requests against a static online table and quarantines those without a vehicle ID.

    Each batch writes its predictions and quarantined requests to one new folder. A batch that has
    already been written is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        online_df: DataFrame,
        scorer: Scorer = score_by_rules,
    ):
        super().__init__(spark, path)
        self.online = online_df
        self.scorer = scorer

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        folder = f"{self.output}/batch={batch_id}"
        is_missing_key = is_blank(ENTITY_KEY)
        if list_completed_runs(self.spark, folder):
            return
        with cached(batch_df):
            scored = predict_requests(
                batch_df.filter(~is_missing_key), self.online, self.scorer
            )
            combined = scored.unionByName(
                batch_df.filter(is_missing_key), allowMissingColumns=True
            )
            write_run(
                combined.withColumn("answered", ~is_missing_key), folder, ["answered"]
            )

    def result(self) -> DataFrame:
        inputs_ddl = ", ".join(
            f"{feature.name} {feature.data_type}" for feature in PREDICTION_INPUTS
        )
        schema = f"request_id bigint, {ENTITY_KEY} string, {inputs_ddl}, risk_score double, risk_level string"
        return self._stored(schema, "answered")

    def quarantine(self) -> DataFrame:
        """Return the requests that have no vehicle ID."""
        return self._stored(SCHEMAS["feature_requests"], "NOT answered")

    def _stored(self, schema: str, condition: str) -> DataFrame:
        folders = list_completed_runs(self.spark, self.output, below="batch=*")
        df = read_folders(
            self.spark, self.output, folders, f"{schema}, answered boolean"
        )
        return df.filter(condition).drop("answered")
