"""Queries for feature view builds and point-in-time retrieval."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbstone.features import diagnostics, drift, requests, retrieval, sensor
from kerbstone.features.build import Build, build_report, build_views
from kerbstone.features.media import parse_and_validate_features, fallback_rows
from kerbstone.features.registry import AUDIO, IMAGE, ENTITY_KEY, SENSOR, FeatureView
from kerbstone.functions.times import DAY, MINUTE
from kerbstone.plans import MAX_ROWS_PER_VEHICLE, NOW
from kerbstone.plans.workspace import Workspace
from kerbstone.sources.exports import set_aside
from kerbstone.sources.scratch import create_scratch_folder
from kerbstone.streaming.features import SensorFeatureStream
from kerbstone.streaming.replay import replay, replay_table
from kerbstone.vehicles.media import get_distinct_vehicles


def sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cleaned features and the missing-data rate per vehicle and ten-second window."""
    return sensor.sensor_features(Workspace(spark, data_dir).readings)


def image_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract object, pedestrian and lane features per camera document; quarantine invalid rows."""
    return _build_media_view(Workspace(spark, data_dir), IMAGE)


def audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract noise level and siren presence per audio document; quarantine invalid rows."""
    return _build_media_view(Workspace(spark, data_dir), AUDIO)


def _build_media_view(workspace: Workspace, view: FeatureView) -> DataFrame:
    validated_df = parse_and_validate_features(workspace.documents, view)
    outputs = set_aside(
        validated_df, f"{workspace.folder}/{view.name}", "rejection IS NOT NULL"
    )
    return outputs.accepted.drop("rejection")


def sensor_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the sensor features incrementally from a stream of sensor points."""
    job = SensorFeatureStream(spark, create_scratch_folder(spark, "features"))
    job.sized_for(data_dir, "sensor_points")
    return job.run(replay_table(spark, data_dir, "sensor_points"))


def sensor_features_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensor features from points streamed in ingestion order; some arrive days late."""
    job = SensorFeatureStream(
        spark, create_scratch_folder(spark, "features"), arrival="written_at"
    )
    job.sized_for(data_dir, "sensor_points")
    return job.run(replay(Workspace(spark, data_dir).points, "written_at"))


def sensor_feature_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the negative sensor feature values that were clamped to 0."""
    return sensor.find_negative_measures(Workspace(spark, data_dir).readings)


def feature_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample sensor features to the latest row per vehicle and ten-minute interval."""
    return sensor.downsample(sensor_features(spark, data_dir), 10 * MINUTE)


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate daily median and tail quantiles of each sensor feature."""
    return diagnostics.compute_daily_quantiles(
        sensor_features(spark, data_dir), SENSOR.feature_names
    )


def media_fallback_rows(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return fallback rows for vehicles without any readable camera or audio metadata."""
    workspace = Workspace(spark, data_dir)
    return fallback_rows(workspace.points, workspace.documents, now)


def feature_build_job(
    spark: SparkSession,
    data_dir: str,
    vehicles: str | None = None,
    start: str | None = None,
    end: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Build all views and report the stored data; defaults to all vehicles over the last week."""
    build_spec = Build.from_text(now, vehicles, start, end)
    workspace = Workspace(spark, data_dir)
    build_views(workspace.offline, workspace.readings, workspace.documents, build_spec)
    return build_report(
        workspace.offline,
        get_distinct_vehicles(workspace.points, workspace.documents),
        build_spec,
    )


def feature_rebuild_merge(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Merge yesterday's and today's sensor builds, keeping the latest version of each window."""
    workspace = Workspace(spark, data_dir)
    for built_at in (now - DAY, now):
        workspace.nightly_sensor_build(built_at)
    return workspace.offline.read(SENSOR)


def feature_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature view catalog with each view's data coverage."""
    return diagnostics.summarize_catalog_coverage(Workspace(spark, data_dir).views)


def feature_drift_report(
    spark: SparkSession, data_dir: str, baseline_days: int = 7
) -> DataFrame:
    """Report each feature's daily distribution drift against the preceding `baseline_days`."""
    return drift.build_drift_report(Workspace(spark, data_dir).views, baseline_days)


def entity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's feature timestamps, downsampled to hourly for high-volume vehicles."""
    timestamps_df = retrieval.get_feature_times(Workspace(spark, data_dir).views)
    return retrieval.entity_timeline(timestamps_df, max_rows=MAX_ROWS_PER_VEHICLE)


def historical_features(
    spark: SparkSession,
    data_dir: str,
    views: Sequence[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    interval_minutes: int = 10,
    now: datetime = NOW,
) -> DataFrame:
    """Load stored features for a time range, by default each vehicle's last day.

    High-volume vehicles are downsampled.
    """
    since, _ = retrieval.get_required_time_range(now, start, end, interval_minutes)
    offline_store = Workspace(spark, data_dir).built(now, since)
    return retrieval.load_historical_features(
        offline_store,
        now,
        views,
        start,
        end,
        interval_minutes,
        max_rows=MAX_ROWS_PER_VEHICLE,
    )


def hourly_feature_grid(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each vehicle's unexpired features as of each hour of the last day."""
    since, _ = retrieval.get_required_time_range(now, now - DAY, now)
    offline_store = Workspace(spark, data_dir).built(now, since)
    return retrieval.get_features_on_grid(offline_store.views(), now - DAY, now)


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the sensor features as of the request time."""
    workspace = Workspace(spark, data_dir)
    views = {SENSOR: sensor.sensor_features(workspace.readings)}
    joined_df = retrieval.attach_features(
        _select_request_times(workspace), views, "requested_at"
    )
    return joined_df.withColumnRenamed(SENSOR.timestamp, "feature_timestamp")


def point_in_time_all_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the features of all views as of the request time."""
    workspace = Workspace(spark, data_dir)
    return retrieval.attach_features(
        _select_request_times(workspace), workspace.views, "requested_at"
    )


def _select_request_times(workspace: Workspace) -> DataFrame:
    return workspace.requests.select("request_id", ENTITY_KEY, "requested_at")


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null values in the retrieved features per day."""
    return diagnostics.profile_nulls(
        point_in_time_all_views(spark, data_dir), "requested_at"
    )


def feature_drilldown(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the requested features that were non-null as of each request's time."""
    workspace = Workspace(spark, data_dir)
    return requests.build_request_drilldown(workspace.requests, workspace.views, now)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request's parsed parameters and violations, and quarantine invalid requests."""
    workspace = Workspace(spark, data_dir)
    validated_df = requests.validate_requests(workspace.requests)
    valid_df, invalid_df = set_aside(
        validated_df, f"{workspace.folder}/requests", "NOT valid"
    )
    return valid_df.union(invalid_df).select(
        "request_id",
        "start_time",
        "end_time",
        "interval_minutes",
        "violations",
        "valid",
    )


def request_window_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each valid request's time window and count the timeline timestamps within it."""
    workspace = Workspace(spark, data_dir)
    return requests.resolve_windows(workspace.requests, workspace.views)
