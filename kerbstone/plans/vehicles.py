"""Queries over raw vehicle telemetry."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.times import DAY, MINUTE
from kerbstone.plans import NOW
from kerbstone.sources.exports import set_aside
from kerbstone.sources.inputs import read_table
from kerbstone.sources.scratch import create_scratch_folder
from kerbstone.sources.topics import FolderTopic
from kerbstone.streaming.ingest import (
    EventDedup,
    MediaIngest,
    PublishedReadingsConsumer,
    SensorIngest,
)
from kerbstone.streaming.replay import stream_table
from kerbstone.vehicles import backfill, envelopes, media, publishing, readings

log = logging.getLogger(__name__)


def sensor_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event topic into a table with one reading per vehicle and timestamp."""
    job = SensorIngest(spark, create_scratch_folder(spark, "sensors"))
    return job.run(stream_table(spark, data_dir, "vehicle_messages", spread=True))


def media_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event topic into camera and audio metadata documents."""
    job = MediaIngest(spark, create_scratch_folder(spark, "media"))
    return job.run(stream_table(spark, data_dir, "vehicle_messages", spread=True))


def event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream so each event is emitted once despite producer retries."""
    job = EventDedup(spark, create_scratch_folder(spark, "events"))
    job.sized_for(data_dir, "vehicle_messages")
    return job.run(stream_table(spark, data_dir, "vehicle_messages", spread=True))


def event_envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse envelopes into a typed table, quarantining values that are not JSON objects."""
    parsed_df = envelopes.parse_envelopes(
        read_table(spark, data_dir, "vehicle_messages", spread=True)
    )
    details_df = envelopes.extract_event_details(
        parsed_df, "is_object", "if(is_object, NULL, value) AS value"
    )
    output_path = f"{create_scratch_folder(spark, 'envelopes')}/events"
    return set_aside(details_df, output_path, "NOT is_object").accepted.drop(
        "is_object", "value"
    )


def ingest_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each key's rejected messages by reason and accepted messages by payload type."""
    messages_df = read_table(spark, data_dir, "vehicle_messages", spread=True)
    return envelopes.build_outcome_report(envelopes.parse_envelopes(messages_df))


def sensor_readings_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the sensor points to one row per vehicle and timestamp."""
    return readings.pivot_readings(read_table(spark, data_dir, "sensor_points"))


def event_publish_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all readings as event messages and consume them in a lossless round trip."""
    scratch_dir = create_scratch_folder(spark, "roundtrip")
    topic = FolderTopic(f"{scratch_dir}/topic")
    report = publishing.publish_readings(
        sensor_readings_wide(spark, data_dir), topic.publish
    )
    log.info("planned %d messages, published %d, failed %d", *report)
    return PublishedReadingsConsumer(spark, f"{scratch_dir}/consumer").run(
        topic.stream(spark)
    )


def publish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message and byte counts for republishing each vehicle's readings."""
    return publishing.build_publish_summary(sensor_readings_wide(spark, data_dir))


def backfill_grid(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Plan a backfill of the last day, with a slot per vehicle every ten minutes."""
    messages_df = read_table(spark, data_dir, "vehicle_messages")
    return backfill.build_backfill_grid(messages_df, now - DAY, now, 10 * MINUTE)


def backfill_publish_job(
    spark: SparkSession,
    data_dir: str,
    vehicles: str | None = None,
    interval_minutes: int = 10,
    end: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Publish a day of scenario events to a new topic and report delivery results per vehicle."""
    config = backfill.Backfill.from_text(now, vehicles, interval_minutes, end)
    topic = FolderTopic(f"{create_scratch_folder(spark, 'backfill')}/topic")
    messages_df = read_table(spark, data_dir, "vehicle_messages")
    return backfill.publish_backfill(messages_df, topic, config).vehicles


def sensor_range_scan(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the first 1,000 points of each series in the last seven days."""
    points_df = read_table(spark, data_dir, "sensor_points")
    return readings.range_scan(points_df, now - 7 * DAY, now, limit=1000)


def daily_activity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of vehicles and readings per day."""
    return readings.estimate_daily_activity(
        read_table(spark, data_dir, "sensor_points")
    )


def raw_store_status(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return record counts for the sensor and media stores."""
    points_df = read_table(spark, data_dir, "sensor_points")
    return readings.raw_store_status(
        points_df, read_table(spark, data_dir, "media_objects"), now
    )


def media_metadata_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed object's metadata, using a legacy path if its body is unreadable."""
    return media.resolve_metadata(
        read_table(spark, data_dir, "media_objects", spread=True)
    )
