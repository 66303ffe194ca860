"""Tests for raw telemetry outputs that are approximate or have multiple valid representations."""

from __future__ import annotations

import json
import math

import pytest

from kerbstone.features.media import extract_media_features
from kerbstone.features.registry import AUDIO, IMAGE
from kerbstone.flow import FleetStore
from kerbstone.plans import vehicles, vehicles_sql
from kerbstone.sources.topics import FolderTopic
from kerbstone.streaming.ingest import PublishedReadingsConsumer
from kerbstone.streaming.ingest import EventDedup
from kerbstone.vehicles import backfill, envelopes, media, publishing, readings
from tests.stream_support import FileStreamInput
from tests.support import (
    NOW,
    assert_rows_equal,
    make_df,
    relative_time,
    collect_sorted_rows,
    run_sql,
)

READINGS = [
    ("V 1", relative_time(microseconds=1), 0.1 + 0.2, -0.0, None, 2**62 + 1),
    ('"차량"\n', relative_time(days=-30000), 5e-324, 1.7e308, 1e-7, None),
]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_media_documents(spark, data_dir):
    def parse_documents(result) -> dict:
        return {row[:-1]: json.loads(row[-1]) for row in collect_sorted_rows(result)}

    actual = vehicles.media_ingest_stream(spark, data_dir).toArrow()
    expected = parse_documents(run_sql(vehicles_sql.MEDIA_DOCUMENTS, data_dir))
    assert parse_documents(actual) == expected and actual.num_rows == len(expected)


def test_only_unreadable_documents_fall_back_to_legacy_paths(spark):
    bodies_by_path = {
        "raw/audio/V1/a.json": "{}",
        "raw/audio/V1/b.json": '{"own": 1}',
        "raw/images/V2/c.json": None,
        "raw/a.json": '{"oldest": 1}',
        "features/a.json": '{"older": 1}',
        "features/b.json": '{"older": 1}',
    }
    objects_df = make_df(
        spark, "object_path string, body string", list(bodies_by_path.items())
    )
    assert_rows_equal(
        media.recover_documents(objects_df),
        [
            ("audio", "V1", "audio/V1/a.json", '{"older": 1}'),
            ("audio", "V1", "audio/V1/b.json", '{"own": 1}'),
            ("images", "V2", "images/V2/c.json", None),
        ],
    )


def test_event_dedup_keeps_one_source_message_per_event(spark, data_dir):
    messages = collect_sorted_rows(run_sql(vehicles_sql.EVENT_MESSAGES, data_dir))
    deduplicated = collect_sorted_rows(vehicles.event_dedup_stream(spark, data_dir))
    assert sorted(row[:3] for row in deduplicated) == sorted(
        {row[:3] for row in messages}
    )
    assert set(deduplicated) <= set(messages)


def test_publishing_is_lossless_and_counts_rejected_readings(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    readings_df = make_df(
        spark, readings.READING_SCHEMA, [*READINGS, (None, NOW, 1.0, 1.0, 1.0, 1)]
    )
    assert publishing.publish_readings(readings_df, topic.publish) == (3, 2, 1)
    consumed_df = PublishedReadingsConsumer(spark, str(tmp_path / "consumer")).run(
        topic.stream(spark)
    )
    assert repr(sorted(row[2:] for row in collect_sorted_rows(consumed_df))) == repr(
        sorted(READINGS)
    )


def test_ingest_parser_reads_published_messages(spark):
    messages_df = publishing.encode_readings(
        make_df(spark, readings.READING_SCHEMA, READINGS)
    )
    parsed_df = envelopes.with_sensor_fields(envelopes.parse_envelopes(messages_df))
    actual = collect_sorted_rows(parsed_df.select("vehicle_id", "ts", *readings.FIELDS))
    assert repr(sorted(actual)) == repr(sorted(READINGS))


def test_publish_summary_totals_messages_and_bytes_per_key(spark, awkward_dir):
    sizes_by_key: dict[str, list[int]] = {}
    wide_df = vehicles.sensor_readings_wide(spark, awkward_dir)
    for key, value in collect_sorted_rows(
        publishing.encode_readings(wide_df).drop("event_id")
    ):
        sizes_by_key.setdefault(key, []).append(len(value.encode()))
    expected = [
        (key, len(sizes), len(sizes), 0, sum(sizes))
        for key, sizes in sizes_by_key.items()
    ]
    assert_rows_equal(vehicles.publish_summary(spark, awkward_dir), expected)


def test_one_day_backfill_at_twelve_hour_steps_has_three_slots_per_vehicle(spark):
    messages_df = make_df(
        spark, "message_key string", [("B",), (" A",), ("A",), (" ",)]
    )
    grid_df = backfill.build_backfill_grid(
        messages_df, relative_time(days=-1), NOW, relative_time(hours=12) - NOW
    )
    assert [
        (row.vehicle_id, row.scenario[:6]) for row in grid_df.orderBy("slot").collect()
    ] == list(
        zip("ABABAB", ["normal", "heavy_", "pedest", "sensor", "emerge", "normal"])
    )
    with pytest.raises(ValueError):
        backfill.build_backfill_grid(
            messages_df, NOW, relative_time(days=-1), relative_time(hours=12) - NOW
        )


def test_range_scan_applies_limit_per_series_for_selected_vehicles(spark):
    points = [
        (
            vehicle_id,
            relative_time(seconds=second),
            readings.MEASUREMENT,
            field,
            1.0,
            NOW,
        )
        for vehicle_id in "ab"
        for field in ("speed", "volts")
        for second in (-1, 0, 0, 1, 2)
    ]
    points_df = make_df(spark, "sensor_points", points)
    result_df = readings.range_scan(points_df, NOW, relative_time(days=1), 2, ["a"])
    expected = [
        ("a", f, relative_time(seconds=s), 1.0, s + 1)
        for f in ("speed", "volts")
        for s in (0, 1)
    ]
    assert_rows_equal(result_df, expected)


def test_daily_activity_estimates_are_within_tolerance(spark, data_dir):
    exact = collect_sorted_rows(run_sql(vehicles_sql.EXACT_DAILY_ACTIVITY, data_dir))
    estimated = collect_sorted_rows(vehicles.daily_activity_approx(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_estimates_beyond_sketch_size_ignore_duplicates_and_row_order(spark):
    points_df = spark.range(120_000).selectExpr(
        "string(id % 40000) AS vehicle_id",
        "timestamp_micros(id) AS ts",
        "'vehicle-sensors' AS measurement",
    )
    baseline = readings.estimate_daily_activity(points_df.coalesce(1)).first()
    with_duplicates = readings.estimate_daily_activity(
        points_df.union(points_df).repartition(5)
    ).first()
    assert baseline[2:] == with_duplicates[2:]
    assert math.isclose(baseline.vehicles, 40_000, rel_tol=0.05)
    assert math.isclose(baseline.readings, 120_000, rel_tol=0.05)


def test_range_scan_has_no_limit_by_default(spark):
    points = [
        ("a", relative_time(seconds=n), "vehicle-sensors", "speed", 1.0, NOW)
        for n in range(1001)
    ]
    result_df = readings.range_scan(
        make_df(spark, "sensor_points", points), NOW, relative_time(days=1)
    )
    assert_rows_equal(
        result_df.select("ts", "point_number"),
        [(relative_time(seconds=n), n + 1) for n in range(1001)],
    )


def test_accepts_large_and_deeply_nested_valid_messages(spark, tmp_path):
    def make_message(extra_json: str, timestamp: str = "2026-03-16T00:00:00") -> str:
        media_json = f"""{{"audio": {{"noise_level": 7, "extra": {extra_json}}},
                     "camera_frames": {{"front": {{"pedestrians": 2, "extra": {extra_json}}}}}}}"""
        return f"""{{"event_id": "e", "vehicle_id": "{len(extra_json)}", "timestamp": "{timestamp}",
                    "sensor_data": {{"speed": 3}}, "media_data": {media_json}}}"""

    extra_payloads = ["[" * 1001 + "]" * 1001, f'"{"x" * 20_000_001}"']
    messages = [
        *map(make_message, extra_payloads),
        make_message(extra_payloads[0], "junk"),
    ]
    source = FileStreamInput(spark, tmp_path, "vehicle_messages")
    source.send(
        [(message_id, NOW, None, value) for message_id, value in enumerate(messages)]
    )
    (store := FleetStore(spark, str(tmp_path))).consume(source.stream)
    assert_rows_equal(store.sensors.result().select("speed"), [(3.0,)] * 2)
    assert EventDedup(spark, str(tmp_path / "events")).run(source.stream).count() == 2
    documents_df = store.media.result().withColumnRenamed("object_key", "uri")
    assert_rows_equal(
        documents_df.selectExpr("len(body) > int(vehicle_id)"), [(True,)] * 4
    )
    assert_rows_equal(
        extract_media_features(documents_df, IMAGE).select("pedestrian_count"),
        [(2,)] * 2,
    )
    assert_rows_equal(
        extract_media_features(documents_df, AUDIO).select("noise_level"), [(7.0,)] * 2
    )
    assert_rows_equal(
        vehicles.ingest_outcome_report(spark, str(tmp_path)),
        [(None, 3, 0, 1, 2, 2, 2, 2)],
    )
