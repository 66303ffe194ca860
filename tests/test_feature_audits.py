"""Tests for the leakage audit and drift report against hand-computed results."""

from __future__ import annotations

import json
import math
import re

import pytest

from kerbstone.features.drift import build_drift_report
from kerbstone.features.leakage import audit_leakage, build_version_history
from kerbstone.features.registry import AUDIO, SENSOR
from tests.support import NOW, assert_rows_equal, make_df, relative_time


def test_leakage_audit_uses_data_available_at_request_time(spark):
    def make_point(
        second: int, field: str, value: float | None, write_second: int
    ) -> tuple:
        return (
            "a",
            relative_time(seconds=second),
            "vehicle-sensors",
            field,
            value,
            relative_time(seconds=write_second),
        )

    points = [
        make_point(1, "speed", 30.0, 2),
        make_point(1, "speed", 30.0, 99_999),
        make_point(5, "speed", 100.0, 6),
        make_point(21, "speed", 45.0, 7200),
        make_point(22, "lidar_points", None, 9000),
    ]
    siren_json = json.dumps(
        {"timestamp": "2026-03-16T00:00:00", "audio": {"siren_detected": True}}
    )
    objects = [("raw/audio/a/1.json", relative_time(seconds=3), siren_json)]
    seconds = [1, 3, 6, 7199, 7200, 9000, 168 * 3600 + 21]
    requests = [
        (second, relative_time(seconds=second), "a", *[None] * 4) for second in seconds
    ]
    versions = build_version_history(
        make_df(spark, "sensor_points", points),
        make_df(spark, "media_objects", objects),
    )
    requests_df = make_df(
        spark, "feature_requests", [*requests, (0, NOW, None, *[None] * 4)]
    )
    audit_df = audit_leakage(requests_df, versions).selectExpr(
        "request_id",
        "sensor_timestamp",
        "leaked_views",
        "known_score * 1.5",
        "offline_score * 1.5",
    )
    # A window with no obstacle distance defaults to 0, which adds 0.4 risk points.
    late_window_start = relative_time(seconds=20)
    assert_rows_equal(
        audit_df,
        [
            (0, None, [], 0.0, 0.0),
            (1, None, ["sensor_features", "audio_features"], 0.0, 0.85),
            (3, NOW, ["sensor_features"], 0.6, 0.85),
            (6, NOW, [], 0.85, 0.85),
            (7199, NOW, ["sensor_features"], 0.85, 0.9),
            (7200, late_window_start, ["sensor_features"], 0.75, 0.9),
            (9000, late_window_start, [], 0.9, 0.9),
            (seconds[-1], None, [], 0.0, 0.0),
        ],
    )


def make_sensor_versions(spark, points: list[tuple]):
    """Build sensor version history from (vehicle, event second, field, value, write second) tuples."""

    def to_timestamp(second: int | None):
        return None if second is None else relative_time(seconds=second)

    rows = [
        (key, to_timestamp(ts), "vehicle-sensors", *field_value, to_timestamp(write_ts))
        for key, ts, *field_value, write_ts in points
    ]
    tables = make_df(spark, "sensor_points", rows), make_df(spark, "media_objects", [])
    return build_version_history(*tables)[SENSOR]


def test_version_history_shuffles_readings_instead_of_points_and_sorts_once(spark):
    versions_df = make_sensor_versions(
        spark, [("a", 1, "speed", 1.0, 2), ("a", 1, "acceleration", 1.0, 2)]
    )
    plan = versions_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(.*field#", plan)
    assert plan.count("Sort") == 1


def test_version_history_handles_late_fields_duplicates_and_null_keys(
    spark, many_partitions
):
    points = [
        *[("apart", 1, "speed", 10.0, 2)] * 2,
        ("apart", 1, "speed", 10.0, 50),
        ("apart", 2, "speed", 30.0, 3),
        ("apart", 1, "obstacle_distance", 7.0, 3),
        ("apart", 2, "obstacle_distance", 5.0, 4),
        ("apart", 2, "lidar_points", math.nan, 5),
        ("undated", 1, "acceleration", None, None),
        ("undated", 1, "speed", 8.0, None),
        ("undated", 1, "speed", 8.0, 9),
        ("undated", 2, "speed", 4.0, 3),
        ("fieldless", 1, None, 1.0, 2),
        (None, 1, "speed", 2.0, 2),
        ("timeless", None, "speed", 3.0, 2),
    ]
    assert_rows_equal(
        make_sensor_versions(spark, points).drop("accel_std_10s", "lidar_point_count"),
        [
            ("apart", NOW, 10.0, 0.0, 0.0, relative_time(seconds=2), False),
            ("apart", NOW, 20.0, 7.0, 0.25, relative_time(seconds=3), False),
            ("apart", NOW, 20.0, 5.0, 0.0, relative_time(seconds=4), False),
            ("apart", NOW, 20.0, 5.0, 0.0, relative_time(seconds=5), True),
            ("undated", NOW, 0.0, 0.0, 1.0, None, False),
            ("undated", NOW, 4.0, 0.0, 0.5, relative_time(seconds=3), False),
            ("undated", NOW, 6.0, 0.0, 0.0, relative_time(seconds=9), True),
            (None, NOW, 2.0, 0.0, 0.0, relative_time(seconds=2), True),
            ("timeless", None, 3.0, 0.0, 0.0, relative_time(seconds=2), True),
        ],
    )


def test_drift_report_computes_ks_statistic(spark, many_partitions):
    noise_by_day = {
        0: [1.0, 2.0, 3.0, 0.1 + 0.2],
        1: [0.3, 1.0, 2.0, 3.0],
        7: [2.0, 9.0],
        15: [5.0],
    }
    rows = [
        ("a", "", relative_time(days=day), x, x > 8)
        for day, values in noise_by_day.items()
        for x in values
    ]
    views = {AUDIO: make_df(spark, AUDIO.schema, rows)}
    report_df = build_drift_report(views).drop("feature_view")
    days = [relative_time(days=day).date() for day in noise_by_day]
    assert_rows_equal(
        report_df.filter(f"feature = 'noise_level' OR event_date = '{days[2]}'"),
        [
            (days[0], "noise_level", 4, 0, 1.575, None, None),
            (days[1], "noise_level", 4, 4, 1.575, 1.575, 0.0),
            (days[2], "noise_level", 2, 8, 5.5, 1.575, 0.5),
            (days[2], "siren_detected", 2, 8, 0.5, 0.0, 0.5),
            (days[3], "noise_level", 1, 0, 5.0, None, None),
        ],
    )
    with pytest.raises(ValueError):
        build_drift_report(views, baseline_days=0)


def test_drift_report_explodes_baseline_counts_only_after_shuffle(
    spark, many_partitions, monkeypatch
):
    rows = [("a", "", relative_time(days=n % 2), float(n), None) for n in range(500)]
    views = {AUDIO: make_df(spark, AUDIO.schema, rows)}
    df_class, row_counts = type(views[AUDIO]), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        row_counts.append((checkpointed_df := original_checkpoint(df)).count())
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    plan = build_drift_report(views)._jdf.queryExecution().executedPlan().toString()
    assert max(row_counts) == len(rows)
    assert "Exchange" not in plan[plan.index("Window") : plan.index("Generate explode")]


@pytest.mark.parametrize("baseline_days", [1, 7])
def test_drift_report_handles_multiple_partitions_nulls_and_non_finite_values(
    spark, many_partitions, baseline_days
):
    noise_by_day = {
        0: [float(n) for n in range(60)],
        1: [n / 2 for n in range(20)] * 2,
        2: [-0.0, 0.0, *[30.0] * 40, 200.0],
        4: [100.0 + n for n in range(30)],
        12: [math.inf, 1.0, -5.0],
        13: [math.nan, math.nan, 1.0],
    }
    rows = [
        (None, "", relative_time(days=day), x, None)
        for day in noise_by_day
        for x in [*noise_by_day[day], None]
    ]
    rows += [("a", "", None, 3.0, None), ("a", "", relative_time(days=3), None, None)]

    def ecdf(values: list[float], threshold: float) -> float:
        return sum(x <= threshold for x in values) / len(values)

    def build_expected_row(day: int) -> tuple:
        current = noise_by_day[day]
        baseline = [
            x
            for prior_day in range(day - baseline_days, day)
            for x in noise_by_day.get(prior_day, [])
        ]
        cdf_diffs = (
            abs(ecdf(current, x) - ecdf(baseline, x))
            for x in current + baseline
            if baseline
        )
        means = (
            sum(values) / len(values) if values else None
            for values in (current, baseline)
        )
        keys = relative_time(days=day).date(), "audio_features", "noise_level"
        return *keys, len(current), len(baseline), *means, max(cdf_diffs, default=None)

    report_df = build_drift_report(
        {AUDIO: make_df(spark, AUDIO.schema, rows)}, baseline_days
    )
    assert_rows_equal(report_df, [build_expected_row(day) for day in noise_by_day])
