"""Tests for feature values, risk rules and models against hand-computed examples."""

from __future__ import annotations

import json
from collections import Counter
from statistics import fmean, pvariance

import pytest

from kerbstone.features import models, registry, retrieval, risk
from kerbstone.features.media import parse_and_validate_features
from kerbstone.features.sensor import sensor_features
from kerbstone.plans import features, features_sql, serving, serving_sql
from kerbstone.vehicles.readings import READING_SCHEMA
from tests.support import (
    NOW,
    assert_rows_equal,
    make_df,
    relative_time,
    collect_sorted_rows,
    run_sql,
)

DOCUMENT_SCHEMA = "media_type string, vehicle_id string, uri string, body string"
RISK_INPUT_SCHEMA = (
    "obstacle_distance_min double, avg_speed_10s double, pedestrian_count bigint,"
    " siren_detected boolean, sensor_missing_rate double"
)


def test_sensor_features_aggregate_readings_by_window(spark):
    readings = [
        ("full", NOW, 50.0, 2.0, 15.0, 1000),
        ("full", relative_time(seconds=1), 55.0, 2.5, 12.0, 1100),
        ("lidar only", NOW, None, None, None, 7),
        ("patchy", NOW, -9.0, None, 4.0, None),
        ("patchy", relative_time(seconds=9.999999), 3.0, None, None, None),
        ("silent", relative_time(seconds=10), None, None, None, None),
    ]
    readings_df = make_df(spark, READING_SCHEMA, readings)
    assert_rows_equal(
        sensor_features(readings_df),
        [
            ("full", NOW, 52.5, 0.125**0.5, 12.0, 2100, 0.0),
            ("lidar only", NOW, 0.0, 0.0, 0.0, 7, 0.0),
            ("patchy", NOW, 0.0, 0.0, 4.0, 0, 0.25),
            ("silent", relative_time(seconds=10), 0.0, 0.0, 0.0, 0, 1.0),
        ],
    )
    with_nulls_df = sensor_features(
        readings_df.filter("vehicle_id = 'patchy'"), keep_undefined=True
    )
    assert_rows_equal(with_nulls_df, [("patchy", NOW, 0.0, None, 4.0, None, 0.25)])


def documents(spark, media_type: str, bodies: dict):
    default_fields = {"timestamp": "2026-03-16T09:00:09+09:00"}
    rows = [
        (
            media_type,
            "V1",
            uri,
            body if isinstance(body, str) else json.dumps({**default_fields, **body}),
        )
        for uri, body in bodies.items()
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def test_parses_both_image_schemas_and_reports_rejection_reasons(spark):
    frames = {
        "front": {"objects_detected": "3", "pedestrians": 1.9, "lane_confidence": 0.9},
        "rear": {"objects_detected": 2},
        "left": None,
    }
    # The truncated body is synthetic test data.
    bodies = {
        "aggregated": {"camera_frames": frames, "detected_objects": [{}]},
        "per frame": {
            "camera_frames": {},
            "detected_objects": [{"class": "pedestrian"}, {"class": "car"}, 5],
            "lane_detection": {"confidence": 0.7},
            "lane_confidence": 0.1,
        },
        "cut off": '{"timestamp": "2026',
        "no clock": {"timestamp": "soon"},
    }
    assert_rows_equal(
        parse_and_validate_features(documents(spark, "images", bodies), registry.IMAGE),
        [
            ("V1", "aggregated", NOW, 5, 1, 0.45, None),
            ("V1", "per frame", NOW, 3, 1, 0.7, None),
            ("V1", "cut off", None, 0, 0, 0.0, "unreadable"),
            ("V1", "no clock", None, 0, 0, 0.0, "bad_time"),
        ],
    )


def test_parses_both_audio_schemas(spark):
    bodies = {
        "block": {"audio": {"noise_level_db": 81.0, "siren_detected": True}},
        "flat": {
            "noise_level": 0,
            "audio": {"noise_level": 5},
            "events_detected": [{"class": "siren"}],
        },
        "bare": {"audio": {"siren_detected": "true"}},
    }
    assert_rows_equal(
        parse_and_validate_features(documents(spark, "audio", bodies), registry.AUDIO),
        [
            ("V1", "block", NOW, 81.0, True, None),
            ("V1", "flat", NOW, 0.0, True, None),
            ("V1", "bare", NOW, 0.0, False, None),
        ],
    )


def test_timeline_is_downsampled_only_above_max_rows(spark):
    offsets_by_vehicle = {"busy": [10, 20, 70, 130, 190], "calm": [10, 20, 20, 30]}
    rows = [
        (vehicle, relative_time(seconds=s))
        for vehicle, offsets in offsets_by_vehicle.items()
        for s in offsets
    ]
    timestamps_df = make_df(spark, "vehicle_id string, event_timestamp timestamp", rows)
    assert_rows_equal(
        retrieval.entity_timeline(timestamps_df, interval_minutes=1, max_rows=3),
        [("busy", relative_time(seconds=s), True) for s in (20, 70, 130, 190)]
        + [("calm", relative_time(seconds=s), False) for s in (10, 20, 30)],
    )


def test_risk_scores_and_threshold_boundaries(spark):
    nan = float("nan")
    cases = [
        (50.0, 30.0, 0, False, 0.0, 0.0, "LOW"),
        (15.0, 45.0, 2, True, 0.2, 0.64, "MEDIUM"),
        (5.0, 70.0, 3, True, 0.5, 1.45 / 1.5, "HIGH"),
        (0.0, 99.0, 9, True, 1.0, 1.0, "HIGH"),
        (30.0, 40.0, None, None, None, 0.0, "LOW"),
        (20.0, 60.0, None, None, None, 0.25 / 1.5, "LOW"),
        (10.0, None, 1, True, None, 0.4, "MEDIUM"),
        (9.0, 41.0, 2, True, None, 0.7, "HIGH"),
        (nan, nan, None, None, nan, 0.0, "LOW"),
    ]
    input_df = make_df(spark, RISK_INPUT_SCHEMA, [case[:5] for case in cases])
    assert_rows_equal(risk.with_risk(input_df).drop(*risk.point_columns()), cases)


def test_predict_fills_only_nulls_with_defaults_and_rounds_half_up(spark):
    rows = [(None,) * 5, (0.0, 0.0, 0, False, 0.0), (None, None, None, None, 1 / 32)]
    input_df = make_df(spark, RISK_INPUT_SCHEMA, rows)
    assert_rows_equal(
        risk.predict(input_df),
        [
            (0.0, 100.0, 0.0, 0, False, 0.0, "LOW"),
            (0.0, 0.0, 0.0, 0, False, 0.2667, "LOW"),
            (0.0, 100.0, 1 / 32, 0, False, 0.0063, "LOW"),
        ],
    )


def test_registry_matches_risk_rules():
    assert {rule.feature for rule in risk.RULES} == {
        f.name for f in registry.PREDICTION_INPUTS
    }
    assert len(set(registry.FEATURE_NAMES)) == 10
    assert registry.get_views_by_name(["nothing", "audio_features"]) == (
        registry.AUDIO,
    )


def held_out(sample_dir: str, label_col: str) -> tuple[list, list[tuple]]:
    sql = f"SELECT vehicle_id, event_timestamp, {label_col} FROM ({serving_sql.TRAINING_DATASET})"
    rows = collect_sorted_rows(run_sql(sql, sample_dir))
    train_labels = [row[2] for row in rows if row[1] < relative_time(days=-2)]
    return train_labels, [row for row in rows if row[1] >= relative_time(days=-2)]


def test_classifier_beats_majority_class_baseline_on_holdout(spark, sample_dir):
    train_labels, holdout_rows = held_out(sample_dir, "risk_level")
    result_df = serving.risk_level_classifier(spark, sample_dir)
    assert_rows_equal(result_df.drop("predicted_level"), holdout_rows)
    accuracy = fmean(
        label == prediction
        for _, _, label, prediction in collect_sorted_rows(result_df)
    )
    majority_class = Counter(train_labels).most_common(1)[0][0]
    assert accuracy >= 0.85 and accuracy > fmean(
        row[2] == majority_class for row in holdout_rows
    )


def test_regressor_explains_most_variance_on_holdout(spark, sample_dir):
    _, holdout_rows = held_out(sample_dir, "risk_score")
    result_df = serving.risk_score_regression(spark, sample_dir)
    assert_rows_equal(result_df.drop("predicted_score"), holdout_rows)
    scores = [row[2:] for row in collect_sorted_rows(result_df)]
    assert all(0 <= prediction <= 1 for _, prediction in scores)
    mse = fmean((label - prediction) ** 2 for label, prediction in scores)
    assert mse <= 0.3 * pvariance(label for label, _ in scores)


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(0.5, "MEDIUM")] * 3,
        [(0.1, "LOW"), (0.9, "HIGH")] * 9,
        [(0.1, "LOW"), (0.5, "MEDIUM")],
    ],
)
def test_models_fit_with_few_classes_and_null_or_infinite_features(spark, labels):
    schema = ", ".join(f"{f.name} {f.data_type}" for f in registry.FEATURES)
    examples = [
        (score * 100, float("inf"), *[None] * 8, score, level)
        for score, level in labels
    ]
    training_df = make_df(
        spark, f"{schema}, risk_score double, risk_level string", examples
    )
    scored_df = models.predict_score(
        models.fit_score_regressor(training_df), training_df
    )
    for row in models.predict_level(
        models.fit_level_classifier(training_df), scored_df
    ).collect():
        assert row.predicted_level == row.risk_level
        assert row.predicted_score == pytest.approx(row.risk_score, abs=0.01)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    values_by_key: dict[tuple, list] = {}
    for _, timestamp, *feature_values in collect_sorted_rows(
        run_sql(features_sql.SENSOR_FEATURES, data_dir)
    ):
        for name, value in zip(registry.SENSOR.feature_names, feature_values):
            values_by_key.setdefault((timestamp.date(), name), []).append(
                round(value, 9)
            )
    estimates = collect_sorted_rows(features.feature_quantiles_approx(spark, data_dir))
    assert {row[:3] for row in estimates} == {
        (*key, p) for key in values_by_key for p in (5, 50, 95, 99)
    }
    for day, name, percentile, count, estimate in estimates:
        values, estimate = values_by_key[day, name], round(estimate, 9)
        assert count == len(values) and min(values) <= estimate <= max(values)
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 0.5) / 100 * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 0.5) / 100 * count - 1
        )
