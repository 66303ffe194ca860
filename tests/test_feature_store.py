"""Tests for feature store persistence across builds, reruns and failures."""

from __future__ import annotations

from pathlib import Path

import pytest

from kerbstone.features import diagnostics, retrieval, training
from kerbstone.features.build import Build, build_report, build_sensor_view, build_views
from kerbstone.features.offline import OfflineStore
from kerbstone.features.online import OnlineStore, materialize
from kerbstone.features.registry import AUDIO, FEATURE_NAMES, IMAGE, SENSOR
from kerbstone.vehicles.readings import READING_SCHEMA
from tests.support import NOW, assert_rows_equal, make_df, relative_time


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "the store"


@pytest.fixture
def offline(spark, root) -> OfflineStore:
    return OfflineStore(spark, str(root / "offline"))


@pytest.fixture
def online(spark, root) -> OnlineStore:
    return OnlineStore(spark, str(root / "online"))


def store(
    offline: OfflineStore, speeds: list[tuple], built_at=NOW, vehicles=None
) -> None:
    """Write a sensor feature build from (vehicle, hour offset from NOW, speed) tuples."""
    rows = [
        (vehicle, relative_time(hours=h), speed, 0.0, 50.0, 1, 0.0)
        for vehicle, h, speed in speeds
    ]
    offline.write(
        SENSOR,
        make_df(offline.spark, SENSOR.schema, rows).coalesce(1),
        built_at,
        vehicles,
    )


def select_speeds(df):
    return df.select("vehicle_id", "avg_speed_10s")


def test_build_spec_parses_and_validates_parameters():
    assert Build.from_text(NOW, " a, ,b ") == Build(
        NOW, relative_time(hours=-168), NOW, ["a", "b"]
    )
    assert Build.from_text(
        NOW, ",", end="2026-03-15T09:00:00+09:00"
    ).start == relative_time(days=-8)
    assert Build.from_text(relative_time(seconds=7)).start == relative_time(hours=-168)
    for start in ("yesterday", "2026-02-30T00:00:00", "2026-03-17T00:00:00Z"):
        with pytest.raises(ValueError):
            Build.from_text(NOW, start=start)


def test_rerun_overwrites_only_selected_vehicles_and_build_date(offline):
    store(offline, [("a", -30, 1.0)], built_at=relative_time(days=-1))
    store(offline, [("a", -1, 2.0), ("b", -1, 3.0), ("c", -1, 4.0)])
    store(offline, [("a", -2, 5.0)], vehicles=["a", "b"])
    assert_rows_equal(
        select_speeds(offline.read(SENSOR)), [("a", 1.0), ("a", 5.0), ("c", 4.0)]
    )
    assert_rows_equal(
        select_speeds(offline.read(SENSOR, ["a"], NOW.date())), [("a", 5.0)]
    )
    store(offline, [("d", -1, 6.0)])
    assert_rows_equal(select_speeds(offline.read(SENSOR)), [("a", 1.0), ("d", 6.0)])
    assert len(offline.superseded(SENSOR)) == 2


def test_read_returns_latest_build_after_older_build_is_rerun(offline):
    store(offline, [("a", -30, 2.0)])
    for _ in range(2):
        store(offline, [("a", -30, 1.0)], built_at=relative_time(days=-1))
    assert_rows_equal(
        offline.read(SENSOR).select("avg_speed_10s", "built_at", "builds"),
        [(2.0, NOW, 2)],
    )


def test_build_quarantines_invalid_documents_and_fallback_is_opt_in(spark, offline):
    readings_df = make_df(
        spark, READING_SCHEMA, [("a", relative_time(hours=-1), 1.0, 1.0, 1.0, 1)]
    )
    documents_df = make_df(
        spark,
        "media_type string, vehicle_id string, uri string, body string",
        [
            ("images", "a", "1", None),
            ("audio", "a", "2", '{"timestamp": "2026-03-16T00:00:09Z"}'),
        ],
    )
    spec = Build.from_text(NOW)
    build_views(offline, readings_df, documents_df, spec)
    assert_rows_equal(offline.quarantine(IMAGE), [("a", "1", "unreadable", NOW)])
    assert_rows_equal(
        build_report(offline, readings_df, spec).select(
            "feature_view", "row_count", "built"
        ),
        [(SENSOR.name, 1, True), (IMAGE.name, 0, False), (AUDIO.name, 1, True)],
    )
    build_views(offline, readings_df, documents_df, Build.from_text(NOW, fallback=True))
    assert_rows_equal(offline.views()[IMAGE], [("a", "mock_image", NOW, 5, 2, 0.85)])
    assert_rows_equal(offline.views()[AUDIO], [("a", "2", NOW, 0.0, False)])


@pytest.mark.parametrize("damage", ["cut off", "pages overwritten"])
def test_corrupt_file_fails_read_unless_skipped(offline, root, caplog, damage):
    store(offline, [("lost", -30, 1.0)], built_at=relative_time(days=-1))
    (corrupt_file,) = root.rglob("part-*.parquet")
    content = corrupt_file.read_bytes()
    overwritten = content[:4] + b"\xff" * 60 + content[64:]
    corrupt_file.write_bytes(content[:50] if damage == "cut off" else overwritten)
    store(offline, [("kept", -1, 2.0)])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        offline.views()[SENSOR].collect()
    history_df = retrieval.get_historical_features(
        offline.views(skip_unreadable=True), NOW
    )
    assert_rows_equal(select_speeds(history_df), [("kept", 2.0)])
    assert_rows_equal(retrieval.load_historical_features(offline, NOW), history_df)
    assert corrupt_file.name in caplog.text


def test_partial_window_at_build_boundary_never_replaces_complete_window(
    spark, offline
):
    rows = [
        ("a", relative_time(seconds=second), 10.0 * second, None, None, None)
        for second in range(30)
    ]
    readings_df = make_df(spark, READING_SCHEMA, rows)
    build_sensor_view(
        offline, readings_df.filter("speed < 200"), Build(relative_time(days=1))
    )
    later_spec = Build(
        relative_time(days=2), relative_time(seconds=5), relative_time(seconds=22)
    )
    build_sensor_view(offline, readings_df, later_spec)
    assert_rows_equal(
        offline.read(SENSOR).select("avg_speed_10s", "built_at"),
        [
            (45.0, relative_time(days=1)),
            (145.0, later_spec.built_at),
            (205.0, later_spec.built_at),
        ],
    )


def test_retrieval_reads_and_validates_only_builds_in_range(
    spark, offline, root, caplog
):
    def write_build(vehicle: str, day: int) -> Path:
        readings_df = make_df(
            spark,
            READING_SCHEMA,
            [(vehicle, relative_time(days=day, hours=-1), 1.0, 1.0, 1.0, 1)],
        )
        build_sensor_view(
            offline,
            readings_df,
            Build(
                relative_time(days=day),
                relative_time(days=day - 1),
                relative_time(days=day),
            ),
        )
        return max(root.rglob("part-*.parquet"))

    expired_file = write_build("old", -9)
    in_range_file = write_build("lost", -8)
    _ = write_build("kept", 0)
    for path in (expired_file, in_range_file):
        path.write_bytes(b"made-up damage")
    assert_rows_equal(
        select_speeds(retrieval.load_historical_features(offline, NOW, end=NOW)),
        [("kept", 1.0)],
    )
    assert in_range_file.name in caplog.text and expired_file.name not in caplog.text


def test_healthy_store_is_not_scanned_for_corrupt_files(offline, monkeypatch):
    store(offline, [("a", -1, 2.0)])
    monkeypatch.delattr(OfflineStore, "unreadable_files")
    assert_rows_equal(
        select_speeds(retrieval.load_historical_features(offline, NOW)), [("a", 2.0)]
    )


@pytest.mark.parametrize(("max_rows", "kept"), [(None, 5001), (5000, 15)])
def test_high_volume_vehicles_are_downsampled_only_when_max_rows_is_set(
    offline, root, caplog, max_rows, kept
):
    counts = {"at the limit": 5000, "beyond": 5001}
    store(
        offline,
        [(name, -n / 360, 1.0) for name, count in counts.items() for n in range(count)],
    )
    with caplog.at_level("INFO", "kerbstone"):
        history_df = retrieval.load_historical_features(
            offline, NOW, interval_minutes=60, max_rows=max_rows
        )
        training_set = training.write_training_set(
            offline, str(root / "set"), NOW, max_rows=max_rows
        )
    for df in (history_df, training_set.rows):
        assert_rows_equal(
            df.groupBy("vehicle_id").count(), [("at the limit", 5000), ("beyond", kept)]
        )
    assert caplog.text.count("thinned 1 vehicles") == (2 if max_rows else 0)


def test_retrieval_applies_and_validates_explicit_time_ranges(offline):
    store(offline, [("a", -25, 1.0), ("a", -1, 2.0), ("a", 0.25, 3.0), ("a", 1, 4.0)])
    views = offline.views([SENSOR])
    now = relative_time(minutes=20)

    def get_speeds(**kwargs) -> list[float]:
        rows = retrieval.get_historical_features(views, now, **kwargs).collect()
        return sorted(row.avg_speed_10s for row in rows)

    assert get_speeds(start=relative_time(days=-2), interval_minutes=60) == [1.0, 2.0]
    assert get_speeds(end=relative_time(hours=-1)) == [1.0, 2.0]
    assert get_speeds(end=relative_time(hours=2)) == [2.0, 3.0]
    for invalid_kwargs in (
        {"interval_minutes": 0},
        {"start": NOW, "end": relative_time(hours=-1)},
    ):
        with pytest.raises(ValueError):
            get_speeds(**invalid_kwargs)


def test_grid_keeps_empty_rows_only_when_drop_empty_is_false(offline):
    store(offline, [("a", -1, 2.0)])
    populated_rows = [("a", 2.0), ("a", 2.0)]
    for drop_empty, expected in (
        (True, populated_rows),
        (False, [*populated_rows, ("a", None)]),
    ):
        views = offline.views([SENSOR])
        grid_df = retrieval.get_features_on_grid(
            views, relative_time(hours=-2), NOW, drop_empty=drop_empty
        )
        assert_rows_equal(select_speeds(grid_df), expected)


def test_materialization_resumes_after_high_watermark(offline, online):
    store(
        offline,
        [("a", -30, 1.0), ("a", -1, 2.0), ("expired", -193, 3.0), ("future", 1, 4.0)],
    )
    materialize(offline, online, "2026-03-15T00:00:00")
    assert_rows_equal(select_speeds(online.read()), [("a", 1.0)])
    store(offline, [("late", -24, 5.0)], vehicles=["late"])
    for end in (NOW, NOW, relative_time(days=-3)):
        materialize(offline, online, end)
        assert online.materialized_until() == NOW
    assert_rows_equal(select_speeds(online.read()), [("a", 2.0)])
    with pytest.raises(ValueError):
        materialize(offline, online, "tomorrow")


def test_corrupt_state_resets_watermark_without_overwriting_newer_features(
    offline, online, root
):
    store(offline, [("a", -30, 1.0), ("a", -1, 2.0)])
    materialize(offline, online, NOW)
    (root / "online/state/000000007-damaged.json").write_text("[")
    assert online.materialized_until() is None
    materialize(offline, online, relative_time(days=-1))
    assert online.materialized_until() == relative_time(days=-1)
    assert_rows_equal(select_speeds(online.read()), [("a", 2.0)])


@pytest.mark.parametrize("step", ["upsert", "record_end"])
def test_materialization_can_be_retried_after_partial_failure(
    offline, online, monkeypatch, step
):
    store(offline, [("a", -1, 2.0)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(online, step, lambda *_: 1 / 0)
        materialize(offline, online, NOW)
    assert online.materialized_until() is None
    materialize(offline, online, NOW)
    assert_rows_equal(select_speeds(online.read()), [("a", 2.0)])


def test_status_before_any_materialization(offline, online):
    store(offline, [("a", -1, 2.0)])
    expected = [("a", relative_time(hours=-1), 3600, "stale", False, None)]
    assert_rows_equal(
        diagnostics.get_store_status(offline.views(), online, NOW), expected
    )


def test_training_set_keeps_full_schema_when_views_are_missing(offline):
    store(offline, [("a", -1, 70.0)])
    training_df = training.training_rows(offline.views([SENSOR]), NOW)
    assert training_df.columns[2:12] == list(FEATURE_NAMES)
    assert training_df.dtypes == training.training_rows(offline.views(), NOW).dtypes


def test_csv_training_set_has_header_and_reports_counts(offline, root):
    store(offline, [("a", -1, 70.0), ("b", -1, 1.0)])
    training_set = training.write_training_set(
        offline, str(root / "set.csv"), NOW, vehicles=["a"]
    )
    assert (training_set.row_count, training_set.labels) == (1, {"LOW": 1})
    header = next(root.glob("set.csv/*.csv")).read_text().splitlines()[0]
    assert (
        header.split(",") == training_set.rows.columns
        and len(training_set.rows.columns) == 15
    )


@pytest.mark.parametrize(
    ("parameters", "error"),
    [
        ({"hours": 0}, ValueError),
        ({"interval_minutes": 0}, ValueError),
        ({"hours": 1}, training.NoTrainingRows),
    ],
)
def test_invalid_or_empty_training_set_fails_without_writing_output(
    offline, root, parameters, error
):
    store(offline, [("a", -2, 70.0)])
    with pytest.raises(error):
        training.write_training_set(offline, str(root / "set"), NOW, **parameters)
    assert not (root / "set").exists()
