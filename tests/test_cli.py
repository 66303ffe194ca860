"""End-to-end tests that invoke the CLI as a scheduler would."""

from __future__ import annotations

import json
import zipfile

import pytest

from kerbstone import flow
from kerbstone.cli import main
from kerbstone.plans import (
    devices_sql,
    features_sql,
    monitoring_sql,
    serving_sql,
    teams_sql,
)
from tests.support import assert_rows_equal, run_sql


@pytest.fixture
def store(tmp_path) -> list[str]:
    return ["--store", str(tmp_path / "store"), "--now", "2026-03-16T00:00:00Z"]


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a CLI command, asserts success and reads its output."""

    def run_command(*arguments: str):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        assert main([*arguments, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_build_features_is_idempotent(run, store, small_dir):
    for _ in range(2):
        report_df = run("build-features", "--data", small_dir, *store)
        assert_rows_equal(report_df, run_sql(features_sql.FEATURE_BUILD_JOB, small_dir))


def test_build_from_media_folder_can_use_legacy_locations(
    run, store, small_dir, tmp_path
):
    bodies = {
        "raw/audio/X/a.json": "{}",
        "features/a.json": '{"timestamp":"2026-03-15T00:00:00"}',
    }
    for name, body in bodies.items():
        (tmp_path / "objects" / name).parent.mkdir(parents=True)
        (tmp_path / "objects" / name).write_text(body)
    command = [
        "build-features",
        "--data",
        small_dir,
        "--media-folder",
        str(tmp_path / "objects"),
    ]
    for options, expected_views in (
        ([], []),
        (["--older-locations"], [("audio_features",)]),
    ):
        report_df = run(*command, "--vehicle-ids", "X", *options, *store)
        assert report_df.count() == 3
        assert_rows_equal(
            report_df.filter("built").select("feature_view"), expected_views
        )


def test_backfill_training_and_serving_end_to_end(run, store, small_dir, tmp_path):
    full_range_args = ["--start", "2026-01-01T00:00:00", "--end", "2027-01-01T00:00:00"]
    run("build-features", "--data", small_dir, *full_range_args, *store)
    run("materialize", "--end", "2026-03-15T00:00:00", *store)
    for command, sql in {
        "history --thin-above 5000": features_sql.HISTORICAL_FEATURES,
        "training-set --thin-above 5000": serving_sql.TRAINING_DATASET,
        "materialize": serving_sql.MATERIALIZE_INCREMENTAL,
        "status": serving_sql.FEATURE_STORE_STATUS,
    }.items():
        assert_rows_equal(run(*command.split(), *store), run_sql(sql, small_dir))
    vehicle_sql = (
        f"FROM ({serving_sql.RISK_PREDICT_BATCH}) WHERE vehicle_id = 'V0000000'"
    )
    assert_rows_equal(
        run("predict", "--vehicle-ids", "V0000000", *store),
        run_sql(vehicle_sql, small_dir),
    )
    default_prediction = [("nobody", 0.0, 100.0, 0.0, 0, False, 0.0, "LOW")]
    assert_rows_equal(
        run("predict", "--vehicle-ids", "nobody", *store), default_prediction
    )
    training_path = str(tmp_path / "examples.csv")
    assert main(["predict", "--model", "newest", *store]) == 1
    assert main(["training-set", *store, "--output", training_path]) == 0
    assert main(["train-model", "--training-set", training_path, *store]) == 0
    model_scores_df = run("predict", "--model", "0", *store)
    rule_scores_df = run("predict", *store)
    assert_rows_equal(
        *(
            df.drop("risk_score", "risk_level")
            for df in (model_scores_df, rule_scores_df)
        )
    )
    audio_df = run("history", "--views", "audio_features,unheard_of", *store)
    assert audio_df.columns == [
        "vehicle_id",
        "event_timestamp",
        "noise_level",
        "siren_detected",
    ]
    assert run("history", "--views", "unheard_of", *store).isEmpty()


@pytest.mark.parametrize("stage", ["build_views", "materialize", "predict"])
def test_pipeline_can_be_rerun_after_failure_at_any_stage(
    run, store, small_dir, monkeypatch, stage
):
    command = ["events-to-risk", "--data", small_dir, *store]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(flow, stage, lambda *_: 1 / 0)
        run(*command)
    assert_rows_equal(
        run(*command), run_sql(serving_sql.EVENTS_TO_RISK_END_TO_END, small_dir)
    )


def test_consume_build_materialize_and_lookup_share_a_store(run, store, small_dir):
    lookup_command = ["lookup", "--vehicle-ids", "V0000000", *store]
    initial_df = run(
        *lookup_command,
        "--features",
        "noise_level,sensor_features:obstacle_distance_min",
    )
    assert_rows_equal(initial_df, [("V0000000", False, None, None, 100.0, None)])
    for consumer in ("sensors", "media"):
        run("consume", consumer, "--data", small_dir, *store)
    report_df = (
        run("build-features", *store)
        .filter("built")
        .select("vehicle_id", "feature_view", "row_count")
    )
    build_sql = (
        f"FROM ({serving_sql.CONSUMER_FEATURE_BUILD}) WHERE built_at = '2026-03-16'"
    )
    counts_sql = f"SELECT vehicle_id, feature_view, count(*) {build_sql} GROUP BY ALL"
    assert_rows_equal(report_df, run_sql(counts_sql, small_dir))
    run("materialize", *store)
    latest_sql = f"""SELECT true, max(event_timestamp), arg_max(avg_speed_10s, event_timestamp) {build_sql}
                 AND vehicle_id = 'V0000000' AND uri IS NULL"""
    assert_rows_equal(
        run(*lookup_command).select("found", "sensor_timestamp", "avg_speed_10s"),
        run_sql(latest_sql, small_dir),
    )


def test_backfill_succeeds_only_if_all_messages_are_published(run, small_dir, tmp_path):
    command = [
        "backfill",
        "--data",
        small_dir,
        "--vehicle-ids",
        "a",
        "--interval-minutes",
        "720",
    ]
    report_df = run(*command, "--topic-folder", str(tmp_path / "topic"))
    assert_rows_equal(
        report_df.select("vehicle_id", "published", "failed"), [("a", 3, 0)]
    )
    (tmp_path / "file").touch()
    assert main([*command, "--topic-folder", str(tmp_path / "file/topic")]) == 1


def test_import_teams_is_idempotent(run, store, small_dir):
    for _ in range(2):
        report_df = run("import-teams", "--data", small_dir, *store)
        assert_rows_equal(report_df, run_sql(teams_sql.TEAM_TABLES_IMPORT, small_dir))


def test_caught_up_consumer_writes_no_new_rows(run, store, small_dir):
    for options in ([], ["--input-ends"], []):
        routed_df = run("consume", "routing", "--data", small_dir, *options, *store)
        assert_rows_equal(
            routed_df.drop("topic"), run_sql(devices_sql.DEVICE_ROUTE_STREAM, small_dir)
        )


def test_notification_and_delivery_consumers_match_reference_sql(run, store, small_dir):
    for consumer, sql in {
        "notifications": monitoring_sql.ALERT_NOTIFICATIONS,
        "deliveries": devices_sql.SUBSCRIPTION_DELIVERY_STREAM,
    }.items():
        result_df = run(
            "consume", consumer, "--data", small_dir, "--input-ends", *store
        )
        assert_rows_equal(result_df, run_sql(sql, small_dir))


def test_zip_folder_unpack_and_pack_round_trip(run, store, tmp_path):
    (tmp_path / "in").mkdir()
    with zipfile.ZipFile(tmp_path / "in/photos.zip", "w") as archive:
        archive.writestr("a/b.txt", "hello")
    run("unpack", "--zip-folder", str(tmp_path / "in"), *store)
    assert run("export", "--file-folder", str(tmp_path / "tree"), *store).isEmpty()
    assert (tmp_path / "tree/photos/a/b.txt").read_text() == "hello"
    run("pack", "--archive-folder", str(tmp_path / "out"), *store)
    (archive_path,) = (tmp_path / "out").iterdir()
    assert zipfile.ZipFile(archive_path).read("photos/a/b.txt") == b"hello"


def test_query_runs_by_name_and_validates_parameters(run, small_dir):
    pairs_df = run("query", "pair_sum", "--data", small_dir)
    assert_rows_equal(pairs_df, run_sql(teams_sql.PAIR_SUM, small_dir))
    page_df = run(
        "query",
        "member_page",
        "--data",
        small_dir,
        "--set",
        "index=1",
        "--set",
        "size=2",
    )
    assert_rows_equal(page_df.select("item_number"), [(3,), (4,)])
    assert main(["query", "pair_sum", "--data", small_dir, "--set", "size=2"]) == 1


def test_job_fails_fast_when_output_path_exists(spark, store, small_dir, tmp_path):
    assert (
        main(["import-teams", "--data", small_dir, *store, "--output", str(tmp_path)])
        == 1
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "arguments",
    [
        ["build-features", "--data", "nowhere", "--start", "2027-01-01T00:00:00Z"],
        ["materialize", "--end", "noon"],
        ["lookup", "--features", "colour"],
        ["history", "--interval-minutes", "0"],
        ["training-set", "--hours", "0"],
        ["training-set"],
    ],
)
def test_invalid_job_fails_without_writing_output(spark, store, tmp_path, arguments):
    assert main([*arguments, *store, "--output", str(tmp_path / "result")]) == 1
    assert not list(tmp_path.iterdir())
