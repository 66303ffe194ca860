"""Tests for rule-based and model-based serving from the bucketed online table."""

from __future__ import annotations

import os
import re
import statistics
import uuid

import pytest

from kerbstone.features import model_store, online, risk, serving
from kerbstone.features.model_store import (
    ModelStore,
    RiskModel,
    get_input_defaults,
    train_risk_model,
)
from kerbstone.features.online import OnlineStore
from kerbstone.features.registry import AUDIO, ENTITY_KEY, SENSOR
from kerbstone.features.training import SCHEMA, NoTrainingRows
from kerbstone.plans import serving as queries
from kerbstone.plans import serving_sql
from kerbstone.sources.bucketed import get_bucket_count
from kerbstone.streaming.features import RiskAnswers
from kerbstone.vehicles.readings import filter_vehicles
from tests.stream_support import FileStreamInput
from tests.support import (
    NOW,
    assert_rows_equal,
    make_df,
    relative_time,
    collect_sorted_rows,
    run_sql,
)


def sensor_rows(spark, speeds: dict[str, float], event_time=NOW):
    rows = [
        (vehicle, event_time, speed, 0.0, 50.0, 1, 0.0)
        for vehicle, speed in speeds.items()
    ]
    return {SENSOR: make_df(spark, SENSOR.schema, rows)}


def make_requests(*vehicles: str | None) -> list[tuple]:
    return [
        (request_id, NOW, vehicle, *[None] * 4)
        for request_id, vehicle in enumerate(vehicles)
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> OnlineStore:
    store = OnlineStore(
        spark, str(tmp_path_factory.mktemp("online") / "odd [name] 100%"), 8
    )
    store.upsert(sensor_rows(spark, {f"V{n}": float(n) for n in range(100)}))
    return store


def get_operators_before_join(df) -> list[str]:
    """Return the physical operators from the online table scan up to the first join."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan_index = next(
        index for index, line in enumerate(lines) if "Bucketed: true" in line
    )
    nodes = []
    for line in reversed(lines[: scan_index + 1]):
        match = re.search(r"[A-Z]\w+", line)
        if not nodes or match.start() < nodes[-1].start():
            nodes.append(match)
    names = [node[0] for node in nodes]
    return names[: next(index for index, name in enumerate(names) if "Join" in name)]


def test_joins_do_not_shuffle_or_broadcast_online_table(
    spark, store, many_partitions, monkeypatch
):
    requests_df = make_df(spark, "feature_requests", make_requests("V1", "V1", "x"))
    online_df = store.read()
    merged_dfs = []
    monkeypatch.setattr(online, "write_bucketed", lambda df, *_: merged_dfs.append(df))
    store.upsert(sensor_rows(spark, {"V1": 5.0}))
    for joined_df in (
        serving.get_online_features(requests_df, online_df),
        serving.lookup(requests_df, online_df),
        serving.predict_vehicles(online_df, requests_df),
        predictions_df := serving.predict_requests(requests_df, online_df),
        *merged_dfs,
    ):
        assert not any(
            "Exchange" in operator for operator in get_operators_before_join(joined_df)
        )
    assert_rows_equal(
        predictions_df.select(ENTITY_KEY, "avg_speed_10s"),
        [("V1", 1.0), ("V1", 1.0), ("x", 0.0)],
    )


def test_lookup_prunes_to_one_bucket_and_leaves_no_catalog_tables(
    spark, store, settings, many_partitions
):
    with settings({"spark.sql.maxMetadataStringLength": "10000"}):
        requests_df = make_df(spark, "feature_requests", make_requests("V7"))
        features_df = serving.get_online_features(
            requests_df, filter_vehicles(store.read(), ["V7"])
        )
        assert (
            "SelectedBucketsCount: 1 out of 8"
            in features_df._jdf.queryExecution().toString()
        )
    assert_rows_equal(features_df.select("avg_speed_10s"), [(7.0,)])
    assert not [
        table for table in spark.catalog.listTables() if "kerbstone" in table.name
    ]


def test_upsert_merges_views_independently_and_grows_bucket_count(
    spark, tmp_path, monkeypatch
):
    def audio_rows(uri: str, noise_level: float):
        return {
            AUDIO: make_df(spark, AUDIO.schema, [("a", uri, NOW, noise_level, False)])
        }

    store = OnlineStore(spark, str(tmp_path))
    store.upsert(sensor_rows(spark, {"a": 1.0, "b": 2.0}) | audio_rows("2", 20.0))
    snapshot_df = store.read()
    monkeypatch.setattr(online, "BUCKET_BYTES", 2000)
    store.upsert(sensor_rows(spark, {"a": 3.0}) | audio_rows("1", 10.0))
    store.upsert(sensor_rows(spark, {"b": 4.0, "c": 5.0}, relative_time(hours=-1)))
    columns = ENTITY_KEY, "avg_speed_10s", "noise_level"
    expected = [("a", 3.0, 20.0), ("b", 2.0, None), ("c", 5.0, None)]
    assert_rows_equal(store.read().select(*columns), expected)
    assert_rows_equal(
        snapshot_df.select(*columns), [("a", 1.0, 20.0), ("b", 2.0, None)]
    )
    old_count, new_count = (
        get_bucket_count(spark, path) for path in store.superseded()
    )
    assert new_count > old_count and new_count % old_count == 0


@pytest.fixture(scope="module")
def learnt(spark) -> RiskModel:
    """Train a model on labels the rules would never produce: risk decreases with speed."""
    rows = [
        ("a", NOW, n or None, *[None] * 9, 1 - n / 100, "", "")
        for n in map(float, range(100))
    ]
    return train_risk_model(make_df(spark, SCHEMA, rows))


def test_reloaded_model_streaming_scores_match_original_batch_scores(
    spark, tmp_path, store, learnt
):
    models = ModelStore(spark, str(tmp_path / "models"))
    assert models.save(learnt) == 0
    loaded_model = models.load()
    requests = make_requests("V10", "V50", "V90", "new")
    assert (loaded_model.inputs, loaded_model.training_rows) == (
        get_input_defaults(),
        100,
    )
    batch_df = serving.predict_requests(
        make_df(spark, "feature_requests", requests), store.read(), learnt
    )
    assert_rows_equal(
        batch_df.selectExpr(ENTITY_KEY, "round(risk_score, 1)", "risk_level"),
        [
            ("V10", 0.9, "HIGH"),
            ("V50", 0.5, "MEDIUM"),
            ("V90", 0.1, "LOW"),
            ("new", 1.0, "HIGH"),
        ],
    )
    (source := FileStreamInput(spark, tmp_path, "feature_requests")).send(requests)
    job = RiskAnswers(spark, str(tmp_path / "answers"), store.read(), loaded_model)
    assert collect_sorted_rows(job.run(source.stream)) == collect_sorted_rows(batch_df)


def test_custom_estimator_is_saved_and_deserialized_once_per_worker(
    spark, tmp_path, store, learnt
):
    (marker_dir := tmp_path / "loads").mkdir()

    class SpeedEstimator:
        def __init__(self):
            self.limit = 50

        def __setstate__(self, state):
            vars(self).update(state)
            (marker_dir / f"{os.getpid()} {uuid.uuid4()}").touch()

        def predict(self, features):
            return (features["avg_speed_10s"] / self.limit).filter(
                features["avg_speed_10s"] != 3
            )

    models = ModelStore(spark, str(tmp_path / "models"))
    for model in (learnt, RiskModel(SpeedEstimator(), {"avg_speed_10s": 0}, 0)):
        models.save(model)
    scored_df = risk.predict(
        store.read().repartition(40), ENTITY_KEY, scorer=models.load()
    )
    expected = [(f"V{n}", 0.0 if n == 3 else min(n / 50, 1.0)) for n in range(100)]
    assert_rows_equal(scored_df.select(ENTITY_KEY, "risk_score"), expected)
    pids = [path.name.split()[0] for path in marker_dir.iterdir()]
    assert len(pids) == len(set(pids)) > 1
    assert models.load(0).estimator.weights == learnt.estimator.weights


def test_invalid_training_saving_loading_and_serving_raise_errors(
    spark, tmp_path, store, monkeypatch
):
    models = ModelStore(spark, str(tmp_path))
    with pytest.raises(NoTrainingRows):
        models.save(train_risk_model(make_df(spark, SCHEMA, [])))
    monkeypatch.setattr(model_store, "MOST_MODEL_BYTES", 10)
    with pytest.raises(ValueError, match="too large"):
        models.save(RiskModel(bytes(20), {}, 0))
    with pytest.raises(FileNotFoundError):
        models.load()
    with pytest.raises(ValueError, match="no longer serves"):
        risk.predict(
            store.read(), scorer=RiskModel(None, {"obstacle_distance_min": 5}, 0)
        )


def test_served_model_approximates_rule_based_scores(spark, sample_dir):
    predictions = queries.risk_model_serving(spark, sample_dir).toArrow()
    baseline = run_sql(serving_sql.RISK_PREDICT_BATCH, sample_dir)
    assert_rows_equal(predictions.select(range(7)), baseline.select(range(7)))
    training_row_count = run_sql(serving_sql.TRAINING_DATASET, sample_dir).num_rows
    rule_scores, model_scores, levels, row_counts = (
        column.to_pylist() for column in predictions.columns[6:]
    )
    assert set(row_counts) == {training_row_count}
    assert levels == [
        risk.LEVELS[(score >= 0.4) + (score >= 0.7)] for score in model_scores
    ]
    mse = statistics.mean(
        (y_true - y_pred) ** 2
        for y_true, y_pred in zip(rule_scores, model_scores, strict=True)
    )
    assert mse < 0.1 * statistics.pvariance(rule_scores)
