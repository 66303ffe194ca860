"""Queries for online materialization, feature serving, risk labelling and model training."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kerbstone.features import diagnostics, leakage, models, risk, serving, training
from kerbstone.features.build import Build
from kerbstone.features.model_store import ModelStore, train_risk_model
from kerbstone.features.online import materialize, union_views
from kerbstone.features.registry import FEATURE_NAMES, ENTITY_KEY, SENSOR, TIME, VIEWS
from kerbstone.flow import FleetStore, events_to_risk
from kerbstone.functions.times import DAY, HOUR, as_utc, at, in_time_range
from kerbstone.plans import MAX_ROWS_PER_VEHICLE, NOW, features
from kerbstone.plans.workspace import Workspace
from kerbstone.sources.inputs import read_table, table_path
from kerbstone.sources.scratch import create_scratch_folder
from kerbstone.streaming.features import OnlineStream, RiskAnswers
from kerbstone.streaming.replay import replay_table, stream_table

MAX_TTL = max(view.ttl for view in VIEWS)
TEST_SPAN = 2 * DAY
BUILD_COLUMNS = ("feature_view", ENTITY_KEY, TIME, "uri", *FEATURE_NAMES)


def materialize_incremental(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the online table after yesterday's and today's incremental materializations."""
    return Workspace(spark, data_dir).materialized(now, now - DAY - MAX_TTL).read()


def materialize_stream(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Update the online table directly from streaming sensor points and media metadata."""
    points = replay_table(spark, data_dir, "sensor_points")
    objects = replay_table(spark, data_dir, "media_objects")
    job = OnlineStream(spark, create_scratch_folder(spark, "online"), until=now)
    job.sized_for(data_dir, "sensor_points")
    return job.run(job.combine(points, objects))


def online_feature_lookup(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Look up online features for each logged request."""
    requests = read_table(spark, data_dir, "feature_requests")
    return serving.lookup(requests, materialize_incremental(spark, data_dir, now))


def feature_store_status(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report offline feature freshness and online feature availability per vehicle."""
    workspace = Workspace(spark, data_dir)
    online_store = workspace.materialized(now)
    return diagnostics.get_store_status(workspace.offline.views(), online_store, now)


def online_offline_skew(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Detect skew between online and offline sensor features after two nightly builds."""
    workspace = Workspace(spark, data_dir)
    for build_time in (now - DAY, now):
        workspace.nightly_sensor_build(build_time)
        materialize(workspace.offline, workspace.online, build_time, [SENSOR])
    return diagnostics.detect_serving_skew(
        workspace.offline.read(SENSOR), workspace.online.read()
    )


def risk_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time risk score and per-rule contributions for each request."""
    scored = risk.with_risk(features.point_in_time_all_views(spark, data_dir))
    return scored.select(
        "request_id", *risk.point_columns(), "risk_score", "risk_level"
    )


def feature_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay requests on the data available at request time and report leakage from later data."""
    workspace = Workspace(spark, data_dir)
    return leakage.audit_leakage(
        workspace.requests,
        leakage.build_version_history(workspace.points, workspace.objects),
    )


def risk_predict_batch(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Predict the current risk for every known or requested vehicle."""
    requests = read_table(spark, data_dir, "feature_requests")
    return serving.predict_vehicles(
        materialize_incremental(spark, data_dir, now), requests
    )


def risk_predict_stream(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Score a stream of prediction requests against the online table."""
    online_features = materialize_incremental(spark, data_dir, now)
    job = RiskAnswers(spark, create_scratch_folder(spark, "answers"), online_features)
    return job.run(stream_table(spark, data_dir, "feature_requests"))


def events_to_risk_end_to_end(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Ingest raw events, build and materialize features, and score risk per vehicle."""
    messages = stream_table(spark, data_dir, "vehicle_messages", spread=True)
    return events_to_risk(messages, create_scratch_folder(spark, "store"), now)


def consumer_feature_build(
    spark: SparkSession,
    data_dir: str,
    vehicles: str | None = None,
    start: str | None = None,
    end: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Build all views for yesterday and today, each from the data ingested by its build time."""
    build_specs = [
        Build.from_text(build_time, vehicles, start, end)
        for build_time in (now - DAY, now)
    ]
    store = FleetStore(spark, create_scratch_folder(spark, "store"))
    for spec, messages in zip(
        build_specs, _stream_events_in_phases(spark, data_dir, now - DAY), strict=True
    ):
        store.consume(messages)
        store.build(spec)

    def read_build_output(spec: Build) -> DataFrame:
        build_date = as_utc(spec.built_at).date()
        views = {
            view: store.offline.read(view, build_date=build_date) for view in VIEWS
        }
        return union_views(views).select(
            at(spec.built_at).alias("built_at"), *BUILD_COLUMNS
        )

    return reduce(DataFrame.union, map(read_build_output, build_specs))


def online_store_serving(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Serve requested vehicles' features from one store after yesterday's and today's runs."""
    store = FleetStore(spark, create_scratch_folder(spark, "store"))
    requests = read_table(spark, data_dir, "feature_requests")
    responses = []
    message_streams = _stream_events_in_phases(spark, data_dir, now - DAY)
    for build_time, messages in zip((now - DAY, now), message_streams, strict=True):
        store.consume(messages)
        store.build(Build.from_text(build_time))
        materialize(store.offline, store.online, build_time)
        materialized_until = at(store.online.materialized_until()).alias(
            "materialized_until"
        )
        responses.append(
            serving.get_online_features(requests, store.online.read()).select(
                materialized_until, "*"
            )
        )
    return reduce(DataFrame.union, responses)


def _stream_events_in_phases(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> Iterator[DataFrame]:
    """Yield the event stream with messages up to `cutoff`, then again with the rest appended."""
    messages = read_table(spark, data_dir, "vehicle_messages", spread=True)
    staging_dir = create_scratch_folder(spark, "inbox")
    in_first_phase = in_time_range("received_at", None, cutoff)
    for phase_filter in (in_first_phase, ~in_first_phase):
        messages.filter(phase_filter).write.mode("append").parquet(
            table_path(staging_dir, "vehicle_messages")
        )
        yield stream_table(spark, staging_dir, "vehicle_messages")


def training_dataset(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Write the last week's labelled training set to Parquet and return it."""
    return _write_training_set(Workspace(spark, data_dir), "training.parquet", now)


def training_export_summary(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Export the training set to CSV, read it back and summarize its label distribution."""
    exported = _write_training_set(Workspace(spark, data_dir), "training.csv", now)
    return training.summarize_labels(exported)


def _write_training_set(
    workspace: Workspace, filename: str, now: datetime
) -> DataFrame:
    offline_store = workspace.built(now, now - training.DEFAULT_HOURS * HOUR - MAX_TTL)
    output_path = f"{workspace.folder}/{filename}"
    return training.write_training_set(
        offline_store, output_path, now, max_rows=MAX_ROWS_PER_VEHICLE
    ).rows


def risk_level_classifier(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return actual and predicted risk levels for the last two days, training on the prior five."""
    train_df, test_df = models.split_by_time(
        training_dataset(spark, data_dir, now), now - TEST_SPAN
    )
    predictions = models.predict_level(models.fit_level_classifier(train_df), test_df)
    return predictions.select(ENTITY_KEY, TIME, "risk_level", "predicted_level")


def risk_score_regression(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return actual and predicted risk scores for the last two days, training on the prior five."""
    train_df, test_df = models.split_by_time(
        training_dataset(spark, data_dir, now), now - TEST_SPAN
    )
    predictions = models.predict_score(models.fit_score_regressor(train_df), test_df)
    return predictions.select(ENTITY_KEY, TIME, "risk_score", "predicted_score")


def risk_model_serving(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Train, save and load a model, then return predicted and rule-based risk per vehicle."""
    workspace = Workspace(spark, data_dir)
    model_store = ModelStore(spark, f"{workspace.folder}/models")
    model_store.save(
        train_risk_model(_write_training_set(workspace, "training.parquet", now))
    )
    for end in (now - DAY, now):
        materialize(workspace.offline, workspace.online, end)
    model = model_store.load()
    rule_predictions = serving.predict_vehicles(
        workspace.online.read(), workspace.requests
    )
    model_input = rule_predictions.withColumnRenamed("risk_score", "rule_score")
    return risk.predict(model_input, ENTITY_KEY, "rule_score", scorer=model).selectExpr(
        ENTITY_KEY,
        *model.inputs,
        "rule_score",
        "risk_score AS predicted_score",
        "risk_level AS predicted_level",
        f"{model.training_rows}L AS training_rows",
    )
