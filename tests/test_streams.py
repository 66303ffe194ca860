"""Streaming jobs match the batch result regardless of row order or crash point."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from kerbstone.devices.grid import Grid
from kerbstone.features.online import OnlineStore
from kerbstone.plans import (
    devices,
    devices_sql,
    features_sql,
    monitoring_sql,
    serving,
    serving_sql,
    stations_sql,
    vehicles_sql,
)
from kerbstone.sources.inputs import read_table
from kerbstone.sources.topics import FolderTopic
from kerbstone.streaming.alerts import AlertStateStream, NotificationStream
from kerbstone.streaming.devices import DeviceRouter, LiveDeliveries, SubscriptionFanOut
from kerbstone.streaming.features import OnlineStream, RiskAnswers, SensorFeatureStream
from kerbstone.streaming.ingest import (
    EventDedup,
    MediaIngest,
    PublishedReadingsConsumer,
    SensorIngest,
)
from kerbstone.streaming.job import StreamJob
from kerbstone.streaming.replay import replay, stream_table
from kerbstone.streaming.stations import DailyMeanStream
from kerbstone.vehicles.publishing import publish_readings
from kerbstone.vehicles.readings import READING_SCHEMA
from tests.stream_support import FileStreamInput, run_with_crash_recovery
from tests.support import NOW, assert_rows_equal, make_df, relative_time, run_sql

REJECTED_MESSAGES_SQL = f"""
SELECT message_id, value, if(doc IS NULL, 'bad_json', 'bad_time')
FROM ({vehicles_sql.ENVELOPES}) WHERE ts IS NULL"""


@dataclass
class Trial:
    """Runs a streaming job on the edge-case tables with three injected crashes."""

    spark: SparkSession
    data_dir: str
    path: Path

    def shuffled(self, job_type: type[StreamJob], tables: str, *job_args) -> StreamJob:
        """Run the job with each table split into three out-of-order micro-batches."""
        streams = [
            stream_table(self.spark, self.data_dir, name, 1) for name in tables.split()
        ]
        return run_with_crash_recovery(job_type, self.path, streams, *job_args)

    def in_order(
        self, job_type: type[StreamJob], table: str, order: str, *job_args
    ) -> StreamJob:
        stream = replay(read_table(self.spark, self.data_dir, table), order, batches=5)
        return run_with_crash_recovery(job_type, self.path, [stream], *job_args)

    def expected(self, sql: str) -> pa.Table:
        return run_sql(sql, self.data_dir)


def sensor_ingest(trial: Trial):
    job = trial.shuffled(SensorIngest, "vehicle_messages")
    assert_rows_equal(job.result(), trial.expected(vehicles_sql.SENSOR_INGEST_STREAM))
    assert_rows_equal(
        job.quarantine().drop("received_at", "message_key"),
        trial.expected(REJECTED_MESSAGES_SQL),
    )


def media_ingest(trial: Trial):
    job = trial.shuffled(MediaIngest, "vehicle_messages")
    documents_sql = f"SELECT * EXCLUDE (body) FROM ({vehicles_sql.MEDIA_DOCUMENTS})"
    assert_rows_equal(job.result().drop("body"), trial.expected(documents_sql))
    assert_rows_equal(
        job.quarantine().drop("received_at", "message_key"),
        trial.expected(REJECTED_MESSAGES_SQL),
    )


def event_dedup(trial: Trial):
    job = trial.shuffled(EventDedup, "vehicle_messages")
    messages_sql = vehicles_sql.EVENT_MESSAGES
    events_sql = f"SELECT DISTINCT event_id, vehicle_id, ts FROM ({messages_sql})"
    quarantined_sql = f"SELECT message_id FROM vehicle_messages ANTI JOIN ({messages_sql}) USING (message_id)"
    assert_rows_equal(job.result().select(*job.EVENT), trial.expected(events_sql))
    assert_rows_equal(
        job.quarantine().select("message_id"), trial.expected(quarantined_sql)
    )


def sensor_features(trial: Trial):
    job = trial.shuffled(SensorFeatureStream, "sensor_points")
    assert_rows_equal(job.result(), trial.expected(features_sql.SENSOR_FEATURES))


def sensor_features_as_written(trial: Trial):
    retention_args = relative_time(hours=2) - NOW, "written_at"
    job = trial.in_order(
        SensorFeatureStream, "sensor_points", "written_at", *retention_args
    )
    assert_rows_equal(job.result(), trial.expected(features_sql.SENSOR_FEATURES))


def online_table(trial: Trial):
    job = trial.shuffled(OnlineStream, "sensor_points media_objects", NOW)
    job.publish(store := OnlineStore(trial.spark, str(trial.path / "published")))
    for online_df in (job.result(), store.read()):
        assert_rows_equal(online_df, trial.expected(serving_sql.MATERIALIZE_STREAM))


def risk_answers(trial: Trial):
    online_df = serving.materialize_incremental(trial.spark, trial.data_dir)
    job = trial.shuffled(RiskAnswers, "feature_requests", online_df)
    assert_rows_equal(job.result(), trial.expected(serving_sql.RISK_PREDICT_STREAM))
    assert job.result().count() + job.quarantine().count() == 700


def daily_means(trial: Trial):
    job = trial.shuffled(DailyMeanStream, "station_readings", "Asia/Seoul")
    assert_rows_equal(job.result(), trial.expected(stations_sql.DAILY_MEAN_STREAM))


def alert_states(trial: Trial):
    job = trial.shuffled(AlertStateStream, "metric_samples", NOW)
    assert_rows_equal(job.result(), trial.expected(monitoring_sql.ALERT_STATE_STREAM))


def alert_states_in_order(trial: Trial):
    job = trial.in_order(AlertStateStream, "metric_samples", "ts", NOW)
    assert_rows_equal(job.result(), trial.expected(monitoring_sql.ALERT_STATE_STREAM))


def notifications(trial: Trial):
    job = trial.shuffled(NotificationStream, "metric_samples", NOW)
    assert_rows_equal(job.result(), trial.expected(monitoring_sql.ALERT_NOTIFICATIONS))


def device_routing(trial: Trial):
    job = trial.shuffled(DeviceRouter, "device_records")
    assert_rows_equal(
        job.result().drop("topic"), trial.expected(devices_sql.DEVICE_ROUTE_STREAM)
    )
    assert job.result().count() + job.quarantine().count() == 900


def fan_out(trial: Trial):
    subscriptions_df = devices.subscription_current(trial.spark, trial.data_dir)
    job = trial.shuffled(SubscriptionFanOut, "device_records", subscriptions_df)
    assert_rows_equal(
        job.result().drop("topic"),
        trial.expected(devices_sql.SUBSCRIPTION_FANOUT_STREAM),
    )


def live_deliveries(trial: Trial):
    job = trial.shuffled(LiveDeliveries, "device_records subscription_log", Grid(2, 2))
    assert_rows_equal(
        job.result(), trial.expected(devices_sql.SUBSCRIPTION_DELIVERY_STREAM)
    )
    expected_counts = trial.expected(devices_sql.SUBSCRIPTION_DELIVERY_REPLAY).select(
        [0, 1, 2]
    )
    assert_rows_equal(
        job.result().groupBy("user_id", "device_id").count(), expected_counts
    )


RECOVERY_SCENARIOS = {
    scenario.__name__: scenario
    for scenario in (
        notifications,
        live_deliveries,
        alert_states,
        alert_states_in_order,
        online_table,
        sensor_features,
        sensor_features_as_written,
        sensor_ingest,
        media_ingest,
        event_dedup,
        risk_answers,
        daily_means,
        device_routing,
        fan_out,
    )
}


@pytest.fixture(scope="module")
def outcomes(request, run_ahead, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("trials")
    return run_ahead(
        request,
        lambda session, name: RECOVERY_SCENARIOS[name](
            Trial(session, awkward_dir, root / name)
        ),
    )


@pytest.mark.parametrize("name", RECOVERY_SCENARIOS)
def test_stream_matches_batch_result_after_crash_recovery(outcomes, name):
    outcomes[name].result()


def speed_points(written_at, *readings: tuple) -> list[tuple]:
    return [
        (vehicle_id, ts, "vehicle-sensors", "speed", speed, written_at)
        for vehicle_id, ts, speed in readings
    ]


def test_late_and_clock_skewed_points_update_evicted_windows(spark, tmp_path):
    input_file_counts = []

    class FileCountingStream(SensorFeatureStream):
        def missed_by(self, windows):
            input_file_counts.append(
                len((stored_df := super().missed_by(windows)).inputFiles())
            )
            return stored_df

    next_second = relative_time(seconds=1)
    future_ts = relative_time(days=14)
    batches = [
        speed_points(NOW, ("a", NOW, 10.0), ("fast", future_ts, 1.0)),
        speed_points(next_second, ("a", NOW, 10.0), ("a", next_second, 20.0)),
        *(
            speed_points(relative_time(days=n), ("b", relative_time(days=n), 7.0))
            for n in (1, 2, 3)
        ),
        speed_points(
            relative_time(days=9),
            ("a", next_second, 20.0),
            ("a", relative_time(seconds=2), 60.0),
        ),
        speed_points(future_ts, ("fast", relative_time(days=14, seconds=1), 3.0)),
    ]
    source = FileStreamInput(spark, tmp_path, "sensor_points")
    job = FileCountingStream(
        spark, str(tmp_path / "odd [name] 100%"), arrival="written_at"
    )
    query = job.start(source.stream, every="0 seconds")
    try:
        for batch in batches:
            source.send(batch)
            query.processAllAvailable()
    finally:
        query.stop()
    job.record_progress(query)
    expected = [("a", 30.0), ("fast", 2.0), *[("b", 7.0)] * 3]
    assert_rows_equal(job.result().select("vehicle_id", "avg_speed_10s"), expected)
    assert [bool(count) for count in input_file_counts] == [False] * 5 + [True] * 2
    state_metrics = [batch["stateOperators"][0] for batch in job.progress]
    assert [metrics["numRowsTotal"] for metrics in state_metrics] == [
        2,
        2,
        3,
        2,
        2,
        2,
        2,
    ]
    assert not any(metrics["numRowsDroppedByWatermark"] for metrics in state_metrics)


def test_batch_joins_stored_versions_only_when_windows_may_be_incomplete(
    spark, tmp_path
):
    plans = []

    class PlanRecordingStream(SensorFeatureStream):
        def append(self, batch_df, batch_id):
            plans.append(batch_df._jdf.queryExecution().optimizedPlan().toString())
            super().append(batch_df, batch_id)

    source = FileStreamInput(spark, tmp_path, "sensor_points")
    for i, written_at in enumerate(
        [NOW, relative_time(seconds=1), relative_time(days=9)]
    ):
        source.send(speed_points(written_at, ("a", relative_time(seconds=i), 10.0 * i)))
        (
            job := PlanRecordingStream(
                spark, str(tmp_path / "job"), arrival="written_at"
            )
        ).run(source.stream)
    assert_rows_equal(job.result().select("vehicle_id", "avg_speed_10s"), [("a", 10.0)])
    assert ["LeftSemi" in plan for plan in plans] == [False, False, True]
    assert [plan.count("InMemoryRelation") for plan in plans] == [0, 1, 2]


@pytest.mark.parametrize("begins_empty", [False, True])
def test_initial_windows_keep_null_keys_and_deduplicate_points(
    spark, tmp_path, begins_empty
):
    source = FileStreamInput(spark, tmp_path, "sensor_points")
    job = SensorFeatureStream(spark, str(tmp_path / "job"))
    if begins_empty:
        source.send([("a", NOW, "weather", "speed", 99.0, NOW)])
        assert job.run(source.stream).isEmpty()
    edge_cases = [
        ("a", NOW, 10.0),
        (None, NOW, 4.0),
        ("timeless", None, 5.0),
        ("silent", NOW, None),
    ]
    source.send(
        speed_points(
            NOW, *edge_cases, *edge_cases, ("a", relative_time(seconds=1), 40.0)
        )
    )
    features_df = job.run(source.stream).select(
        "vehicle_id", "avg_speed_10s", "sensor_missing_rate"
    )
    expected = [
        ("a", 25.0, 0.0),
        (None, 4.0, 0.0),
        ("timeless", 5.0, 0.0),
        ("silent", 0.0, 1.0),
    ]
    assert_rows_equal(features_df, expected)


def test_retry_is_deduplicated_years_later_after_restart(spark, tmp_path):
    event = json.dumps({"event_id": "e", "timestamp": "2020-01-01T00:00:00Z"})
    source = FileStreamInput(spark, tmp_path, "vehicle_messages")
    original_conf = spark.conf.getAll
    for attempt in range(2):
        source.send([(attempt, relative_time(days=1000 * attempt), None, event)])
        (job := EventDedup(spark, str(tmp_path / "odd [name] 100%"))).catch_up(
            source.stream
        )
        assert_rows_equal(job.result().select("message_id"), [(0,)])
        assert job.state_size().rows == 1
    assert spark.conf.getAll == original_conf


def test_small_replay_caps_state_partitions_at_default_parallelism(
    spark, tmp_path, small_dir, settings
):
    with settings({"spark.sql.shuffle.partitions": "2000"}):
        (job := EventDedup(spark, str(tmp_path))).sized_for(
            small_dir, "vehicle_messages"
        )
        job.catch_up(stream_table(spark, small_dir, "vehicle_messages"))
    num_partitions = job.progress[0]["stateOperators"][0]["numShufflePartitions"]
    assert num_partitions == spark.sparkContext.defaultParallelism


def test_fan_out_uses_salted_join_when_too_large_to_broadcast(
    spark, tmp_path, awkward_dir, many_partitions
):
    subscriptions_df = devices.subscription_current(spark, awkward_dir)
    job = SubscriptionFanOut(spark, str(tmp_path), subscriptions_df, Grid(3, 2))
    delivered_df = job.run(stream_table(spark, awkward_dir, "device_records")).drop(
        "topic"
    )
    assert_rows_equal(
        delivered_df, run_sql(devices_sql.SUBSCRIPTION_FANOUT_STREAM, awkward_dir)
    )


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), bytes_per_batch=1)
    for vehicle_id in "abc":
        readings_df = make_df(
            spark, READING_SCHEMA, [(vehicle_id, NOW, 1.0, None, None, None)]
        )
        publish_readings(readings_df.coalesce(1), topic.publish)
    job = PublishedReadingsConsumer(spark, str(tmp_path / "job"))
    assert job.result().isEmpty()
    assert job.run(topic.stream(spark)).count() == 3
    assert [batch["numInputRows"] for batch in job.progress] == [1, 1, 1]


@pytest.mark.parametrize("job_type", [SensorIngest, MediaIngest, EventDedup])
def test_ingests_messages_with_extreme_timestamps(spark, tmp_path, job_type):
    timestamps = [
        "0001-01-01T00:00:00+09:00",
        "1582-10-10T00:00:00",
        "1969-12-31T23:59:59.5Z",
    ]
    timestamps.append("9999-12-31T23:59:59-08:00")
    payload = {
        "event_id": "e",
        "sensor_data": {"speed": 1},
        "media_data": {"audio": {"a": 1}},
    }
    rows = [
        (n, NOW, None, json.dumps({**payload, "timestamp": ts}))
        for n, ts in enumerate(timestamps)
    ]
    make_df(spark, "vehicle_messages", rows).write.parquet(
        f"{tmp_path}/vehicle_messages.parquet"
    )
    stream = stream_table(spark, str(tmp_path), "vehicle_messages", files_per_batch=3)
    stored_df = job_type(spark, str(tmp_path / "job")).run(stream)
    assert_rows_equal(
        stored_df.select("message_id"), [(n,) for n in range(len(timestamps))]
    )
