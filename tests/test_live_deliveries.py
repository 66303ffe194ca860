"""Tests for streaming message delivery with changing subscriptions."""

from __future__ import annotations

from random import Random

import pytest

from kerbstone.devices.grid import MIN_BUCKETS, Grid
from kerbstone.streaming import delivery_tasks
from kerbstone.streaming.delivery_tasks import DeliveryProcessor, SubscriptionTracker
from kerbstone.streaming.devices import LiveDeliveries
from kerbstone.streaming.keyed_state import DAY, FOREVER, HOUR
from tests.stream_support import (
    FileStreamInput,
    ProcessorHarness,
    materialize_changelog,
)
from tests.support import NOW, assert_rows_equal, make_df, relative_time

PUMP = "aa_00_00_00_00_01"
FAN = "bb_00_00_00_00_02"


def make_record(record_id: int, device: str, minute: float) -> tuple:
    return (
        record_id,
        relative_time(minutes=minute),
        f"plant-1-1-{device}-level",
        None,
        "1",
    )


@pytest.mark.parametrize("seed", range(25))
def test_deliveries_match_replay_for_any_arrival_order(monkeypatch, seed):
    monkeypatch.setattr(delivery_tasks, "ROWS_AT_ONCE", 3)
    rng = Random(seed)
    timestamps = [step * 7 * HOUR for step in range(-3, 12)]
    entries = [
        (
            rng.choice("uv"),
            rng.choice(timestamps),
            entry_id,
            rng.choice(["", "a", "b", "ab"]),
        )
        for entry_id in range(20)
    ]
    messages = [
        (rng.choice("ab"), rng.choice(timestamps), record_id) for record_id in range(30)
    ]
    expected = []
    for device, ts, record_id in messages:
        for user in "uv":
            latest_entry = max(
                (e for e in entries if e[0] == user and e[1] <= ts), default=None
            )
            if latest_entry and device in latest_entry[3]:
                expected.append(
                    (record_id, user, device, "name", ts, latest_entry[1], "{}")
                )

    tracker = ProcessorHarness(SubscriptionTracker(list("abcde")))
    processor = ProcessorHarness(DeliveryProcessor(DAY))
    events = rng.sample(entries + messages, 50)
    changelog = []
    for batch in (events[start : start + 7] for start in range(0, 50, 5)):
        rows = [
            (m[0], (*m[1:], "name", "{}", None, 0, 0)) for m in batch if len(m) == 3
        ]
        for user in {row[0] for row in batch if len(row) == 4}:
            user_entries = [row[1:] for row in batch if row[0] == user]
            for _, devices, start_ts, *end_times in tracker.feed((user,), user_entries):
                rows += [
                    (device, (start_ts, 0, None, None, user, *end_times))
                    for device in devices
                ]
        for device in {device for device, _ in rows}:
            changelog += processor.feed(
                (device,), [row for key, row in rows if key == device]
            )
    assert materialize_changelog(changelog) == sorted(expected)


def test_on_time_rows_do_not_fetch_old_messages_or_ended_subscriptions():
    processor = ProcessorHarness(DeliveryProcessor(HOUR))
    old_rows = [(n * DAY, n, "name", "{}", None, 0, 0) for n in range(9)]
    old_rows += [
        (n * DAY, 0, None, None, "u", n * DAY, n * DAY + HOUR) for n in range(9)
    ]
    assert len(processor.feed(("a",), old_rows)) == 9
    now = 10 * DAY
    on_time_rows = [
        (now, 9, "name", "{}", None, 0, 0),
        (now, 0, None, None, "u", now, FOREVER),
    ]
    assert len(processor.feed(("a",), on_time_rows)) == 1
    assert processor.fetched == ["messages", "ends"]


def test_running_job_applies_subscription_changes_and_retracts_on_late_events(
    spark, tmp_path
):
    records, log = (
        FileStreamInput(spark, tmp_path, name)
        for name in ("device_records", "subscription_log")
    )
    job = LiveDeliveries(spark, str(tmp_path / "job"), Grid(busy={PUMP: 8}))
    large_id = 2**62 + 1
    query = job.start(job.combine(records.stream, log.stream), every="0 seconds")
    try:
        for source, rows, expected_ids in (
            (log, [(1, relative_time(minutes=1), "ana", "subscribe", f"[{PUMP}]")], []),
            (
                records,
                [
                    make_record(0, PUMP, 0),
                    make_record(large_id, PUMP, 1),
                    make_record(2, FAN, 2),
                ],
                [large_id],
            ),
            (log, [(2, relative_time(minutes=3), "ana", "subscribe", FAN)], [large_id]),
            (
                records,
                [
                    make_record(3, PUMP, 3),
                    make_record(4, FAN, 6),
                    make_record(5, PUMP, 2),
                ],
                [large_id, 4, 5],
            ),
            (
                log,
                [(3, relative_time(minutes=5), "ana", "disconnect", None)],
                [large_id, 5],
            ),
        ):
            source.send(rows)
            query.processAllAvailable()
            actual_df = job.result().filter("user_id = 'ana'").select("record_id")
            assert_rows_equal(actual_df, [(record_id,) for record_id in expected_ids])
    finally:
        query.stop()
    assert LiveDeliveries(spark, job.path).grid == job.grid
    changelog = []
    changelog_writer = job.changes().writeStream.trigger(availableNow=True)
    changelog_writer.foreachBatch(
        lambda batch_df, _: changelog.extend(batch_df.collect())
    )
    changelog_writer.start().awaitTermination()
    assert [row.record_id for row in changelog if row.delta < 0] == [4]


def test_shared_state_buckets_isolate_deliveries_by_user_and_device(spark, tmp_path):
    records, log = (
        FileStreamInput(spark, tmp_path, name)
        for name in ("device_records", "subscription_log")
    )
    subscriptions = [
        (n, f"user {n}", f"aa_00_00_00_{n // 100:02}_{n % 100:02}") for n in range(4000)
    ]
    job = LiveDeliveries(spark, str(tmp_path / "job"))
    log.send(
        [
            (n, relative_time(minutes=1), user, "subscribe", device)
            for n, user, device in subscriptions
        ]
    )
    records.send([make_record(n, device, 3) for n, _, device in subscriptions])
    job.catch_up(job.combine(records.stream, log.stream))
    log.send(
        [
            (4000 + n, relative_time(minutes=2), user, "disconnect", None)
            for n, user, _ in subscriptions[::2]
        ]
    )
    records.send([make_record(4000 + n, device, 1) for n, _, device in subscriptions])
    deliveries_df = job.run(job.combine(records.stream, log.stream))
    expected = subscriptions[1::2] + [
        (4000 + n, user, device) for n, user, device in subscriptions
    ]
    assert_rows_equal(
        deliveries_df.select("record_id", "user_id", "device_id"), expected
    )
    assert 0 < job.state_size().rows < len(subscriptions)


def test_on_time_entry_does_not_fetch_ended_entries_in_its_bucket():
    tracker = ProcessorHarness(SubscriptionTracker(list("abcde")))
    assert len(tracker.feed((0,), [("u", n * DAY, n, "a") for n in range(9)])) == 9
    now = 10 * DAY
    assert tracker.feed((0,), [("u", now, 9, ""), ("v", now, 10, "b")]) == [
        ("u", "a", 8 * DAY, FOREVER, now),
        ("v", "b", now, now, FOREVER),
    ]
    assert tracker.fetched == ["entries", f"entries@{FOREVER // DAY}"]


def test_bucket_count_scales_with_backlog(spark, monkeypatch):
    records_df = make_df(
        spark, "device_records", [make_record(n, PUMP, 0) for n in range(900)]
    )
    log_df = make_df(spark, "subscription_log", [])
    assert Grid.fitted(records_df, log_df).buckets == MIN_BUCKETS
    monkeypatch.setattr("kerbstone.devices.grid.BUCKET_ROWS", 2)
    assert Grid.fitted(records_df, log_df).buckets == 450


def test_fitted_grid_salts_hot_device_across_partitions(spark, many_partitions):
    rows = [make_record(n, PUMP if n % 10 else FAN, 0) for n in range(9000)]
    subscriptions = [(n, NOW, f"user {n}", "subscribe", FAN) for n in range(1500)]
    records_df = make_df(spark, "device_records", rows)
    grid = Grid.fitted(records_df, make_df(spark, "subscription_log", subscriptions))
    assert (grid.busy, grid.popular) == ({PUMP: 9}, {FAN: 2})
    salted_df = grid.of_messages(
        records_df.selectExpr("record_id", f"'{PUMP}' AS device_id")
    )
    partitioned_df = salted_df.repartition(
        "device_id", "message_share", "watcher_share"
    )
    assert partitioned_df.selectExpr("spark_partition_id()").distinct().count() > 3
    with pytest.raises(ValueError):
        Grid(busy={PUMP: 0})
