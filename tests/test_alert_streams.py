"""Tests for streaming alert state and notifications built on keyed state and timers."""

from __future__ import annotations
from functools import partial

import numpy as np
import pytest

from kerbstone.functions.times import micros
from kerbstone.streaming import alert_tasks
from kerbstone.streaming.alert_tasks import SAMPLE_DTYPE
from kerbstone.streaming.alerts import NotificationStream
from kerbstone.streaming.keyed_state import DAY, HOUR, MINUTE
from tests.stream_support import FileStreamInput
from tests.support import NOW, assert_rows_equal, relative_time

CHANGE_COLUMNS = ["rule", "host", "severity", "at", "from_state", "to_state", "delta"]


def summarize_changes(changes: list[tuple]) -> list[tuple]:
    return [
        (timestamp // MINUTE, state, delta)
        for *_, timestamp, _, state, delta in changes
    ]


def test_forecast_is_exact_for_small_trend_on_large_value():
    start = micros(NOW)
    decreasing_samples = [(start + n * MINUTE, 0, 2.0**52 - n / 2) for n in range(400)]
    zero_samples = [(start + DAY + n * MINUTE, 0, 0.0) for n in range(3)]
    window_ends = np.array([start, start + 399 * MINUTE, start + DAY + HOUR])
    samples = np.array(decreasing_samples + zero_samples, SAMPLE_DTYPE)
    has_forecast, values = alert_tasks.forecast(
        samples, (window_ends - 6 * HOUR, window_ends), DAY
    )
    assert has_forecast.tolist() == [False, True, True]
    assert values[1:].tolist() == [2.0**52 - (399 + 1440) / 2, 0.0]


def test_notification_timers_fire_for_idle_host_and_survive_restart(spark, tmp_path):
    def make_up_rows(host: str, value: float, **offset: float) -> list[tuple]:
        return [
            (
                "up",
                "ubuntu-node",
                host,
                host,
                *[None] * 4,
                relative_time(**offset),
                value,
            )
        ]

    def read_changelog(job: NotificationStream):
        return job.stored().select("sent_at", "firing_count", "resolved_count", "delta")

    source = FileStreamInput(spark, tmp_path, "metric_samples")
    make_job = partial(
        NotificationStream, spark, str(tmp_path / "job"), relative_time(minutes=481.5)
    )
    first, reminder, last = (
        (relative_time(minutes=1.5 + 240 * n), 1, 0, 1) for n in range(3)
    )
    query = (job := make_job()).start(source.stream, every="0 seconds")
    try:
        for samples, expected in (
            (
                make_up_rows("silent", 0, minutes=0)
                + make_up_rows("other", 1, minutes=1.4),
                [],
            ),
            (make_up_rows("other", 1, minutes=1.5), [first]),
            (make_up_rows("other", 1, hours=5), [first, reminder]),
        ):
            source.send(samples)
            query.processAllAvailable()
            assert_rows_equal(read_changelog(job), expected)
    finally:
        query.stop()

    query = (job := make_job()).start(source.stream, every="0 seconds")
    try:
        source.send(make_up_rows("fast", 1, days=14))
        query.processAllAvailable()
        assert_rows_equal(read_changelog(job), [first, reminder, last])
        source.send(
            make_up_rows("silent", 1, minutes=300)
            + make_up_rows("silent", 1, minutes=305)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    resolved = (relative_time(minutes=306.5), 0, 1, 1)
    assert_rows_equal(
        read_changelog(job), [first, reminder, last, (*last[:3], -1), resolved]
    )
    assert_rows_equal(
        job.result().select("sent_at"), [row[:1] for row in (first, reminder, resolved)]
    )
