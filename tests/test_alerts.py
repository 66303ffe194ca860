"""Test alert messages and counter rates against reference results."""

from __future__ import annotations

import time

import pytest
from kerbstone.monitoring import signals
from kerbstone.plans import monitoring, monitoring_sql
from tests.support import assert_rows_equal, make_df, relative_time, run_sql

EVALUATION_SCHEMA = (
    "rule string, instance string, hostname string, mountpoint string, eval_ts timestamp,"
    " breached boolean"
)


def test_messages_identify_the_alerts_in_each_notification(spark, awkward_dir):
    actual = monitoring.alert_messages(spark, awkward_dir).toArrow()
    expected = run_sql(monitoring_sql.ALERTS_PER_NOTIFICATION, awkward_dir)
    assert_rows_equal(actual.drop_columns(["summary", "description"]), expected)
    for row in actual.to_pylist():
        assert row["description"].startswith(
            f"{row['hostname'] or ''} / {row['instance']} "
        )
        assert (row["mountpoint"] or "") in row["description"]


def test_rate_handles_counter_reset_across_hour_boundary(spark):
    labels = ("node_cpu_seconds_total", "job", "host", None, "0", "idle", None, None)
    counter_values = {-300: 1.0, -60: 100.0, -30: 130.0, 0: 15.0}
    rows = [
        (*labels, relative_time(seconds=offset), value)
        for offset, value in counter_values.items()
    ]
    samples_df = make_df(spark, "metric_samples", rows)
    rates_df = signals.compute_counter_rates(samples_df.union(samples_df)).select(
        "eval_ts", "samples", "rate"
    )
    assert_rows_equal(
        rates_df,
        [
            (relative_time(minutes=-1), 2, 99 / 240),
            *((relative_time(minutes=minute), 3, 45 / 60) for minute in range(4)),
            (relative_time(minutes=4), 2, 15 / 30),
        ],
    )
