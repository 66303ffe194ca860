"""Compute alert states and notifications from streaming metrics using keyed state and timers.

Samples and state transitions are kept in Spark's state store, keyed by signal and target (host or
file system). An on-time sample is evaluated against a single lookback window; a late sample replays
only its own key, starting from its event time. Persisted output is never read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbstone.functions.times import MINUTE, micros
from kerbstone.monitoring import signals
from kerbstone.monitoring.notifications import Policy
from kerbstone.monitoring.rules import ALERT, RULES, AlertRule
from kerbstone.monitoring.signals import (
    CPU_COUNTER,
    GAUGES,
    HOST_KEYS,
    SERIES_KEYS,
    TARGET_KEYS,
)
from kerbstone.monitoring.states import ACTIVE, CHANGE_SCHEMA
from kerbstone.operators.latest import latest_per_key
from kerbstone.streaming import alert_tasks
from kerbstone.streaming.alert_tasks import AMOUNT, SIZE, AlertTracker, GroupNotifier
from kerbstone.streaming.changelog import END_OF_TIME, ClockedJob

_LOOK_BACK = micros(signals.LOOKBACK_MINUTES * MINUTE)
_FORECAST = partial(alert_tasks.forecast, horizon=micros(signals.TREND_HORIZON))
_SIGNALS = {
    "up": (_LOOK_BACK, alert_tasks.latest_value),
    "cpu_busy": (_LOOK_BACK, alert_tasks.busy_percent),
    "memory_used": (_LOOK_BACK, alert_tasks.used_percent),
    "disk_used": (_LOOK_BACK, alert_tasks.used_percent),
    "disk_forecast": (micros(signals.TREND_WINDOW), _FORECAST),
}

# Each mapping is (source metric, signal, series ID within that signal).
_SERIES_HASH_EXPR = f"xxhash64(to_json(struct({', '.join(SERIES_KEYS)})))"
_METRIC_SIGNAL_MAPPINGS = (
    (GAUGES["up"], "up", AMOUNT),
    (CPU_COUNTER, "cpu_busy", _SERIES_HASH_EXPR),
    (GAUGES["memory_available"], "memory_used", AMOUNT),
    (GAUGES["memory_size"], "memory_used", SIZE),
    (GAUGES["disk_available"], "disk_used", AMOUNT),
    (GAUGES["disk_size"], "disk_used", SIZE),
    (GAUGES["disk_available"], "disk_forecast", _SERIES_HASH_EXPR),
)

_COUNTS_SCHEMA = "firing_count bigint, new_count bigint, resolved_count bigint"


def track_alerts(samples: DataFrame, rules: Sequence[AlertRule] = RULES) -> DataFrame:
    """Build a changelog of alert state transitions from watermarked, monitored samples."""
    rules_by_signal: dict[str, list[dict]] = {}
    for rule in rules:
        rules_by_signal.setdefault(rule.signal, []).append(asdict(rule))
    if not rules_by_signal:
        raise ValueError("there is no rule to track")
    signal_exprs = ", ".join(
        f"if(metric = '{metric}', struct('{signal}' AS signal, bigint({series}) AS series), NULL)"
        for metric, signal, series in _METRIC_SIGNAL_MAPPINGS
        if signal in rules_by_signal
    )
    schema = StructType.fromDDL(
        f"{_label_schema([*ALERT, 'severity'])}, at bigint, from_state string, to_state string, delta int"
    )
    return (
        samples.where(f"metric <> '{CPU_COUNTER}' OR mode = 'idle'")
        .selectExpr("*", f"inline(array({signal_exprs}))")
        .where("signal IS NOT NULL")
        .selectExpr(
            "signal",
            *HOST_KEYS,
            "if(startswith(signal, 'disk'), mountpoint, NULL) AS mountpoint",
            "unix_micros(ts) AS at",
            "series",
            "value",
        )
        .groupBy("signal", *TARGET_KEYS)
        .transformWithStateInPandas(
            AlertTracker(_SIGNALS, rules_by_signal, schema.names),
            schema,
            "append",
            "eventTime",
        )
    )


def notify_groups(changelog: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Build a changelog of grouped notifications from the output of `track_alerts`."""
    schema = StructType.fromDDL(
        f"{_label_schema(policy.group_by)}, at bigint, {_COUNTS_SCHEMA}, delta int"
    )
    durations_micros = map(micros, (policy.wait, policy.interval, policy.reminder))
    return (
        changelog.where(f"(from_state {ACTIVE}) <> (to_state {ACTIVE})")
        .selectExpr(
            *policy.group_by,
            "at",
            f"if(to_state {ACTIVE}, delta, 0) AS fired",
            f"if(to_state {ACTIVE}, 0, delta) AS resolved",
        )
        .groupBy(*policy.group_by)
        .transformWithStateInPandas(
            GroupNotifier(*durations_micros, schema.names),
            schema,
            "append",
            "eventTime",
        )
    )


class AlertStateStream(ClockedJob):
    """Streaming job that records the state history of every alert.

    A signal stays defined for one lookback window after its last sample. Transitions in that
    period are written when the watermark reaches them, or when the input ends.
    """

    schema = f"{CHANGE_SCHEMA}, delta int"
    find_by = ["instance"]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        now: datetime | None = None,
        rules: Sequence[AlertRule] = RULES,
    ):
        super().__init__(spark, path, now)
        self.rules = rules

    def prepare(self, stream: DataFrame) -> DataFrame:
        changelog = track_alerts(
            self.with_clock(signals.filter_monitored_samples(stream), "ts"), self.rules
        )
        return changelog.selectExpr("*", "timestamp_micros(at) AS changed_at")

    def end_of_input(self) -> datetime:
        return END_OF_TIME

    def current_states(self) -> DataFrame:
        """Return the latest transition for each alert that has ever left the Normal state."""
        return latest_per_key(self.result(), ALERT, ["changed_at"])


class NotificationStream(ClockedJob):
    """Streaming job that writes grouped notifications when due, even if hosts stop reporting."""

    find_by = ["hostname"]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        now: datetime | None = None,
        rules: Sequence[AlertRule] = RULES,
        policy: Policy = Policy(),
    ):
        super().__init__(spark, path, now)
        self.rules = rules
        self.policy = policy
        self.schema = f"{_label_schema(policy.group_by)}, sent_at timestamp, {_COUNTS_SCHEMA}, delta int"

    def prepare(self, stream: DataFrame) -> DataFrame:
        changelog = track_alerts(
            self.with_clock(signals.filter_monitored_samples(stream), "ts"), self.rules
        )
        return notify_groups(changelog, self.policy).selectExpr(
            "*", "timestamp_micros(at) sent_at"
        )


def _label_schema(labels: Sequence[str]) -> str:
    return ", ".join(f"{label} string" for label in labels)
