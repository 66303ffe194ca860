"""Stateful processors for the alert streams, keyed by signal and target or by alert group.

They apply the definitions in `kerbstone.monitoring` to a single key from a given start time.
"""

from __future__ import annotations

import sys
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from kerbstone.streaming.keyed_state import (
    DAY,
    FOREVER,
    HOUR,
    MINUTE,
    EventTimeProcessor,
    split_due,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# `series` distinguishes a host's per-core counters, or a resource's free amount and total size.
SAMPLE_DTYPE = np.dtype([("at", "i8"), ("series", "i8"), ("value", "f8")])
AMOUNT, SIZE = 0, 1

COMPARISONS = {">": np.greater, "<": np.less, "=": np.equal}
# Alert states, indexed as STATES[active][breached].
STATES = (("Normal", "Pending"), ("Recovering", "Firing"))

# Windows cover start < at <= end. A signal is a (validity mask, values) pair over those windows.
Windows = tuple[np.ndarray, np.ndarray]
Signal = tuple[np.ndarray, np.ndarray]


def latest_value(samples: np.ndarray, windows: Windows) -> Signal:
    """Return the latest sample value in each window."""
    start_idx, stop_idx = np.searchsorted(samples["at"], windows, "right")
    return start_idx < stop_idx, np.append(np.nan, samples["value"])[stop_idx]


def used_percent(samples: np.ndarray, windows: Windows) -> Signal:
    """Compute percent usage per window from a resource's latest free amount and total size."""
    has_free, free = latest_value(samples[samples["series"] == AMOUNT], windows)
    has_size, size = latest_value(samples[samples["series"] == SIZE], windows)
    return has_free & has_size & (size > 0), 100 * (1 - free / size)


def busy_percent(samples: np.ndarray, windows: Windows) -> Signal:
    """Compute percent CPU usage from per-core idle counters; a decrease counts as a reset to 0."""
    core_counts, idle_rate_sum = np.zeros((2, len(windows[0])))
    for series in np.unique(samples["series"]):
        core_samples = samples[samples["series"] == series]
        timestamps = core_samples["at"]
        counter = core_samples["value"]
        start_idx, stop_idx = np.searchsorted(timestamps, windows, "right")
        has_rate = stop_idx - start_idx >= 2
        bounds = np.column_stack((start_idx, stop_idx - 1))[has_rate]
        deltas = np.append(
            np.where(np.diff(counter) < 0, counter[1:], np.diff(counter)), 0
        )
        idle_rate_sum[has_rate] += np.add.reduceat(deltas, bounds.ravel())[::2] / (
            np.diff(timestamps[bounds])[:, 0] / 1e6
        )
        core_counts += has_rate
    return core_counts > 0, 100 * (1 - idle_rate_sum / core_counts)


def forecast(samples: np.ndarray, windows: Windows, horizon: int) -> Signal:
    """Extrapolate each window's least-squares linear fit to `horizon` past the window end.

    The prefix sums use arbitrary-precision integers. They are exact, so the forecast doesn't depend
    on where a replay started.
    """
    ratios = [value.as_integer_ratio() for value in samples["value"].tolist()]
    scale = max(denom for _, denom in ratios)
    y = np.array([numer * (scale // denom) for numer, denom in ratios], object)
    x = samples["at"].astype(object)
    prefix_sums = np.insert(
        np.cumsum([np.ones_like(x), x, y, x * x, x * y], axis=1), 0, 0, axis=1
    )
    start_idx, stop_idx = np.searchsorted(samples["at"], windows, "right")
    n, sum_x, sum_y, sum_xx, sum_xy = (
        prefix_sums[:, stop_idx] - prefix_sums[:, start_idx]
    )
    scaled_variance = n * sum_xx - sum_x * sum_x
    scaled_offset = n * (windows[1] + horizon).astype(object) - sum_x
    numerator = sum_y * scaled_variance + (n * sum_xy - sum_x * sum_y) * scaled_offset
    denominator = np.maximum(n * scaled_variance * scale, 1)
    max_numerator = denominator * int(sys.float_info.max)
    return scaled_variance > 0, (
        np.clip(numerator, -max_numerator, max_numerator) / denominator
    ).astype(float)


def get_evaluation_minutes(timestamps: np.ndarray, lookback: int) -> np.ndarray:
    """Return the minute boundaries whose lookback window contains a timestamp, skipping gaps."""
    first_minutes = np.unique(-(-timestamps // MINUTE))
    counts = np.minimum(
        np.diff(first_minutes, append=FOREVER // MINUTE), lookback // MINUTE
    )
    offsets = np.repeat(first_minutes - (np.cumsum(counts) - counts), counts)
    return (offsets + np.arange(len(offsets))) * MINUTE


def iter_state_transitions(
    evaluations: Iterable[tuple[int, bool]],
    rule: Mapping,
    last_transition: tuple | None,
) -> Iterator[tuple[int, str, str]]:
    """Yield an alert's state transitions; `last_transition` is the only history required."""
    since, _, state = last_transition or (0, None, "Normal")
    active = state in STATES[True]
    was_breached = state in ("Pending", "Firing")
    delays = rule["keep_minutes"] * MINUTE, rule["pending_minutes"] * MINUTE
    for ts, breached in evaluations:
        if breached != was_breached:
            since, was_breached = ts, breached
        if ts - since >= delays[breached]:
            active = breached
        if STATES[active][breached] != state:
            yield ts, state, STATES[active][breached]
            state = STATES[active][breached]


@dataclass
class AlertTracker(EventTimeProcessor):
    """Evaluates a signal's rules against one target's samples and emits state transitions.

    `signals` maps each signal to its lookback and function; `rules` maps it to its rule configs.
    """

    signals: Mapping[str, tuple]
    rules: Mapping[str, Sequence[Mapping]]
    columns: Sequence[str]

    def absorb(self, key: tuple, rows: Iterator[tuple]) -> int | None:
        new_samples = self.timeline("samples", HOUR).change(rows)
        return new_samples[0][0] if new_samples else None

    def replay(self, key: tuple, start: int, watermark: int) -> tuple[list[tuple], int]:
        signal, *target = key
        lookback, compute_signal = self.signals[signal]
        samples = np.array(
            self.timeline("samples", HOUR).between(start - lookback), SAMPLE_DTYPE
        )
        eval_times = get_evaluation_minutes(samples["at"], lookback)
        eval_times = eval_times[eval_times >= start]
        with np.errstate(all="ignore"):
            has_value, values = compute_signal(
                samples, (eval_times - lookback, eval_times)
            )
            # Spark orders NaN above every number.
            rounded = np.nan_to_num(np.round(values[has_value], 6), nan=np.inf)
        # Spark's watermark lags by one micro-batch, so advance to this target's latest sample.
        watermark = max(watermark, int(samples["at"][-1]))
        changelog, next_due = [], FOREVER
        for rule in self.rules[signal]:
            history = self.timeline(f"changes of {rule['rule']}", DAY)
            breached = COMPARISONS[rule["comparison"]](rounded, rule["threshold"])
            evaluations = zip(
                eval_times[has_value].tolist(), breached.tolist(), strict=True
            )
            due, rule_next_due = split_due(
                iter_state_transitions(evaluations, rule, history.last_before(start)),
                watermark,
            )
            alert_labels = rule["rule"], *target, rule["severity"]
            changelog += [
                (*alert_labels, *change) for change in history.revise(start, due)
            ]
            next_due = min(next_due, rule_next_due)
        return changelog, next_due


@dataclass
class GroupNotifier(EventTimeProcessor):
    """Generates notifications from an alert group's firing and resolution events.

    Events are stored only as per-minute counts, regardless of the number of alerts in the group.
    """

    wait: int
    interval: int
    reminder: int
    columns: Sequence[str]

    def absorb(self, key: tuple, rows: Iterator[tuple]) -> int | None:
        fired = Counter()
        resolved = Counter()
        events = self.timeline("events", DAY)

        def accumulate_counts(event_rows: Iterable[tuple]) -> None:
            for ts, firings, resolutions in event_rows:
                fired[ts] += firings
                resolved[ts] += resolutions

        accumulate_counts(rows)
        accumulate_counts(existing_events := events.between(min(fired), max(fired)))
        totals = ((ts, fired[ts], resolved[ts]) for ts in fired)
        events.change((total for total in totals if any(total[1:])), existing_events)
        return min(fired)

    def replay(self, key: tuple, start: int, watermark: int) -> tuple[list[tuple], int]:
        history = self.timeline("notifications", DAY)
        sent_at, firing_count, *_ = history.last_before(start) or (-FOREVER, 0)
        pending_events = deque(self.timeline("events", DAY).between(sent_at + 1))
        due, next_due = split_due(
            self._schedule(pending_events, sent_at, firing_count), watermark
        )
        return [
            (*key, *change) for change in history.revise(sent_at + 1, due)
        ], next_due

    def _schedule(
        self, pending_events: deque, sent_at: int, firing_count: int
    ) -> Iterator[tuple]:
        """Yield the notifications after `sent_at`, continuing as long as any alert is firing."""
        while pending_events or firing_count:
            next_event_at = pending_events[0][0] if pending_events else FOREVER
            if firing_count:
                next_check = next_event_at + (sent_at - next_event_at) % self.interval
                sent_at = min(next_check, sent_at + self.reminder)
            else:
                sent_at = next_event_at + self.wait
            new_count = resolved_count = 0
            while pending_events and pending_events[0][0] <= sent_at:
                _, firings, resolutions = pending_events.popleft()
                new_count = new_count + firings
                resolved_count = resolved_count + resolutions
            firing_count += new_count - resolved_count
            yield sent_at, firing_count, new_count, resolved_count
