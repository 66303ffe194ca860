"""Stateful processors for live subscriptions: one keyed by user bucket, one by device bucket.

A subscription is valid from its log entry, `since`, until the user's next entry. Every change is
expressed as an update of its end time from `was_until` to `until`; a nonexistent subscription is
an empty interval.

Both processors read the trailing input columns, which identify each row's user or device. Any
grouping key therefore works, as long as it co-locates the rows of a user or of a device shard.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import TimerValues

from kerbstone.streaming.keyed_state import (
    DAY,
    FOREVER,
    ROWS_AT_ONCE,
    TimelineProcessor,
    iter_row_tuples,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class SubscriptionTracker(TimelineProcessor):
    """Converts log entries of (user, time, id, device list) into subscription changes.

    Entries are indexed by end time, so a new entry only reads those that have not ended before it.
    """

    columns: Sequence[str]

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        incoming = set(iter_row_tuples(rows, skip=-4))
        entries = self.timeline("entries", DAY)
        start = min(ts for _, ts, _, _ in incoming)
        old_ends = {row[1:]: row[0] for row in entries.between(start)}
        new_ends = _get_end_times(incoming.union(old_ends))
        changed = {
            entry: until
            for entry, until in new_ends.items()
            if until != old_ends.get(entry)
        }
        entries.change(
            [(until, *entry) for entry, until in changed.items()],
            [(old_ends[entry], *entry) for entry in changed if entry in old_ends],
        )
        return self.frames(
            (entry[0], entry[3], entry[1], was_until, until)
            for entry, until in changed.items()
            if entry[3] and until != (was_until := old_ends.get(entry, entry[1]))
        )


@dataclass
class DeliveryProcessor(TimelineProcessor):
    """Joins device messages to subscriptions, regardless of which arrives first.

    A message is only checked against subscriptions that end after it, and a subscription change
    only against messages between its old and new end times. Messages are stored in state entries
    that each cover `block` microseconds.
    """

    block: int

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        incoming, changes = [], []
        for (
            device,
            ts,
            record_id,
            name,
            payload,
            user,
            was_until,
            until,
        ) in iter_row_tuples(rows, skip=-8):
            if isinstance(user, str):
                changes.append((was_until, until, (ts, user, device)))
            else:
                incoming.append((ts, device, record_id, name, payload))
        messages = self.timeline("messages", self.block)
        subscriptions = self.timeline("ends", DAY)
        if changes:
            subscriptions.change(
                [(until, *sub) for _, until, sub in changes if until > sub[0]],
                [(until, *sub) for until, _, sub in changes if until > sub[0]],
            )
            intervals = [
                (old, new, *sub, 1) if old < new else (new, old, *sub, -1)
                for old, new, sub in changes
            ]
            starts, stops, *_ = zip(*intervals, strict=True)
            yield from _iter_delivery_batches(
                messages.between(min(starts), max(stops)), intervals
            )
        if new_messages := messages.change(incoming):
            candidates = subscriptions.between(new_messages[0][0])
            intervals = [
                (since, until, since, *watcher, 1)
                for until, since, *watcher in candidates
            ]
            yield from _iter_delivery_batches(new_messages, intervals)


def _get_end_times(entries: Iterable[tuple]) -> dict[tuple, int]:
    return {
        entry: next_entry[1] if next_entry[0] == entry[0] else FOREVER
        for entry, next_entry in pairwise([*sorted(entries), (None,)])
    }


def _iter_delivery_batches(
    messages: Sequence[tuple], intervals: Sequence[tuple]
) -> Iterator[pd.DataFrame]:
    """Range-join messages to (start, stop, since, user, device, delta) intervals, yielding batches.

    `messages` must be sorted by time.
    """
    if not messages or not intervals:
        return
    messages = sorted(messages, key=itemgetter(1))
    keys = list(map(itemgetter(1, 0), messages))
    start_idx, stop_idx = (
        np.array([bisect_left(keys, (row[4], row[bound])) for row in intervals])
        for bound in (0, 1)
    )
    ts, device_id, record_id, name, payload = np.array(messages, object).T
    _, _, since, user_id, _, delta = np.array(intervals, object).T
    cum_counts = np.cumsum(stop_idx - start_idx)
    for offset in range(0, cum_counts[-1], ROWS_AT_ONCE):
        output_idx = np.arange(offset, min(offset + ROWS_AT_ONCE, cum_counts[-1]))
        interval_idx = np.searchsorted(cum_counts, output_idx, "right")
        message_idx = stop_idx[interval_idx] - (cum_counts[interval_idx] - output_idx)
        yield pd.DataFrame(
            {
                "record_id": record_id[message_idx],
                "user_id": user_id[interval_idx],
                "device_id": device_id[message_idx],
                "name": name[message_idx],
                "at": ts[message_idx],
                "since": since[interval_idx],
                "payload": payload[message_idx],
                "delta": delta[interval_idx],
            }
        )
