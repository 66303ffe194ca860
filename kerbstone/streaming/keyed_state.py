"""Executor-side helpers for stateful processors: per-key history in the state store, and timers.

Processors output a changelog. A row with `delta` 1 inserts a result, and the same row with -1
retracts it, which lets late data correct earlier output. All times are epoch microseconds.
"""

from __future__ import annotations

import json
import sys
from abc import abstractmethod
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    MapState,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR
FOREVER = 2**63 - 1
ROWS_AT_ONCE = 50_000


class Timeline:
    """A set of rows for one key, stored as one state entry per `block` microseconds.

    Rows are tuples that start with a timestamp. On-time input only accesses the latest entries,
    regardless of how long the history is.
    """

    def __init__(self, state: MapState, name: str, block: int):
        self.state = state
        self.name = name
        self.block = block
        self.numbers: list[int] = self._fetch(name)
        self.fetched: dict[int, list[tuple]] = {}

    def between(self, start: int, stop: int = FOREVER) -> list[tuple]:
        """Return the rows from `start` to `stop` inclusive, in sorted order."""
        start_idx = bisect_left(self.numbers, start // self.block)
        block_ids = self.numbers[
            start_idx : bisect_right(self.numbers, stop // self.block)
        ]
        return [
            row
            for block_id in block_ids
            for row in self._rows(block_id)
            if start <= row[0] <= stop
        ]

    def last_before(self, ts: int) -> tuple | None:
        """Return the last row strictly before `ts`, or None if there is none."""
        for block_id in reversed(
            self.numbers[: bisect_right(self.numbers, ts // self.block)]
        ):
            if earlier_rows := [row for row in self._rows(block_id) if row[0] < ts]:
                return earlier_rows[-1]
        return None

    def change(
        self, added: Iterable[tuple], removed: Iterable[tuple] = ()
    ) -> list[tuple]:
        """Apply removals, then additions; return the rows not previously present, sorted."""
        changes = defaultdict(lambda: (set(), set()))
        new_rows = []
        block_ids = set(self.numbers)
        for op_idx, rows in enumerate((added, removed)):
            for row in rows:
                changes[row[0] // self.block][op_idx].add(row)
        for block_id, (inserts, deletes) in sorted(changes.items()):
            before = set(self._rows(block_id) if block_id in block_ids else ())
            self.fetched[block_id] = after = sorted(before - deletes | inserts)
            new_rows += sorted(inserts - before)
            if after:
                block_ids.add(block_id)
                self._put(f"{self.name}@{block_id}", after)
            else:
                block_ids.discard(block_id)
                self.state.removeKey((f"{self.name}@{block_id}",))
        if block_ids != set(self.numbers):
            self.numbers = sorted(block_ids)
            self._put(self.name, self.numbers)
        return new_rows

    def revise(self, start: int, rows: Iterable[tuple]) -> list[tuple]:
        """Replace everything from `start` onward with `rows`; return the changes with deltas."""
        old, new = set(self.between(start)), set(rows)
        self.change(new - old, old - new)
        return [(*row, 1 if row in new else -1) for row in sorted(old ^ new)]

    def _rows(self, block_id: int) -> list[tuple]:
        if block_id not in self.fetched:
            self.fetched[block_id] = list(
                map(tuple, self._fetch(f"{self.name}@{block_id}"))
            )
        return self.fetched[block_id]

    def _fetch(self, map_key: str) -> list:
        value = self.state.getValue((map_key,))
        return json.loads(value[0]) if value else []

    def _put(self, map_key: str, items: list) -> None:
        self.state.updateValue((map_key,), (json.dumps(items, separators=(",", ":")),))


class TimelineProcessor(StatefulProcessor):
    """A processor that stores named timelines per key and outputs rows with `columns`."""

    columns: Sequence[str]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getMapState("timelines", "entry string", "items string")

    def timeline(self, name: str, block: int) -> Timeline:
        """Return the named timeline for the current key."""
        return Timeline(self.state, name, block)

    def frames(self, rows: Iterable[tuple]) -> Iterator[pd.DataFrame]:
        """Batch output rows into the pandas DataFrames that Spark expects."""
        for chunk in batched(rows, ROWS_AT_ONCE):
            yield pd.DataFrame(chunk, columns=self.columns)

    def close(self) -> None:
        pass


class EventTimeProcessor(TimelineProcessor):
    """Recomputes a key from its earliest changed timestamp, deferring results past the watermark.

    Each key has at most one timer, set for its first deferred result. Results are therefore emitted
    even while the key is idle, and keys with no pending results need no processing.
    """

    @abstractmethod
    def absorb(self, key: tuple, rows: Iterator[tuple]) -> int | None:
        """Add the input rows to state and return the earliest affected timestamp, if any."""

    @abstractmethod
    def replay(self, key: tuple, start: int, watermark: int) -> tuple[list[tuple], int]:
        """Return the changelog of results due from `start` onward, and the next due time."""

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        start = self.absorb(key, iter_row_tuples(rows, skip=len(key)))
        if start is None:
            return iter(())
        for timer_ms in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer_ms)
            start = min(start, 1000 * timer_ms)
        return self._release(key, start, timerValues)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        return self._release(
            tuple(key), 1000 * expiredTimerInfo.getExpiryTimeInMs(), timerValues
        )

    def _release(
        self, key: tuple, start: int, timers: TimerValues
    ) -> Iterator[pd.DataFrame]:
        # Timers have millisecond precision, so treat the watermark's entire millisecond as due.
        changes, next_due = self.replay(
            key, start, 1000 * timers.getCurrentWatermarkInMs() + 999
        )
        if next_due < FOREVER:
            self.handle.registerTimer(next_due // 1000)
        return self.frames(changes)


def iter_row_tuples(frames: Iterable[pd.DataFrame], skip: int) -> Iterator[tuple]:
    """Yield input rows as plain tuples, starting at column `skip` to omit the grouping key."""
    for frame in frames:
        yield from map(tuple, frame.to_numpy(object)[:, skip:].tolist())


def split_due(rows: Iterable[tuple], watermark: int) -> tuple[list[tuple], int]:
    """Return the rows at or before `watermark`, and the next row's timestamp (`FOREVER` if none).

    `rows` must be sorted by time and may be unbounded.
    """
    due = []
    for row in rows:
        if row[0] > watermark:
            return due, row[0]
        due.append(row)
    return due, FOREVER
