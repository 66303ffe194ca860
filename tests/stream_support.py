"""Streaming test helpers: incremental file inputs, fault injection and a fake state store."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.streaming.job import StreamJob
from kerbstone.streaming.keyed_state import TimelineProcessor
from kerbstone.streaming.replay import stream_table
from tests.support import make_arrow_table


class FileStreamInput:
    """An input table that tests append Parquet files to, read through the `stream` DataFrame."""

    def __init__(self, spark: SparkSession, folder: Path, table_name: str):
        self.table = table_name
        self.folder = folder / f"{table_name}.parquet"
        self.sent = 0
        self.folder.mkdir()
        self.stream = stream_table(spark, str(folder), table_name)

    def send(self, rows: list[tuple]) -> None:
        staging_path = self.folder / ".draft"
        pq.write_table(make_arrow_table(self.table, rows), staging_path)
        staging_path.rename(self.folder / f"{self.sent}.parquet")
        self.sent += 1


def run_with_crash_recovery(
    job_type: type[StreamJob], path: Path, streams: list[DataFrame], *job_args
):
    """Run a job through three simulated crashes, resuming with a new instance after each.

    The job fails first during its second micro-batch, then after the last batch's files are
    written but before the sink log commit, and finally between the sink and checkpoint commits.
    """

    def fail_after_first_batch(values: pa.Array) -> pa.Array:
        if TaskContext.get().getLocalProperty("streaming.sql.batchId") != "0":
            raise RuntimeError("lost amid a batch")
        return values

    class CrashingJob(job_type):
        def sink(self, df):
            failure_col = F.arrow_udf(fail_after_first_batch, "boolean")(
                F.isnull(df.columns[0])
            )
            return super().sink(df.where(failure_col.isNotNull()))

    def run_job(job_cls: type[StreamJob]) -> StreamJob:
        job = job_cls(streams[0].sparkSession, str(path), *job_args)
        job.run(job.combine(*streams))
        return job

    with pytest.raises(StreamingQueryException, match="lost amid"):
        run_job(CrashingJob)
    last_batch_id = run_job(job_type).progress[-1]["batchId"]
    for log_dirs in (
        ["checkpoint/commits", "rows/_spark_metadata"],
        ["checkpoint/commits"],
    ):
        for log_file in (
            path / log_dir / name
            for log_dir in log_dirs
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc")
        ):
            log_file.unlink(missing_ok=True)
        job = run_job(job_type)
        assert job.progress[0]["batchId"] == last_batch_id
    return job


class ProcessorHarness:
    """Runs a stateful processor without Spark and records which state entries it reads."""

    def __init__(self, processor: TimelineProcessor):
        self.processor = processor
        self.key = None
        self.watermark_ms = 0
        self.entries = defaultdict(dict)
        self.timers = defaultdict(set)
        self.fetched = []
        state = SimpleNamespace(
            getValue=self._fetch,
            updateValue=lambda map_key, value: self.entries[self.key].update(
                {map_key: value}
            ),
            removeKey=lambda map_key: self.entries[self.key].pop(map_key, None),
        )
        handle = SimpleNamespace(
            getMapState=lambda *_: state,
            listTimers=lambda: iter(self.timers[self.key]),
            registerTimer=lambda expiry_ms: self.timers[self.key].add(expiry_ms),
            deleteTimer=lambda expiry_ms: self.timers[self.key].remove(expiry_ms),
        )
        self.clock = SimpleNamespace(getCurrentWatermarkInMs=lambda: self.watermark_ms)
        processor.init(handle)

    def feed(self, key: tuple, rows: list[tuple]) -> list[tuple]:
        self.key, self.fetched = key, []
        batch = pd.DataFrame([(*key, *row) for row in rows])
        return _rows(self.processor.handleInputRows(key, iter([batch]), self.clock))

    def advance(self, watermark_us: int) -> list[tuple]:
        self.watermark_ms, output = watermark_us // 1000, []
        for self.key, timers in self.timers.items():
            for expiry_ms in [
                expiry_ms for expiry_ms in timers if expiry_ms <= self.watermark_ms
            ]:
                timer_info = SimpleNamespace(
                    getExpiryTimeInMs=lambda expiry_ms=expiry_ms: expiry_ms
                )
                output += _rows(
                    self.processor.handleExpiredTimer(self.key, self.clock, timer_info)
                )
                timers.remove(expiry_ms)
        return output

    def _fetch(self, map_key: tuple):
        self.fetched.append(map_key[0])
        return self.entries[self.key].get(map_key)


def materialize_changelog(changelog: list[tuple]) -> list[tuple]:
    """Apply a changelog and return the remaining rows, asserting each net count is 0 or 1."""
    net_counts = defaultdict(int)
    for *row, delta in changelog:
        net_counts[tuple(row)] += delta
    assert set(net_counts.values()) <= {0, 1}
    return sorted(row for row, count in net_counts.items() if count)


def _rows(frames) -> list[tuple]:
    return [row for frame in frames for row in frame.itertuples(index=False, name=None)]
