"""Base jobs for changelog output from stateful processors and for event-time timers."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.times import at, micros
from kerbstone.sources import files
from kerbstone.streaming.job import FileSinkJob

END_OF_TIME = datetime.max.replace(tzinfo=UTC)


class ChangelogJob(FileSinkJob):
    """Writes a changelog: `delta` 1 inserts a result, and -1 retracts one invalidated by late data.

    The output is append-only, so a downstream query can stream it and propagate corrections.
    """

    def changes(self) -> DataFrame:
        """Read the stored changelog as a stream, from the beginning."""
        return self.spark.readStream.schema(self.schema).parquet(self.output)

    def result(self) -> DataFrame:
        """Return the results that have not been retracted. Filters are pushed down to the scan."""
        changelog = self.stored()
        totals = changelog.groupBy(*changelog.drop("delta").columns).agg(
            F.expr("sum(delta) AS delta")
        )
        return totals.filter("delta > 0").drop("delta")


class ClockedJob(ChangelogJob):
    """Emits results as event time advances, or when the clock is advanced manually.

    The clock is Spark's watermark, used only to fire timers and never to drop late rows. Input rows
    cannot advance it past the current time (`now` in a replay), so clock skew at a sender cannot
    fire timers that are set in the future.
    """

    def __init__(self, spark: SparkSession, path: str, now: datetime | None = None):
        super().__init__(spark, path)
        self.now = now
        self.ticks = f"{path}/clock"

    def with_clock(self, df: DataFrame, time_col: str) -> DataFrame:
        """Drive the watermark from `time_col`, dropping rows where it is null."""
        files.make_folder(self.spark, self.ticks)
        ticks = df.sparkSession.readStream.text(files.literal(self.ticks))
        tick_times = ticks.selectExpr("timestamp_micros(bigint(value)) AS clock")
        current_time = at(self.now) if self.now else F.current_timestamp()
        return (
            df.filter(f"{time_col} IS NOT NULL")
            .select(
                F.struct("*").alias("row"),
                F.least(time_col, current_time).alias("clock"),
            )
            .unionByName(tick_times, allowMissingColumns=True)
            .withWatermark("clock", "0 seconds")
            # Drop the watermark column so that no operator treats a row as late. Using a generator
            # blocks filter pushdown, which would remove ticks before they advance the watermark.
            .selectExpr("inline(if(row IS NULL, NULL, array(row)))")
        )

    def advance_clock(self, target_time: datetime) -> None:
        """Advance the watermark to `target_time` in the next batches, even if no input arrives."""
        if not files.exists(
            self.spark, tick_path := f"{self.ticks}/{micros(target_time)}.txt"
        ):
            files.write_text(self.spark, tick_path, str(micros(target_time)))

    def end_of_input(self) -> datetime:
        """Return the time to advance the watermark to once the input is exhausted."""
        return self.now or datetime.now(UTC)

    def run(self, stream: DataFrame) -> DataFrame:
        query = self.start(stream, every="0 seconds")
        try:
            query.processAllAvailable()
            self.advance_clock(self.end_of_input())
            query.processAllAvailable()
        finally:
            query.stop()
        self.record_progress(query)
        return self.result()
