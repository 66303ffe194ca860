"""Daily means by local date, updated incrementally from a stream of station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.numbers import is_finite
from kerbstone.functions.times import local_date
from kerbstone.operators.latest import latest_per_key
from kerbstone.sources.folders import read_or_empty
from kerbstone.stations import SERIES
from kerbstone.streaming.job import BatchSinkJob


class DailyMeanStream(BatchSinkJob):
    """Deduplicates readings and computes daily means; each batch appends the means it updated.

    There is no watermark, so duplicates are dropped and readings update their day no matter how
    late they arrive. The state holds one key per reading, plus a count and sum per series and day.
    """

    schema = (
        "location string, measurement string, field string, local_date date, readings bigint,"
        " mean_value double"
    )

    def __init__(self, spark: SparkSession, path: str, timezone: str):
        super().__init__(spark, path)
        self.zone = timezone

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(is_finite("value"))
            .dropDuplicates([*SERIES, "ts", "value"])
            .withColumn("zone", F.lit(self.zone))
            .groupBy(*SERIES, local_date("ts", "zone").alias("local_date"))
            .agg(F.expr("count(*) AS readings"), F.expr("avg(value) AS mean_value"))
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("append").parquet(self.output)

    def result(self) -> DataFrame:
        versions = read_or_empty(self.spark, self.output, self.schema)
        return latest_per_key(versions, [*SERIES, "local_date"], ["readings"])
