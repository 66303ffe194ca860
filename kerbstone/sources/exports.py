"""Export datasets for downstream consumers and quarantine rejected rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.sources import files

# RFC 4180 CSV configured for lossless round trips. Preserves whitespace, line breaks, microseconds,
# and the difference between an empty string ("") and null (an unquoted empty field).
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# The reader always parses unquoted empty fields as null. Setting `nullValue` to a Unicode
# noncharacter stops it from doing the same for quoted empty strings.
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "\uffff",
}


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


def write_dataset(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder as Parquet, or as CSV if the path ends in `.csv`."""
    if _is_csv(path):
        df.write.options(**CSV_OPTIONS).csv(path)
    else:
        df.write.parquet(path)


def read_dataset(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a dataset written by `write_dataset`."""
    reader = spark.read.schema(schema)
    if _is_csv(path):
        return reader.options(**CSV_READ_OPTIONS).csv(files.literal(path))
    return reader.parquet(files.literal(path))


class QuarantineSplit(NamedTuple):
    """The accepted and quarantined rows returned by `set_aside`."""

    accepted: DataFrame
    quarantined: DataFrame


def set_aside(df: DataFrame, path: str, reject_condition: str) -> QuarantineSplit:
    """Write rows matching a SQL predicate to `outcome=quarantined`, the rest to `outcome=accepted`.

    Both partitions are written in a single pass, so upstream validation runs only once.
    """
    outcome = F.expr(f"if({reject_condition}, 'quarantined', 'accepted')")
    tagged_df = df.withColumn("outcome", outcome)
    tagged_df.write.partitionBy("outcome").parquet(path)
    stored_df = df.sparkSession.read.schema(tagged_df.schema).parquet(
        files.literal(path)
    )
    return QuarantineSplit(
        *(
            stored_df.filter(f"outcome = '{name}'").drop("outcome")
            for name in QuarantineSplit._fields
        )
    )
