"""Readers for the input tables' upstream source systems: object stores and databases."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.sources import files
from kerbstone.sources.inputs import SCHEMAS


def read_files(spark: SparkSession, root: str, name_pattern: str = "*") -> DataFrame:
    """Recursively read non-empty, non-hidden files as `relative_path`, `written_at`, `content`."""
    prefix = files.qualify_path(spark, root).rstrip("/") + "/"
    files_df = spark.read.load(
        files.literal(root),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=name_pattern,
    )
    return files_df.selectExpr(
        f"substring(path, {len(prefix) + 1}) AS relative_path",
        "modificationTime AS written_at",
        "content",
    )


def read_media_objects(spark: SparkSession, root: str) -> DataFrame:
    """Read JSON files into the `media_objects` schema; `root` has one subfolder per bucket."""
    return read_files(spark, root, "*.json").selectExpr(
        "relative_path AS object_path",
        "written_at",
        "try_validate_utf8(string(content)) AS body",
    )


def read_zip_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Read zip files as `zip_uploads` rows; `dst_path` is the relative path without `.zip`."""
    return read_files(spark, root, "*.zip").selectExpr(
        "xxhash64(relative_path, written_at) AS upload_id",
        "written_at AS uploaded_at",
        "left(relative_path, length(relative_path) - 4) AS dst_path",
        "content",
    )


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC source that reads input tables in parallel, partitioned by ID range."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read a table, partitioning on its first declared column, which must be a numeric ID."""
        schema = StructType.fromDDL(SCHEMAS[table_name])
        id_col = schema.names[0]
        properties = dict(self.properties)
        bounds_query = f"(SELECT min({id_col}) AS first_id, max({id_col}) AS last_id FROM {table_name}) extent"
        min_id, max_id = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        df = spark.read.jdbc(
            self.url,
            table_name,
            id_col,
            min_id or 0,
            (max_id or 0) + 1,
            self.connections,
            None,
            properties,
        )
        return df.select(
            *(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema)
        )
