"""Represent files of any size as one metadata row per file plus size-limited content chunks."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

LOCATION = ("dst_path", "entry_path")


class ArchiveContents(NamedTuple):
    """Selected `files`, one per location, and content `chunks`, which may cover other files too.

    Both have the `LOCATION` columns and `content_id`. `files` also has `size_bytes`, and `chunks`
    has `chunk_index` and `content`. An empty file has no chunks.
    """

    files: DataFrame
    chunks: DataFrame

    @classmethod
    def of_small_files(cls, df: DataFrame) -> ArchiveContents:
        """Build an instance from rows that each hold a file's entire `content`."""
        return cls(
            df.selectExpr(
                *LOCATION, "'' AS content_id", "bigint(length(content)) AS size_bytes"
            ),
            df.selectExpr(*LOCATION, "'' AS content_id", "0 AS chunk_index", "content"),
        )

    def rows(self) -> DataFrame:
        """Union files and chunks, for grouping by location with `repartition_in_file_order`."""
        files = self.files.select(*LOCATION, "content_id", "size_bytes")
        chunks = self.chunks.select(*LOCATION, "content_id", "chunk_index", "content")
        return files.unionByName(chunks, allowMissingColumns=True)


def repartition_in_file_order(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition and sort each file row before its chunks. This is the content's only shuffle."""
    sort_cols = *partition_cols, *LOCATION, "content_id", "chunk_index"
    return df.repartition(*partition_cols).sortWithinPartitions(*sort_cols)
