"""Unpack uploaded archives into a table of files.

Only decoding runs in Python, one archive at a time. Spark classifies entries, resolves path
conflicts and renames duplicates using metadata alone. Entry names are stored as data and never
used as file system paths, which prevents path traversal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.archives import zip_tasks
from kerbstone.archives.contents import LOCATION, ArchiveContents
from kerbstone.operators.latest import latest_per_key
from kerbstone.operators.ordering import number_within
from kerbstone.sources.folders import (
    list_completed_runs,
    read_folders,
    read_or_empty,
    write_run,
)

ARRIVAL_ORDER_COLUMNS = ("uploaded_at", "upload_id", "entry_index")

# Keep chunks small, because a Parquet reader decodes thousands of rows per batch.
CHUNK_BYTES = 32 << 10

DECODED_SCHEMA = (
    "upload_id bigint, uploaded_at timestamp, dst_path string, entry_index int,"
    " entry_path string, size_bytes bigint, sha256 string, content_id string, chunk_index int,"
    " content binary, error string"
)
STORED_FILE_SCHEMA = (
    "upload_id bigint, entry_index int, dst_path string, entry_path string, copy_number int,"
    " stored_path string, sha256 string, content_id string"
)


def entries(
    uploads: DataFrame, *, with_content: bool = True, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one row per archive entry, with `kind` set to `file`, `skipped` or `unsafe`.

    An upload that cannot be fully read yields a single `failed` row instead, and an archive with
    no entries yields a single `empty` row. File content of any size is returned in `chunk` rows
    that share the file's `content_id`.
    """
    decoded = uploads.select(
        "upload_id", "uploaded_at", "dst_path", "content"
    ).mapInArrow(
        lambda batches: zip_tasks.decode_uploads(batches, chunk_bytes, with_content),
        DECODED_SCHEMA,
    )
    classified = decoded.selectExpr(
        "*",
        """CASE
             WHEN error IS NOT NULL THEN 'failed'
             WHEN entry_path IS NULL THEN 'empty'
             WHEN endswith(entry_path, '/') OR startswith(entry_path, '__MACOSX') THEN 'skipped'
             WHEN startswith(entry_path, '/') OR contains('/' || entry_path || '/', '/../')
               THEN 'unsafe'
             ELSE 'file' END AS kind""",
    )
    return classified.filter("chunk_index IS NULL OR kind = 'file'").withColumns(
        {
            "kind": F.expr("if(chunk_index IS NULL, kind, 'chunk')"),
            "content_id": F.expr("upload_id || '-' || content_id"),
        }
    )


def build_upload_report(uploads: DataFrame) -> DataFrame:
    """Return each upload's status and, if it can be unpacked, its entry counts and total size."""
    metrics = {
        "files": "count_if(kind = 'file')",
        "skipped": "count_if(kind = 'skipped')",
        "unsafe": "count_if(kind = 'unsafe')",
        "unpacked_bytes": "sum(if(kind = 'file', size_bytes, 0))",
    }
    has_failed = "any(kind = 'failed')"
    return (
        entries(uploads, with_content=False)
        .groupBy("upload_id")
        .agg(
            F.expr(f"if({has_failed}, 'failed', 'success') AS status"),
            *(
                F.expr(f"if({has_failed}, NULL, {sql}) AS {name}")
                for name, sql in metrics.items()
            ),
        )
    )


class ArchiveStore:
    """Store unpacked files sorted by folder and path, separating rejected uploads and entries."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.entries_path = f"{path}/entries"
        self.kept_path = f"{path}/kept"

    def unpack(self, uploads: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> None:
        """Unpack the uploads and write their contents to the store without a shuffle."""
        sorted_entries = entries(uploads, chunk_bytes=chunk_bytes).sortWithinPartitions(
            "kind", *LOCATION
        )
        write_run(sorted_entries, self.entries_path, ["kind"])

    def stored_entries(self) -> DataFrame:
        """Read the `entries` rows from all completed unpack runs."""
        runs = list_completed_runs(self.spark, self.entries_path)
        return read_folders(
            self.spark, self.entries_path, runs, f"{DECODED_SCHEMA}, kind string"
        )

    def quarantine(self) -> DataFrame:
        """Return failed uploads and entries whose paths would escape their folder."""
        rejected = self.stored_entries().filter("kind IN ('failed', 'unsafe')")
        return rejected.select("upload_id", *LOCATION, "kind", "error")

    def files(self, *columns: str) -> DataFrame:
        """Return the folder, path and given columns of the latest file at each location."""
        required_cols = dict.fromkeys([*LOCATION, *ARRIVAL_ORDER_COLUMNS, *columns])
        stored_files = (
            self.stored_entries().filter("kind = 'file'").select(*required_cols)
        )
        return latest_per_key(stored_files, LOCATION, ARRIVAL_ORDER_COLUMNS).select(
            *LOCATION, *columns
        )

    def contents(self) -> ArchiveContents:
        """Return the latest `files` and the stored chunks, for packing or exporting."""
        chunks = self.stored_entries().filter("kind = 'chunk'")
        return ArchiveContents(self.files("content_id", "size_bytes"), chunks)

    def with_content(self, files: DataFrame) -> DataFrame:
        """Replace `content_id` with the reassembled `content`. Each file must fit in one row."""
        content_expr = (
            "aggregate(sort_array(collect_list(chunk)).content, X'', (a, b) -> a || b)"
        )
        reassembled = (
            self.contents()
            .chunks.selectExpr("content_id", "struct(chunk_index, content) AS chunk")
            .join(files, "content_id", "left_semi")
            .distinct()
            .groupBy("content_id")
            .agg(F.expr(f"{content_expr} AS content"))
        )
        return files.join(reassembled, "content_id", "left").selectExpr(
            *files.drop("content_id").columns, "coalesce(content, X'') AS content"
        )

    def keep_duplicates(self) -> DataFrame:
        """Store every file under a unique path instead of overwriting, and return the stored rows.

        File content is not copied; it is referenced by `content_id`.
        """
        unpacked = self.stored_entries().filter("kind = 'file'")
        files = unpacked.select(
            *LOCATION, *ARRIVAL_ORDER_COLUMNS, "sha256", "content_id"
        ).distinct()
        with_paths = with_stored_paths(files).sortWithinPartitions(
            "dst_path", "stored_path"
        )
        return read_or_empty(
            self.spark, write_run(with_paths, self.kept_path), STORED_FILE_SCHEMA
        )


def with_stored_paths(files: DataFrame) -> DataFrame:
    """Add each file's `copy_number` and a `stored_path` such as `docs/notes~2.txt`.

    The separator is longer than any run of tildes in an uploaded name, so generated names cannot
    collide with uploaded names or with each other.
    """
    max_tilde_run = "max(length(array_max(regexp_extract_all(entry_path, '~+', 0))))"
    separator = files.selectExpr(
        f"repeat('~', coalesce({max_tilde_run}, 0) + 1)"
    ).scalar()
    renamed_path = """left(entry_path, length(entry_path) - length(extension))
                 || tildes || copy_number || extension"""
    return (
        number_within(files, LOCATION, ARRIVAL_ORDER_COLUMNS, "copy_number")
        .withColumn("tildes", separator)
        .selectExpr(
            "*", r"regexp_extract(entry_path, r'(?<=[^/])\.[^./]*\z', 0) AS extension"
        )
        .selectExpr(
            *files.columns,
            "int(copy_number) AS copy_number",
            f"if(copy_number = 1, entry_path, {renamed_path}) AS stored_path",
        )
    )
