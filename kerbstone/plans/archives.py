"""Queries over the uploaded zip archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbstone.archives.pack import list_archive_entries, pack_folders
from kerbstone.archives.unpack import ArchiveStore, build_upload_report
from kerbstone.sources.inputs import read_table
from kerbstone.sources.scratch import create_scratch_folder


def _unpack_uploads(spark: SparkSession, data_dir: str) -> ArchiveStore:
    store = ArchiveStore(spark, create_scratch_folder(spark, "unpacked"))
    store.unpack(read_table(spark, data_dir, "zip_uploads", spread=True))
    return store


def archive_upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the extraction status and contents of each upload."""
    return build_upload_report(read_table(spark, data_dir, "zip_uploads", spread=True))


def archive_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and list the files per destination folder; later files overwrite earlier ones."""
    return _unpack_uploads(spark, data_dir).files("upload_id", "size_bytes", "sha256")


def archive_unpack_keep_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and list all uploaded files, renaming them on path collisions."""
    return _unpack_uploads(spark, data_dir).keep_duplicates().drop("content_id")


def archive_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each destination folder into its own archive and list the archive entries."""
    contents_df = _unpack_uploads(spark, data_dir).contents()
    return list_archive_entries(
        pack_folders(contents_df, f"{create_scratch_folder(spark, 'packed')}/archives")
    )
