"""Pack each folder into one standard zip archive.

A large folder's files are hash-partitioned into parts that are compressed in parallel. Smaller
folders are each handled by a single task. Parts are merged afterwards. Like any single-file write,
the merge is sequential, but it needs no sorting or compression and uses constant memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.archives import zip_tasks
from kerbstone.archives.contents import ArchiveContents, repartition_in_file_order
from kerbstone.operators.skew import find_hot_keys
from kerbstone.sources.files import qualify_output_path
from kerbstone.sources.scratch import checkpointed, create_scratch_folder

PART_BYTES = 64 << 20

PART_SCHEMA = (
    "dst_path string, archive string, part bigint, path string, entry_bytes bigint"
)
ARCHIVE_SCHEMA = "dst_path string, archive string, parts bigint"
LISTING_SCHEMA = "dst_path string, entry_name string, size_bytes bigint, sha256 string"


def pack_folders(
    contents: ArchiveContents, output_dir: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Write one archive per `dst_path` to `output_dir`, which must be new and shared by executors.

    Entry names combine the folder's last path segment with `entry_path`. Returns each folder's
    `archive` path and the number of `parts` it was built from.
    """
    spark = contents.files.sparkSession
    root = qualify_output_path(spark, output_dir)
    parts_dir = create_scratch_folder(spark, "zip-parts")
    size_expr = f"sum(size_bytes + {zip_tasks.ENTRY_OVERHEAD})"
    folder_sizes = contents.files.groupBy("dst_path").agg(
        F.expr(f"double({size_expr}) AS _load")
    )
    large_folders = F.broadcast(
        find_hot_keys(folder_sizes, ["dst_path"], part_bytes).drop("_load")
    )

    folder_name = "substring_index(dst_path, '/', -1)"
    file_name = F.expr(f"""left(regexp_replace({folder_name}, '[^A-Za-z0-9]', '-'), 80)
            || '-' || left(sha2(dst_path, 256), 32) || '.zip'""")
    salted = (
        contents.rows()
        .join(large_folders, "dst_path", "left")
        .selectExpr("* EXCEPT (_shares)", "coalesce(_shares, 1) AS parts")
        .selectExpr("*", "pmod(xxhash64(entry_path), parts) AS part")
    )
    parts = checkpointed(
        repartition_in_file_order(salted, "dst_path", "part")
        .withColumn("archive", F.concat(F.lit(f"{root}/"), file_name))
        .selectExpr("*", f"{folder_name} || '/' || entry_path AS entry_name")
        .mapInArrow(
            lambda batches: zip_tasks.write_parts(batches, parts_dir), PART_SCHEMA
        )
    )
    # These rows are tiny but trigger heavy I/O, so Spark must not coalesce their partitions.
    parts_by_folder = (
        parts.repartition(spark.sparkContext.defaultParallelism, "dst_path")
        .groupBy("dst_path", "archive")
        .agg(
            F.expr("sort_array(collect_list(struct(part, path, entry_bytes))) AS parts")
        )
    )
    return checkpointed(
        parts_by_folder.mapInArrow(zip_tasks.finish_archives, ARCHIVE_SCHEMA)
    )


def list_archive_entries(archives: DataFrame) -> DataFrame:
    """Read the written archives and return each entry's name, uncompressed size and SHA-256.

    Each archive is verified with the same parallelism that was used to write it.
    """
    splits = archives.selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
    num_partitions = archives.sparkSession.sparkContext.defaultParallelism
    repartitioned = splits.repartition(num_partitions, "archive", "part")
    return repartitioned.mapInArrow(zip_tasks.list_shares, LISTING_SCHEMA)
