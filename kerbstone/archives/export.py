"""Export unpacked files to a directory tree, for tools that cannot read a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbstone.archives import zip_tasks
from kerbstone.archives.contents import (
    LOCATION,
    ArchiveContents,
    repartition_in_file_order,
)
from kerbstone.sources.files import qualify_output_path
from kerbstone.sources.scratch import checkpointed


def export_files(contents: ArchiveContents, output_dir: str) -> DataFrame:
    """Write each file to `output_dir/dst_path/entry_path` and return the rejected files.

    `output_dir` must be new and shared by the executors. A file is rejected, with the reason in
    `error`, if its path would escape `output_dir` or the file system cannot store its name.
    """
    root = qualify_output_path(contents.files.sparkSession, output_dir)
    segments = (
        "filter(split(dst_path || '/' || entry_path, '/'), s -> s NOT IN ('', '.'))"
    )
    with_paths = contents.rows().selectExpr(
        "*", f"array_join({segments}, '/') AS relative_path"
    )
    is_unsafe = r"relative_path = '' OR '/' || relative_path || '/' RLIKE r'[/\\]\.\.[/\\]|\x00'"
    unsafe_files = with_paths.filter(
        f"chunk_index IS NULL AND ({is_unsafe})"
    ).selectExpr(*LOCATION, "'unsafe'")
    write_errors = repartition_in_file_order(
        with_paths.filter(f"NOT ({is_unsafe})"), *LOCATION
    ).mapInArrow(
        lambda batches: zip_tasks.write_files(batches, root),
        "dst_path string, entry_path string, error string",
    )
    return checkpointed(write_errors.union(unsafe_files))
