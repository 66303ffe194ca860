"""Working space that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from kerbstone.sources import files


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="kerbstone-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subfolder of the checkpoint folder that is deleted when the application exits."""
    return files.make_temp_folder(spark, _unique_scratch_path(spark, purpose))


def temporary_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a scratch folder and deletes it on exit."""
    return files.made_for_block(spark, _unique_scratch_path(spark, purpose))


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, preserving partitioning and ordering."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def _unique_scratch_path(spark: SparkSession, purpose: str) -> str:
    return f"{get_checkpoint_folder(spark).rstrip('/')}/kerbstone-{purpose}-{uuid.uuid4().hex}"
