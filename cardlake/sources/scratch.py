"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardlake.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_ID = uuid.uuid4().hex


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to the system temp folder."""
    checkpoint_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _run_folder(spark: SparkSession) -> str:
    """Get or create this process's folder under the checkpoint folder. Hadoop deletes it on JVM exit."""
    folder = f"{get_checkpoint_folder(spark)}/cardlake-{_RUN_ID}"
    fs, hadoop_path = folders.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in shared scratch storage, which is retained until this process exits."""
    return f"{_run_folder(spark)}/{uuid.uuid4().hex}"


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch data before exit. DataFrames that read from it become invalid."""
    fs, hadoop_path = folders.resolve_hadoop_path(spark, _run_folder(spark))
    fs.delete(hadoop_path, True)


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder for intermediate tables, and delete it when the context exits."""
    folder = new_scratch_folder(spark)
    fs, hadoop_path = folders.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics for the result.
    """
    spark = df.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
