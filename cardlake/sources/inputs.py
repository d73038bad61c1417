"""Readers for input tables, delivered in one folder as ``<name>.parquet`` (a file or a folder of files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.errors import MissingDataError
from cardlake.sources import folders
from cardlake.tables import Table

# Limit the files per micro-batch so that an interruption during a large backlog loses at most one batch of work.
FILES_PER_BATCH = 10_000


def _input_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    path = f"{data_dir}/{table.name}.parquet"
    if not folders.exists(spark, path):
        raise MissingDataError(f"input table {table.name} is missing at {path}")
    return path


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema. Raise ``MissingDataError`` if it is missing."""
    return spark.read.schema(table.schema).parquet(_input_path(spark, data_dir, table))


def stream_options(files_per_batch: int) -> dict[str, str]:
    """Return file stream options, overriding Spark's default of skipping files a week older than the newest."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(table.schema).options(
        **stream_options(files_per_batch)
    )
    # The file stream source rejects a literal path to a single file, but accepts a glob that matches it.
    stem = _input_path(spark, data_dir, table).removesuffix("parquet")
    return reader.parquet(stem + "{parquet}")
