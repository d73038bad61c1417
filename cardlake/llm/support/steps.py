"""Materialization, join and partitioning helpers for multi-step jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, struct

from cardlake.sources import folders
from cardlake.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MAX_BROADCAST_BYTES = 64 * 2**20


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and have Spark clean up its upstream shuffle files.

    The output survives executor loss, so the shuffle files are no longer needed. A job's peak
    local disk usage is then that of its largest step rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def load_or_materialize(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed run's output from ``folder``, or call ``compute`` and materialize its result there.

    Each attempt writes to its own subfolder. Incomplete attempts are neither read nor deleted.
    """
    fs, path = folders.resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    attempts = (status.getPath() for status in fs.listStatus(path))
    completed_paths = [
        attempt.toString()
        for attempt in attempts
        if fs.exists(attempt.suffix("/_SUCCESS"))
    ]
    return (
        spark.read.parquet(min(completed_paths))
        if completed_paths
        else store(compute(), folder)
    )


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized document metadata table if it fits in ``MAX_BROADCAST_BYTES``.

    Broadcasting avoids shuffling document content in a join. Larger tables get a sort-merge join hint.
    """
    total_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df.hint("merge")


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that filters rows or rewrites ``text``, and return the columns of ``docs``.

    The other columns keep their values even if ``transform`` adds columns with the same names.
    """
    result = transform(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    )
    return result.select(
        *(
            "text" if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        )
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few non-empty partitions. The check reads no columns."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_nonempty_partitions = df.select(spark_partition_id()).distinct().count()
    return (
        df.repartition(parallelism) if 2 * n_nonempty_partitions <= parallelism else df
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
