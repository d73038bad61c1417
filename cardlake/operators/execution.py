"""Helpers for controlling recomputation, caching and parallelism in Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, regardless of downstream use.

    With a plain projection, predicate pushdown inlines the expression into every filter that
    references the column. Wrapping it in a single-row generator prevents this.
    """
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(record)))


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has at most half that many partitions.

    Use on a scan before CPU-heavy work, such as parsing JSON or titles.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all to finish before returning or raising."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
