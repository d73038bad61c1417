"""Joins between a large, possibly skewed fact table and a table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, octet_length, struct, to_json

from cardlake.functions.logic import all_of

MAX_BROADCAST_BYTES = 64 * 2**20


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Perform a null-safe join on ``keys`` that is eligible for AQE skew join optimization.

    Dimensions grow with the data, so no broadcast is forced: Spark broadcasts one that is under
    its size threshold and shuffles otherwise. AQE splits a skewed partition of a shuffle join
    only if both inputs come directly from a shuffle and no downstream operator relies on the
    join's partitioning. A plain equi-join adjacent to an aggregation on the same key violates
    both conditions. A null-safe join partitions by derived expressions, so it satisfies them.
    """
    key_aliases = {key: f"_dimension_{key}" for key in keys}
    keys_match = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    condition = keys_match if where is None else keys_match & where
    return facts.join(dimension.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast: bool = False,
) -> DataFrame:
    """Hash join wide facts to a narrow dimension with one row per key, using ``join_dimension``.

    A sort-merge join sorts all facts of a hot key in one task, which Spark splits only if its
    compressed input is large. A hash join holds a dimension partition in memory and streams the facts.
    Set ``broadcast`` for a dimension that passes ``fits_broadcast`` to avoid shuffling the facts.
    """
    return join_dimension(
        facts, dimension.hint("broadcast" if broadcast else "shuffle_hash"), keys, how
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, based on its JSON size. Triggers a Spark job."""
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def join_as_of(
    facts: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    fact_date_col: str,
    series_date_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each fact to the latest ``series`` row with the same key dated on or before it.

    ``series`` must have at most one row per key and date, which bounds the window partition size.
    Each row becomes a validity interval, so the facts are never sorted by date or grouped by key.
    """
    window = Window.partitionBy(*keys).orderBy(series_date_col)
    intervals = series.withColumn("_valid_to", lead(series_date_col).over(window))
    fact_date = col(fact_date_col)
    valid_to = col("_valid_to")
    in_interval = (fact_date >= col(series_date_col)) & (
        valid_to.isNull() | (fact_date < valid_to)
    )
    return join_dimension(facts, intervals, keys, how, in_interval).drop("_valid_to")
