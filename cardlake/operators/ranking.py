"""Select the top-k rows per group without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS = 1024


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, with a one-based row number in ``rank_col``.

    For ``k`` up to the window group limit threshold (1000 by default), Spark limits each group
    map-side, before the shuffle. For larger ``k``, groups are salted and each bucket is limited first.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def take_top_k(
        candidates: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = take_top_k(df, [*keys, pmod(xxhash64(*df.columns), lit(_SALT_BUCKETS))])
    return take_top_k(df, keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Each map task shuffles at most one row per key."""
    return top_k_per_group(df, keys, order_by, 1, "_position").drop("_position")
