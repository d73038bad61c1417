"""Running aggregates over ordered groups that may be too large for one window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, spark_partition_id, zeroifnull

from cardlake.operators.joins import join_dimension
from cardlake.sources.scratch import materialize


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: Column,
    output_col: str,
    block_size: int,
) -> DataFrame:
    """Add ``output_col``: the running maximum of ``value`` per key, excluding the current row.

    Rows are ordered by ``position_col``, an integer column that must be unique within a key, and
    split into blocks of ``block_size`` positions. One window runs within each block, and another
    over the per-block maxima propagates the maximum across blocks.
    """
    blocked = df.withColumns(
        {"_value": value, "_block": expr(f"`{position_col}` div {block_size}")}
    )

    def preceding_max(partition_by: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("_value").over(window)

    prior_block_max = (
        blocked.groupBy(*keys, "_block")
        .agg(F.max("_value").alias("_value"))
        .select(*keys, "_block", preceding_max(keys, "_block").alias("_carried"))
    )
    with_local_max = blocked.withColumn(
        "_within", preceding_max([*keys, "_block"], position_col)
    )
    return (
        join_dimension(with_local_max, prior_block_max, [*keys, "_block"])
        .withColumn(output_col, greatest("_within", "_carried"))
        .drop("_value", "_block", "_within", "_carried")
    )


def with_preceding_sum(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the running sum of ``value_col`` per key, excluding the current row.

    Rows are ordered by ``order_col``, which can have any type but must be unique within a key.
    Blocks are range partitions, materialized so that both windows see the same boundaries.
    """
    blocked = materialize(
        df.repartitionByRange(*keys, order_col).withColumn(
            "_block", spark_partition_id()
        )
    )

    def preceding_sum(partition_by: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum(value_col).over(window))

    block_totals = blocked.groupBy(*keys, "_block").agg(
        F.sum(value_col).alias(value_col)
    )
    block_offsets = block_totals.select(
        *keys, "_block", preceding_sum(keys, "_block").alias("_carried")
    )
    joined = join_dimension(blocked, block_offsets, [*keys, "_block"])
    return joined.withColumn(
        output_col, preceding_sum([*keys, "_block"], order_col) + col("_carried")
    ).drop("_block", "_carried")
