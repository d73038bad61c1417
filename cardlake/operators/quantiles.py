"""Exact quantiles for groups of any size.

Spark's ``percentile`` buffers all distinct values of a group in one task's memory. This module
buckets each group into narrow value bands instead. Cumulative band counts identify the band
containing each target position, and only that band is sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    isnotnull,
    least,
    lit,
    log1p,
    signum,
    when,
)

from cardlake.functions.logic import any_of
from cardlake.operators.joins import join_dimension

# Bands have a relative width of about 1/4096, so prices up to a billion fall into about 85,000 bands.
BANDS_PER_LOG_UNIT = 4096

# Exceeds the logarithm of any finite double, so infinities get their own bands.
_LOG_OF_INFINITY = 710.0


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    count_conditions: Mapping[str, Column] | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Compute exact per-group statistics of the double column ``value_col``, which must not contain NaN.

    Returns ``keys``, ``row_count``, ``value_count`` (non-null values), ``min_value``,
    ``max_value``, ``sum_value``, a row count for each of ``count_conditions``, and each of
    ``quantiles``. Quantile p of n sorted values lies at position p*(n-1), interpolated linearly.

    A band contains few distinct prices. Set ``continuous`` for high-cardinality values such as
    ratios: each target band is then split into 4,096 finer bands before sorting.
    """
    count_conditions = count_conditions or {}
    flags = [condition.alias(name) for name, condition in count_conditions.items()]
    histogram = (
        df.groupBy(*keys, col(value_col).alias("_value"), *flags)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_band", _band(col("_value")))
    )
    bands = _find_quantile_bands(
        histogram, keys, list(quantiles.values()), list(count_conditions)
    )
    stat_cols = [
        "row_count",
        "value_count",
        "min_value",
        "max_value",
        "sum_value",
        *count_conditions,
    ]
    if continuous:
        fine_band = _band(col("_value"), BANDS_PER_LOG_UNIT**2)
        sub_bands = join_dimension(
            histogram.drop(*count_conditions), bands, [*keys, "_band"]
        )
        sub_bands = sub_bands.groupBy(
            *keys, *stat_cols, "_band_start", fine_band.alias("_band")
        )
        sub_bands = sub_bands.agg(
            F.sum(when(isnotnull("_value"), col("_copies")).otherwise(0)).alias(
                "_band_size"
            )
        )
        coarse_band_window = Window.partitionBy(*keys, "_band_start").orderBy("_band")
        offset = F.sum("_band_size").over(coarse_band_window) - col("_band_size")
        bands = _filter_target_bands(
            sub_bands.withColumn("_band_start", col("_band_start") + offset),
            quantiles.values(),
        )
        histogram = histogram.withColumn("_band", fine_band)

    band_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_position = (
        col("_band_start") + F.sum("_copies").over(band_window) - col("_copies")
    )
    return (
        join_dimension(histogram.drop(*count_conditions), bands, [*keys, "_band"])
        .repartition(*keys)
        .withColumn("_position", first_position)
        .groupBy(*keys)
        .agg(
            *(F.max(name).alias(name) for name in stat_cols),
            *(
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )


def _band(value: Column, bands_per_log_unit: int = BANDS_PER_LOG_UNIT) -> Column:
    """Map ``value`` to a monotonically non-decreasing log-scale band number, preserving nulls."""
    return (
        signum(value)
        * least(log1p(F.abs(value)), lit(_LOG_OF_INFINITY))
        * bands_per_log_unit
    ).cast("bigint")


def _quantile_position(quantile: float, count: Column) -> Column:
    return (count - 1) * float(quantile)


def _find_quantile_bands(
    histogram: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[float],
    flag_cols: Sequence[str],
) -> DataFrame:
    """Return the bands around each quantile, with their start position and the group's statistics."""
    value = col("_value")
    frequency = col("_copies")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    bands = histogram.groupBy(*keys, "_band").agg(
        count_where(value.isNotNull()).alias("_band_size"),
        F.sum(frequency).alias("row_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sum(value * frequency).alias("sum_value"),
        *(count_where(col(name)).alias(name) for name in flag_cols),
    )
    window = Window.partitionBy(*keys).orderBy("_band")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bands_with_stats = bands.withColumns(
        {
            "_band_start": F.sum("_band_size").over(cumulative_window)
            - col("_band_size"),
            "value_count": F.sum("_band_size").over(group_window),
            "min_value": F.min("min_value").over(group_window),
            "max_value": F.max("max_value").over(group_window),
            **{
                name: F.sum(name).over(group_window)
                for name in ("row_count", "sum_value", *flag_cols)
            },
        }
    )
    return _filter_target_bands(bands_with_stats, quantiles)


def _filter_target_bands(bands: DataFrame, quantiles: Iterable[float]) -> DataFrame:
    count = col("value_count")
    start = col("_band_start")
    contains_target = any_of(
        (_quantile_position(quantile, count) > start - 1)
        & (_quantile_position(quantile, count) < start + col("_band_size"))
        for quantile in quantiles
    )
    return bands.filter(
        when(count == 0, True).otherwise(contains_target & col("_band").isNotNull())
    )


def _interpolate_quantile(quantile: float) -> Column:
    """Return an aggregate that linearly interpolates between the two values around the quantile's position."""
    target = _quantile_position(quantile, col("value_count"))
    lower = F.max(when(col("_position") <= floor(target), col("_value")))
    upper = F.max(when(col("_position") <= ceil(target), col("_value")))
    weight = F.max(target - floor(target))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)
