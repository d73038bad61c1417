"""Per-card ask distributions by grade and condition, and outlier detection. All quantiles are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from cardlake.functions.titles import grading_bucket
from cardlake.operators.joins import join_dimension
from cardlake.operators.quantiles import describe_groups
from cardlake.plans.asks.fact import get_latest_asks, filter_ungraded_asks
from cardlake.plans.prices.sets import UNKNOWN_RARITY

QUARTILES = {"lower_quartile": 0.25, "upper_quartile": 0.75}

# Floating-point tolerance, so that an ask exactly on an IQR fence is not flagged as an outlier.
_FENCE_MARGIN = 0.001


def compute_grade_premiums(asks: DataFrame) -> DataFrame:
    """Compute the ask range and median per card and grade, and the ratio of that median to the ungraded median."""
    grade_stats = describe_groups(
        get_latest_asks(asks), ["card_id", "grade_value"], "ask", {"median_ask": 0.5}
    )
    # Grades have at most two digits, so each window partition has at most 101 rows.
    ungraded_median = F.max(when(isnull("grade_value"), col("median_ask"))).over(
        Window.partitionBy("card_id")
    )
    return grade_stats.select(
        "card_id",
        grading_bucket(col("grade_value")).alias("grading_bucket"),
        col("row_count").alias("listing_count"),
        col("min_value").alias("min_ask"),
        "median_ask",
        col("max_value").alias("max_ask"),
        (col("median_ask") / ungraded_median).alias("premium"),
    )


def compare_conditions(asks: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute quartiles of ungraded asks relative to their card's median, per rarity and stated condition."""
    ungraded_asks = filter_ungraded_asks(get_latest_asks(asks))
    medians = describe_groups(
        ungraded_asks, ["card_id"], "ask", {"card_median": 0.5}
    ).select("card_id", "card_median")
    rarities = cards.select("card_id", "rarity").fillna({"rarity": UNKNOWN_RARITY})
    ask_ratios = join_dimension(
        ungraded_asks, medians.join(rarities, "card_id"), ["card_id"]
    ).withColumn("ratio", col("ask") / col("card_median"))
    group_keys = ["rarity", "condition_label"]
    ratio_stats = describe_groups(
        ask_ratios,
        group_keys,
        "ratio",
        {**QUARTILES, "median_ratio": 0.5},
        continuous=True,
    )
    card_counts = (
        join_dimension(
            ungraded_asks.select("card_id", "condition_label").distinct(),
            rarities,
            ["card_id"],
        )
        .groupBy(*group_keys)
        .agg(count("*").alias("card_count"))
    )
    return join_dimension(ratio_stats, card_counts, group_keys).select(
        *group_keys,
        col("row_count").alias("listing_count"),
        "card_count",
        "lower_quartile",
        "median_ratio",
        "upper_quartile",
    )


def find_outliers(
    asks: DataFrame, iqr_multiplier: float = 1.5, min_group_size: int = 5
) -> DataFrame:
    """Return asks more than ``iqr_multiplier`` interquartile ranges outside the quartiles for their card and grade."""
    latest_asks = get_latest_asks(asks)
    group_keys = ["card_id", "grade_value"]
    quartiles = describe_groups(latest_asks, group_keys, "ask", QUARTILES).filter(
        col("row_count") >= min_group_size
    )
    ask = col("ask")
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    fence_offset = iqr_multiplier * (q3 - q1)
    side = when(ask < q1 - fence_offset - _FENCE_MARGIN, "low").when(
        ask > q3 + fence_offset + _FENCE_MARGIN, "high"
    )
    outliers = join_dimension(
        latest_asks, quartiles, group_keys, where=side.isNotNull()
    )
    return outliers.select(
        "card_id", "listing_id", "grade_value", ask, q1, q3, side.alias("side")
    )
