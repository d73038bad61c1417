"""Single-pass approximate aggregations using mergeable sketches, with near-constant memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from cardlake.operators.joins import join_dimension
from cardlake.plans.listings.summary import BASE_CURRENCY

PRICE_QUANTILES = {"p10_price": 0.1, "p50_price": 0.5, "p90_price": 0.9}


def compute_price_quantiles(
    snapshots: DataFrame, cards: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p10, p50 and p90 USD prices per card, per set and overall, within ``rank_error``."""
    usd_prices = snapshots.filter(
        (col("currency") == BASE_CURRENCY) & isnotnull("price_value")
    )
    estimates = percentile_approx(
        "price_value", list(PRICE_QUANTILES.values()), int(1 / rank_error)
    )
    group_level = (
        when(grouping("card_id") == 0, "card")
        .when(grouping("set_id") == 0, "set")
        .otherwise("all")
    )
    return (
        join_dimension(usd_prices, cards.select("card_id", "set_id"), ["card_id"])
        .rollup("set_id", "card_id")
        .agg(
            group_level.alias("group_level"),
            count("*").alias("price_count"),
            estimates.alias("estimates"),
        )
        .select(
            "group_level",
            coalesce("card_id", "set_id", lit("")).alias("group_id"),
            "price_count",
            *(
                get("estimates", index).alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
        )
    )


def estimate_distinct_listings(
    raw_listings: DataFrame, cards: DataFrame, log2_buckets: int = 13
) -> DataFrame:
    """Estimate weekly and cumulative distinct listing counts per set and price date.

    The cumulative count merges the weekly HyperLogLog sketches. The default sketch size gives about 1% error.
    """
    listings_with_id = raw_listings.filter(isnotnull("listing_id"))
    # Hash the ids first because sketches ignore the empty string, which is a valid id.
    sketch = hll_sketch_agg(xxhash64("listing_id"), log2_buckets)
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("set_id").orderBy("price_date")
    )
    return (
        join_dimension(listings_with_id, cards.select("card_id", "set_id"), ["card_id"])
        .groupBy("set_id", "price_date")
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
        .withColumn("week_listings", hll_sketch_estimate("sketch"))
        .withColumn("cumulative_listings", hll_sketch_estimate(cumulative_sketch))
        .drop("sketch")
    )
