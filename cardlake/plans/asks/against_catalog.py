"""Compare asking prices for ungraded cards with catalogue prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, max_by, when

from cardlake.operators.joins import join_as_of, join_dimension
from cardlake.operators.quantiles import describe_groups
from cardlake.plans.asks.fact import filter_ungraded_asks
from cardlake.plans.catalog.history import max_card_prices

UNDERPRICED_RATIO = 0.8


def with_market_price(asks: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join ungraded asks to the latest catalogue price and add ``price_ratio``, dropping unmatched asks."""
    prices = max_card_prices(quotes.filter(col("market_price") > 0)).toDF(
        "card_id", "market_date", "market_price"
    )
    ungraded_asks = filter_ungraded_asks(asks).select(
        "card_id", "listing_id", "ingestion_date", "ask"
    )
    joined = join_as_of(
        ungraded_asks, prices, ["card_id"], "ingestion_date", "market_date"
    )
    return joined.withColumn("price_ratio", col("ask") / col("market_price"))


def find_underpriced_asks(
    asks: DataFrame, quotes: DataFrame, max_ratio: float = UNDERPRICED_RATIO
) -> DataFrame:
    """Return ungraded asks below ``max_ratio`` times the card's catalogue price as of their ingestion date."""
    return with_market_price(asks, quotes).filter(col("price_ratio") < max_ratio)


def compute_leaderboard_spread(leaderboard: DataFrame, asks: DataFrame) -> DataFrame:
    """Compare each leaderboard price with the latest ungraded ask per listing in the week starting on its date."""
    leaderboard_keys = ["price_date", "card_id"]
    in_week = datediff("ingestion_date", "price_date").between(0, 6)
    latest_asks = (
        join_dimension(
            filter_ungraded_asks(asks),
            leaderboard.select(*leaderboard_keys),
            ["card_id"],
            where=in_week,
        )
        .groupBy(*leaderboard_keys, "listing_id")
        .agg(max_by("ask", "ingestion_date").alias("ask"))
    )
    weekly_stats = describe_groups(
        latest_asks, leaderboard_keys, "ask", {"median_ask": 0.5}
    )
    price = col("max_market_price")
    return join_dimension(leaderboard, weekly_stats, leaderboard_keys, "left").select(
        *leaderboard_keys,
        "rank",
        price,
        coalesce("row_count", lit(0)).alias("listing_count"),
        col("min_value").alias("min_ask"),
        "median_ask",
        when(price > 0, col("median_ask") / price).alias("ask_ratio"),
    )
