"""Set-level price aggregates: top cards by price, a price index, and rollups by set and rarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lag,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from cardlake.operators.joins import join_dimension
from cardlake.operators.quantiles import describe_groups
from cardlake.operators.ranking import top_k_per_group
from cardlake.plans.catalog.history import VARIANT_KEYS, max_card_prices, variant_prices
from cardlake.plans.catalog.leaderboard import price_desc_order

INDEX_BASE = 100
UNKNOWN_RARITY = "unknown"

_ROLLUP_LEVELS = {
    "set_rarity": ("set_id", "rarity"),
    "set": ("set_id",),
    "rarity": ("rarity",),
    "all": (),
}


def rank_cards_per_set(
    quotes: DataFrame, cards: DataFrame, top_k: int = 10
) -> DataFrame:
    """Rank the ``top_k`` highest-priced cards per set and date, with their share of the set's total value."""
    group_keys = ["price_date", "set_id"]
    prices = join_dimension(
        max_card_prices(quotes), cards.select("card_id", "set_id"), ["card_id"]
    )
    totals = prices.groupBy(*group_keys).agg(
        F.sum("max_market_price").alias("set_value")
    )
    share = try_divide("max_market_price", "set_value").alias("value_share")
    top_cards = top_k_per_group(prices, group_keys, price_desc_order(), top_k)
    return top_cards.join(totals, group_keys).select(
        *group_keys, "rank", "card_id", "max_market_price", share
    )


def compute_price_index(quotes: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute a chain-linked price index per set. Each link compares only variants priced on both dates."""
    variant_window = Window.partitionBy(*VARIANT_KEYS).orderBy("price_date")
    lagged_prices = variant_prices(quotes.filter(col("market_price") > 0)).withColumns(
        {
            "since": lag("price_date").over(variant_window),
            "old_price": lag("market_price").over(variant_window),
        }
    )
    link = struct(
        "since",
        count("*").alias("matched"),
        (F.sum("market_price") / F.sum("old_price")).alias("ratio"),
    )
    shortest_links = (
        join_dimension(lagged_prices, cards.select("card_id", "set_id"), ["card_id"])
        .groupBy("set_id", "price_date", "since")
        .agg(link.alias("link"))
        .groupBy("set_id", "price_date")
        .agg(F.max("link").alias("link"))
    )
    set_window = Window.partitionBy("set_id").orderBy("price_date")
    is_consecutive = col("link.since") == lag("price_date").over(set_window)
    return shortest_links.select(
        "set_id",
        "price_date",
        when(is_consecutive, col("link.matched")).otherwise(0).alias("matched_count"),
        when(is_consecutive, col("link.ratio")).otherwise(1.0).alias("link_ratio"),
    ).withColumn("index_value", INDEX_BASE * product("link_ratio").over(set_window))


def compute_value_rollup(quotes: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute card count, total and exact median value per date: by set and rarity, by each alone, and overall."""
    attributes = cards.select("card_id", "set_id", "rarity").fillna(
        {"rarity": UNKNOWN_RARITY}
    )
    grouping_sets = (
        struct(
            lit(level).alias("group_level"),
            *(
                when(lit(name in level_cols), col(name)).alias(name)
                for name in ("set_id", "rarity")
            ),
        )
        for level, level_cols in _ROLLUP_LEVELS.items()
    )
    prices = join_dimension(max_card_prices(quotes), attributes, ["card_id"]).select(
        "price_date", "max_market_price", inline(array(*grouping_sets))
    )
    group_keys = ["price_date", "group_level", "set_id", "rarity"]
    return describe_groups(
        prices, group_keys, "max_market_price", {"median_value": 0.5}
    ).select(
        *group_keys,
        col("row_count").alias("card_count"),
        col("sum_value").alias("total_value"),
        "median_value",
    )
