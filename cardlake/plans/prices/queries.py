"""Catalogue price analytics that read a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans.catalog.queries import load_cards, load_quotes
from cardlake.plans.prices import cards, series, sets


def price_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variant prices added, changed or removed by each pull."""
    return series.build_change_feed(load_quotes(spark, data_dir))


def weekly_price_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 50 gainers and losers."""
    return series.rank_weekly_movers(load_quotes(spark, data_dir))


def price_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant price with its four-week rolling mean and dispersion, and its drawdown from the peak."""
    return series.compute_rolling_stats(load_quotes(spark, data_dir))


def price_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps left by missed pulls with the last known price."""
    return series.forward_fill_prices(load_quotes(spark, data_dir))


def latest_card_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's latest price and the corresponding variant."""
    return cards.get_latest_prices(load_quotes(spark, data_dir))


def variant_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot variant prices into one row per card and week."""
    return cards.pivot_prices_by_type(load_quotes(spark, data_dir))


def stale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices not updated for over two weeks, or with an unparseable or future update date."""
    return cards.find_suspect_prices(load_quotes(spark, data_dir))


def top_cards_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priced cards per set and week, with their share of the set's value."""
    return sets.rank_cards_per_set(
        load_quotes(spark, data_dir), load_cards(spark, data_dir, "set_id")
    )


def set_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each set's chained weekly price index."""
    return sets.compute_price_index(
        load_quotes(spark, data_dir), load_cards(spark, data_dir, "set_id")
    )


def catalog_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly total and median card value by set and rarity, with subtotals for each and a grand total."""
    return sets.compute_value_rollup(
        load_quotes(spark, data_dir), load_cards(spark, data_dir, "set_id", "rarity")
    )
