"""Run the asking-price analytics on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans.asks import (
    against_catalog,
    best_value,
    distributions,
    fact,
    sketches,
    supply,
)
from cardlake.plans.catalog.queries import load_cards, load_leaderboard, load_quotes
from cardlake.plans.listings.queries import load_listings, load_snapshots
from cardlake.sources.inputs import read_input
from cardlake.sources.scratch import materialize
from cardlake.tables import RAW_LISTINGS


def _materialize_latest_asks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest asks so that jobs that scan them twice run title matching only once."""
    return materialize(fact.get_latest_asks(daily_asks(spark, data_dir)))


def daily_asks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one USD asking price per well-matched listing, card and day."""
    return fact.build_daily_asks(load_listings(spark, data_dir))


def underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ungraded listings priced below 80% of the catalogue price as of their ingestion date."""
    return against_catalog.find_underpriced_asks(
        daily_asks(spark, data_dir), load_quotes(spark, data_dir)
    )


def leaderboard_ask_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each leaderboard card's catalogue price with asks in the week starting on its price date."""
    leaderboard = materialize(load_leaderboard(spark, data_dir))
    return against_catalog.compute_leaderboard_spread(
        leaderboard, daily_asks(spark, data_dir)
    )


def grade_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ask statistics per card and grade, with the premium over ungraded copies."""
    return distributions.compute_grade_premiums(daily_asks(spark, data_dir))


def condition_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ungraded asks across stated conditions, by rarity."""
    asks = _materialize_latest_asks(spark, data_dir)
    return distributions.compare_conditions(asks, load_cards(spark, data_dir, "rarity"))


def ask_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asks that are outliers for their card and grade."""
    return distributions.find_outliers(_materialize_latest_asks(spark, data_dir))


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, retained and delisted listings per card and crawl."""
    return supply.compute_listing_churn(read_input(spark, data_dir, RAW_LISTINGS))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival rates by days on the market, for underpriced versus other listings."""
    raw_listings = read_input(spark, data_dir, RAW_LISTINGS)
    return supply.compute_survival_curves(
        daily_asks(spark, data_dir), load_quotes(spark, data_dir), raw_listings
    )


def best_value_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the listings that are Pareto-optimal on price and grade, per card and day."""
    return best_value.find_pareto_optimal_listings(
        materialize(daily_asks(spark, data_dir).select(*best_value.OFFER_COLUMNS))
    )


def approx_market_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 USD prices per card, per set and overall."""
    prices = load_snapshots(spark, data_dir, "price_value", "currency")
    return sketches.compute_price_quantiles(
        prices, load_cards(spark, data_dir, "set_id")
    )


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct listing counts per set."""
    raw_listings = read_input(spark, data_dir, RAW_LISTINGS)
    return sketches.estimate_distinct_listings(
        raw_listings, load_cards(spark, data_dir, "set_id")
    )
