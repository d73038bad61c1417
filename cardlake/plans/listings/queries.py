"""Marketplace jobs that read a directory of input tables and publish to a scratch lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators.execution import run_concurrently, spread
from cardlake.plans.catalog.dimensions import publish_card_master
from cardlake.plans.catalog.queries import (
    load_cards,
    load_latest_price_date,
    store_leaderboard,
)
from cardlake.plans.listings import chain, snapshots, staging, summary, titles
from cardlake.sources.inputs import read_input
from cardlake.sources.lake import Lake
from cardlake.sources.scratch import materialize
from cardlake.tables import (
    FX_RATES,
    LISTING_FILES,
    MARKET_SNAPSHOT,
    RAW_LISTINGS,
    STAGED_CARDS,
    STAGED_LISTINGS,
)


def load_match_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the card dimension columns used for title matching."""
    return load_cards(spark, data_dir, *titles.MATCH_ATTRIBUTES)


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staged listings from all historical crawls."""
    raw = spread(read_input(spark, data_dir, RAW_LISTINGS))
    return staging.build_staged_listings(raw, load_match_cards(spark, data_dir))


def load_scored_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct (searched card, title) pair across all historical crawls."""
    raw = read_input(spark, data_dir, RAW_LISTINGS)
    return titles.rate_titles(
        titles.distinct_titles(raw), load_match_cards(spark, data_dir)
    )


def load_snapshots(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load snapshot rows for all historical crawls, including card ID, ingestion date and ``columns``."""
    return snapshots.filter_publishable_listings(
        _materialize_listings(spark, data_dir, columns)
    )


def load_latest_snapshot(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the card ID, ingestion date and ``columns`` of the latest historical snapshot."""
    raw = read_input(spark, data_dir, RAW_LISTINGS)
    cards = load_match_cards(spark, data_dir)
    return snapshots.stage_latest_snapshot(
        raw, cards, ["card_id", "ingestion_date", *columns]
    )


def load_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_input(spark, data_dir, LISTING_FILES))


def store_snapshots(lake: Lake, data_dir: str) -> DataFrame:
    """Write the snapshots of all historical crawls to ``lake``."""
    staged = _materialize_listings(lake.spark, data_dir, MARKET_SNAPSHOT.columns)
    return snapshots.publish_snapshot_history(lake, staged)


def store_listings(lake: Lake, data_dir: str) -> DataFrame:
    """Write the staged listings of all historical crawls to ``lake``."""
    raw = spread(read_input(lake.spark, data_dir, RAW_LISTINGS))
    return staging.restage_listings(lake, raw, load_match_cards(lake.spark, data_dir))


def _materialize_listings(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Materialize the staged listings, which snapshots scan twice, so title matching runs only once."""
    required_cols = dict.fromkeys(
        [
            "card_id",
            "listing_id",
            "title_match_confidence",
            *snapshots.CRAWL_KEYS,
            *columns,
        ]
    )
    return materialize(load_listings(spark, data_dir).select(*required_cols))


def title_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct title and extract its card number and grade."""
    return titles.parse_titles(read_input(spark, data_dir, RAW_LISTINGS))


def card_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's title match keys: base name, normalized set name and card number."""
    return titles.build_match_keys(load_match_cards(spark, data_dir))


def non_card_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles flagged as fakes or merchandise, with the rules they matched."""
    return titles.screen_titles(read_input(spark, data_dir, RAW_LISTINGS))


def title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's match confidence against the searched card."""
    return load_scored_titles(spark, data_dir).select(
        "card_id",
        "title",
        "name_match",
        "number_match",
        "set_match",
        "title_match_confidence",
    )


def listing_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all landed marketplace files and return the staged listings."""
    lake = Lake.scratch(spark)
    cards = materialize(load_match_cards(spark, data_dir))
    staging.stage_listing_files(lake, load_listing_files(spark, data_dir), cards)
    return lake.read(STAGED_LISTINGS)


def listing_restage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staged listings of all historical crawls from their raw rows."""
    return store_listings(Lake.scratch(spark), data_dir)


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confidently matched listings from the latest crawl of the latest price date."""
    lake = Lake.scratch(spark)
    store_listings(lake, data_dir)
    return snapshots.publish_snapshot(lake)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily snapshots as if one had been published after each historical crawl."""
    return store_snapshots(Lake.scratch(spark), data_dir)


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize USD listings per card: min, median and max price, and total, graded and ungraded counts."""
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        lambda: store_snapshots(lake, data_dir),
        lambda: store_leaderboard(lake, data_dir),
    )
    return summary.publish_summary(lake)


def all_currency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listings per card and day, converting foreign-currency prices to USD."""
    prices = load_snapshots(spark, data_dir, "price_value", "currency")
    return summary.summarize_in_usd(prices, read_input(spark, data_dir, FX_RATES))


def listing_files_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files into a lake seeded with historical crawls and return the card summary."""
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        lambda: store_listings(lake, data_dir),
        lambda: publish_card_master(lake, read_input(spark, data_dir, STAGED_CARDS)),
        lambda: store_leaderboard(lake, data_dir),
    )
    return chain.run_listing_chain(lake, load_listing_files(spark, data_dir))


def current_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest snapshot per card, excluding asking prices from earlier days."""
    latest = load_latest_snapshot(
        spark, data_dir, "price_value", "currency", "is_graded"
    )
    return summary.summarize_market(latest, load_latest_price_date(spark, data_dir))
