"""Run the streaming jobs to completion over a directory of input tables, writing to a scratch lake."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans.listings.queries import load_match_cards
from cardlake.sources.inputs import stream_input
from cardlake.sources.lake import Lake
from cardlake.sources.scratch import materialize
from cardlake.streaming import catalog, fetches, lifecycle, listings
from cardlake.tables import (
    CATALOG_FETCHES,
    CATALOG_FILES,
    LISTING_FILES,
    PRICE_HISTORY,
    RAW_LISTINGS,
    STAGED_LISTINGS,
    STAGED_PRICES,
)

log = logging.getLogger(__name__)


def stream_listing_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed marketplace files and return the staged listings."""
    lake = Lake.scratch(spark)
    files = stream_input(spark, data_dir, LISTING_FILES)
    listings.follow_listing_files(
        lake, files, materialize(load_match_cards(spark, data_dir))
    ).awaitTermination()
    return lake.read_or_empty(STAGED_LISTINGS)


def stream_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed catalogue files and return the price history."""
    lake = Lake.scratch(spark)
    catalog.follow_price_history(
        lake, stream_input(spark, data_dir, CATALOG_FILES)
    ).awaitTermination()
    return lake.read_or_empty(PRICE_HISTORY)


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current, previous and highest price for each variant."""
    lake = Lake.scratch(spark)
    catalog.follow_current_prices(
        lake, stream_input(spark, data_dir, STAGED_PRICES)
    ).awaitTermination()
    return catalog.read_current_prices(lake)


def stream_listing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated listing sightings that landed within a week of their crawl date."""
    lake = Lake.scratch(spark)
    listings.follow_sightings(
        lake, stream_input(spark, data_dir, RAW_LISTINGS)
    ).awaitTermination()
    return lake.read_or_empty(listings.SIGHTINGS)


def stream_weekly_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts and price statistics per card for well-matched USD listings."""
    lake = Lake.scratch(spark)
    raw_listings = stream_input(spark, data_dir, RAW_LISTINGS)
    listings.follow_weekly_market(
        lake, raw_listings, materialize(load_match_cards(spark, data_dir))
    ).awaitTermination()
    log.info(
        "%d rows came too late for the weekly figures",
        listings.count_late_market_rows(lake),
    )
    return lake.read_or_empty(listings.WEEKLY_MARKET)


def listing_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last seen dates, latest price and active status per card and listing."""
    lake = Lake.scratch(spark)
    lifecycle.follow_listing_state(
        lake, stream_input(spark, data_dir, RAW_LISTINGS)
    ).awaitTermination()
    return lifecycle.read_listing_state(lake)


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listing's sightings into active periods, split by gaps of more than a week."""
    lake = Lake.scratch(spark)
    lifecycle.follow_spells(
        lake, stream_input(spark, data_dir, RAW_LISTINGS)
    ).awaitTermination()
    return lifecycle.read_spells(lake)


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return USD price drops of at least 10% between sightings of a listing."""
    lake = Lake.scratch(spark)
    lifecycle.follow_price_drops(
        lake, stream_input(spark, data_dir, RAW_LISTINGS)
    ).awaitTermination()
    return lake.read_or_empty(lifecycle.PRICE_DROPS)


def stream_fetch_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed catalogue request with the retry that succeeded within an hour, if any."""
    lake = Lake.scratch(spark)
    fetches.follow_fetch_recoveries(
        lake, stream_input(spark, data_dir, CATALOG_FETCHES)
    ).awaitTermination()
    return lake.read_or_empty(fetches.FETCH_RECOVERIES).drop("request_month")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of total, failed and throttled catalogue requests."""
    lake = Lake.scratch(spark)
    fetches.follow_fetch_health(
        lake, stream_input(spark, data_dir, CATALOG_FETCHES)
    ).awaitTermination()
    return lake.read_or_empty(fetches.FETCH_HEALTH).drop("request_month")
