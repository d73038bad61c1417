"""Serving queries over a directory of input tables. Output tables are written to a scratch lake."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardlake.operators.execution import run_concurrently
from cardlake.plans.catalog.dimensions import publish_card_master
from cardlake.plans.catalog.history import rebuild_history, variant_prices
from cardlake.plans.catalog.queries import (
    load_cards,
    load_catalog_files,
    load_latest_price_date,
    load_quotes,
    store_leaderboard,
    store_staged_pulls,
)
from cardlake.plans.listings.queries import (
    load_latest_snapshot,
    load_listing_files,
    load_snapshots,
    store_listings,
    store_snapshots,
)
from cardlake.plans.listings.snapshots import publish_snapshot_history
from cardlake.plans.listings.summary import summarize_market
from cardlake.plans.serving import demand, detail, listings, refresh, search, views
from cardlake.sources.inputs import read_input
from cardlake.sources.lake import Lake
from cardlake.sources.scratch import materialize
from cardlake.tables import LOOKUP_REQUESTS, RAW_LISTINGS, STAGED_CARDS, STAGED_PRICES


def _load_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_latest_snapshot(
        spark, data_dir, "listing_id", "title", "price_value", "currency", "listing_url"
    )


def _catalog_publishers(lake: Lake, data_dir: str) -> list[Callable[[], object]]:
    return [
        lambda: publish_card_master(
            lake, read_input(lake.spark, data_dir, STAGED_CARDS)
        ),
        lambda: rebuild_history(lake, read_input(lake.spark, data_dir, STAGED_PRICES)),
        lambda: store_leaderboard(lake, data_dir),
    ]


def lake_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, card and date counts for the four published tables, queried through their SQL views."""
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        *_catalog_publishers(lake, data_dir),
        lambda: store_snapshots(lake, data_dir),
    )
    views.register_views(lake)
    return views.describe_views(spark)


def live_lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the card overview before a weekly refresh, after each stage and after a rerun.

    The views are registered only once, before the refresh.
    """
    lake = Lake.scratch(spark)
    prefix = f"lake_{uuid.uuid4().hex}_"
    overviews = []

    def capture_overview(stage: str) -> None:
        overviews.append(
            materialize(
                views.build_card_overview(spark, prefix).select(
                    lit(stage).alias("stage"), "*"
                )
            )
        )

    run_concurrently(
        spark,
        *_catalog_publishers(lake, data_dir),
        lambda: store_staged_pulls(lake, data_dir),
        lambda: publish_snapshot_history(lake, store_listings(lake, data_dir)),
    )
    views.register_views(lake, prefix)
    capture_overview("start")
    files = load_catalog_files(spark, data_dir), load_listing_files(spark, data_dir)
    refresh.refresh_lake(
        lake, *files, after_stage=capture_overview, snapshots_current=True
    )
    refresh.refresh_lake(lake, *files)
    capture_overview("rerun")
    views.drop_views(spark, prefix)
    return reduce(DataFrame.union, overviews)


def card_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all logged card name searches."""
    cards = load_cards(spark, data_dir, *search.RESULT_ATTRIBUTES)
    return search.build_search_results(
        read_input(spark, data_dir, LOOKUP_REQUESTS), cards
    )


def card_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail record for every card."""
    snapshots = load_snapshots(spark, data_dir, "price_value", "currency", "is_graded")
    summary = summarize_market(snapshots, load_latest_price_date(spark, data_dir))
    history = variant_prices(load_quotes(spark, data_dir))
    return detail.build_card_details(load_cards(spark, data_dir), history, summary)


def card_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all logged requests for a card's current listings."""
    requests = read_input(spark, data_dir, LOOKUP_REQUESTS)
    return listings.build_listing_results(
        requests, _load_current_listings(spark, data_dir)
    )


def cheapest_listings_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 cheapest current listings for each card."""
    return listings.get_first_page_per_card(_load_current_listings(spark, data_dir))


def unanswered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search terms that match no card, with their request counts."""
    requests = read_input(spark, data_dir, LOOKUP_REQUESTS)
    return demand.find_zero_result_terms(
        requests, load_cards(spark, data_dir, "card_name")
    )


def crawl_demand_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested cards that were not covered by the last week of crawls."""
    tables = (
        read_input(spark, data_dir, table)
        for table in (LOOKUP_REQUESTS, RAW_LISTINGS, STAGED_CARDS)
    )
    return demand.find_uncrawled_demand(*tables)
