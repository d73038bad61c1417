"""Ingestion jobs that read from a directory of input tables and publish to a scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans.catalog.queries import (
    load_cards,
    load_catalog_files,
    store_leaderboard,
)
from cardlake.plans.ingestion import archive, crawl, export, pages, pulls, requests
from cardlake.plans.listings.queries import load_match_cards
from cardlake.sources.inputs import read_input
from cardlake.sources.lake import Lake
from cardlake.sources.scratch import materialize
from cardlake.tables import (
    CATALOG_FETCHES,
    CATALOG_FILES,
    SEARCH_PAGES,
    STAGED_LISTINGS,
)

_SEARCH_ATTRIBUTES = ("card_name", "set_name", "card_number")


def catalog_pull_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the manifests of failed pages for the full catalogue pulls."""
    fetches = read_input(spark, data_dir, CATALOG_FETCHES)
    return pulls.write_manifests(Lake.scratch(spark), fetches).drop("written_at")


def catalog_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest's recovered and remaining failed pages after backfill."""
    lake = Lake.scratch(spark)
    fetches = read_input(spark, data_dir, CATALOG_FETCHES)
    pulls.write_manifests(lake, fetches)
    return pulls.reconcile_backfills(lake, fetches)


def catalog_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing catalogue pages for each run."""
    return pulls.find_page_gaps(read_input(spark, data_dir, CATALOG_FETCHES))


def raw_zone_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed catalogue files and return each file's path, size and checksum."""
    lake = Lake.scratch(spark)
    archive.archive_files(lake, read_input(spark, data_dir, CATALOG_FILES))
    return archive.build_archive_inventory(lake)


def catalog_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full card records of each landed pull and backfill as JSON Lines and read them back."""
    lake = Lake.scratch(spark)
    export.export_cards(lake, load_catalog_files(spark, data_dir))
    return export.read_exported_cards(lake)


def search_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan searches for the ten highest-priced cards on the latest leaderboard."""
    lake = Lake.scratch(spark)
    store_leaderboard(lake, data_dir)
    return requests.plan_searches(
        lake, load_cards(spark, data_dir, *_SEARCH_ATTRIBUTES)
    )


def paged_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four page requests for every card in the catalogue."""
    return requests.build_paged_requests(
        load_cards(spark, data_dir, *_SEARCH_ATTRIBUTES)
    )


def listing_page_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the payload of each successful search and return one row per item."""
    payloads = pages.land_payloads(
        Lake.scratch(spark), read_input(spark, data_dir, SEARCH_PAGES)
    )
    return pages.explode_payload_entries(payloads)


def search_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, item count and price range of each search."""
    return pages.report_searches(read_input(spark, data_dir, SEARCH_PAGES))


def search_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passed and failed searches in each crawl."""
    return pages.aggregate_report_totals(search_run_report(spark, data_dir))


def search_pages_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all search result pages into landed payloads, then stage and return their listings."""
    lake = Lake.scratch(spark)
    cards = materialize(load_match_cards(spark, data_dir))
    crawl.run_crawl_chain(lake, read_input(spark, data_dir, SEARCH_PAGES), cards)
    return lake.read(STAGED_LISTINGS)
