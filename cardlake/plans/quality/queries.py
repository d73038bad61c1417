"""Data quality queries over a directory of input tables. Output tables are written to a scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators.execution import spread
from cardlake.plans.catalog import files as catalog_files
from cardlake.plans.catalog.queries import load_catalog_files
from cardlake.plans.listings import files as listing_files
from cardlake.plans.listings.queries import (
    load_listing_files,
    load_listings,
    load_match_cards,
)
from cardlake.plans.quality import catalog, keys, listings
from cardlake.sources.inputs import read_input
from cardlake.sources.lake import Lake
from cardlake.sources.scratch import materialize
from cardlake.tables import RAW_LISTINGS, SEARCH_PAGES, STAGED_CARDS, STAGED_PRICES


def catalog_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed catalog file can be loaded, with the reason."""
    return catalog_files.audit_files(load_catalog_files(spark, data_dir))


def listing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed marketplace file can be loaded, with the reason."""
    cards = read_input(spark, data_dir, STAGED_CARDS)
    return listing_files.audit_files(load_listing_files(spark, data_dir), cards)


def catalog_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check landed cards and prices for missing required values, per ingestion date and column."""
    return catalog.report_nulls(
        materialize(catalog_files.parse_files(load_catalog_files(spark, data_dir)))
    )


def catalog_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected fields in the card JSON per ingestion date."""
    return catalog.report_field_drift(load_catalog_files(spark, data_dir))


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards with a market price per ingestion date and set."""
    cards, prices = (
        read_input(spark, data_dir, table) for table in (STAGED_CARDS, STAGED_PRICES)
    )
    return catalog.report_price_coverage(cards, prices)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that violate each table's grain, distinguishing harmless duplicates from conflicts."""
    tables = (
        read_input(spark, data_dir, table)
        for table in (STAGED_CARDS, STAGED_PRICES, RAW_LISTINGS)
    )
    return keys.audit_duplicate_keys(*tables)


def orphan_card_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report card IDs referenced by prices, listings or searches but missing from the catalog."""
    audited_tables = (STAGED_PRICES, RAW_LISTINGS, SEARCH_PAGES)
    tables = {
        table.name: read_input(spark, data_dir, table) for table in audited_tables
    }
    return keys.audit_orphans(tables, read_input(spark, data_dir, STAGED_CARDS))


def match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings skipped, filtered out or assigned each confidence level, per crawl."""
    raw_listings = spread(read_input(spark, data_dir, RAW_LISTINGS))
    return listings.report_match_funnel(raw_listings, load_match_cards(spark, data_dir))


def listing_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged listings that are missing a required value or cannot be cast to a declared type."""
    quarantined = listings.enforce_listing_types(
        Lake.scratch(spark), materialize(load_listings(spark, data_dir))
    )
    return quarantined.select(
        "listing_id",
        "card_id",
        "price_date",
        "ingestion_date",
        "price_value",
        "currency",
        "violations",
    )
