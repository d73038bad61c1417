"""Uniqueness and referential integrity audits: duplicate keys and orphaned card IDs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from cardlake.operators.validation import assert_empty
from cardlake.tables import RAW_LISTINGS, STAGED_CARDS, STAGED_PRICES


def find_duplicate_keys(
    df: DataFrame, table_name: str, sub_key: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Find duplicate (card, ``sub_key``, ingestion date) keys and count their distinct versions of ``value_cols``."""
    key_cols = ["card_id", "sub_key", "ingestion_date"]
    versions = df.withColumn("sub_key", sub_key).groupBy(*key_cols, *value_cols).count()
    return (
        versions.groupBy(*key_cols)
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .filter(col("row_count") > 1)
        .select(lit(table_name).alias("table_name"), "*")
    )


def audit_duplicate_keys(
    staged_cards: DataFrame,
    staged_prices: DataFrame,
    raw_listings: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Return the duplicate keys that violate each table's grain.

    A ``version_count`` of 1 means harmless duplicates; more means conflicting values.
    With ``strict``, any duplicate key raises an error.
    """
    card_value_cols = [
        name
        for name in STAGED_CARDS.columns
        if name not in ("card_id", "ingestion_date")
    ]
    listings_with_id = raw_listings.filter(isnotnull("listing_id"))
    audits = (
        find_duplicate_keys(staged_cards, STAGED_CARDS.name, lit(""), card_value_cols),
        find_duplicate_keys(
            staged_prices,
            STAGED_PRICES.name,
            col("price_type"),
            ["market", "tcg_update_date"],
        ),
        find_duplicate_keys(
            listings_with_id,
            RAW_LISTINGS.name,
            col("listing_id"),
            ["title", "price.value", "price.currency"],
        ),
    )
    duplicates = reduce(DataFrame.union, audits)
    if strict:
        assert_empty(duplicates, "keys repeat")
    return duplicates


def audit_orphans(tables: Mapping[str, DataFrame], cards: DataFrame) -> DataFrame:
    """Return each table's card IDs that are missing from the catalog, with their row count and date range."""
    references = (
        df.groupBy(lit(name).alias("table_name"), "card_id").agg(
            count("*").alias("row_count"),
            F.min("ingestion_date").alias("first_date"),
            F.max("ingestion_date").alias("last_date"),
        )
        for name, df in tables.items()
    )
    orphans = reduce(DataFrame.union, references).join(
        cards.select("card_id").distinct(), "card_id", "left_anti"
    )
    return orphans.select(
        "table_name", "card_id", "row_count", "first_date", "last_date"
    )
