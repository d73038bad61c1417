"""Per-card aggregates of marketplace listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from cardlake.operators.joins import join_as_of
from cardlake.operators.quantiles import describe_groups
from cardlake.plans.catalog.leaderboard import latest_price_date
from cardlake.sources.lake import Lake
from cardlake.tables import MARKET_SNAPSHOT, MARKET_SUMMARY

BASE_CURRENCY = "USD"


def summarize_market(
    snapshots: DataFrame,
    price_date: dt.date | Column | None,
    currency: str = BASE_CURRENCY,
) -> DataFrame:
    """Compute each card's min, exact median and max price, and total, graded and ungraded listing counts.

    Only rows in ``currency`` are included. A listing is counted in every snapshot it appears in.
    """
    listings = snapshots.filter(col("currency") == currency)
    count_conditions = {
        "graded_listing_count": col("is_graded"),
        "ungraded_listing_count": ~col("is_graded"),
    }
    return describe_groups(
        listings, ["card_id"], "price_value", {"median_price": 0.5}, count_conditions
    ).select(
        "card_id",
        lit(price_date).cast("date").alias("price_date"),
        col("row_count").alias("listing_count"),
        col("min_value").alias("min_price"),
        "median_price",
        col("max_value").alias("max_price"),
        *count_conditions,
    )


def publish_summary(
    lake: Lake, currency: str = BASE_CURRENCY, latest_only: bool = False
) -> DataFrame:
    """Overwrite the summary table using all stored snapshots, or only the latest if ``latest_only``.

    Rows are stamped with the stored leaderboard's latest price date.
    """
    snapshots = (
        lake.read_latest(MARKET_SNAPSHOT) if latest_only else lake.read(MARKET_SNAPSHOT)
    )
    return lake.replace(
        MARKET_SUMMARY, summarize_market(snapshots, latest_price_date(lake), currency)
    )


def summarize_in_usd(snapshots: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Summarize prices per card and day, converted to USD at the latest FX rate as of that day."""
    rate = when(col("currency") == BASE_CURRENCY, 1.0).otherwise(col("usd_per_unit"))
    with_rates = join_as_of(
        snapshots, fx_rates, ["currency"], "ingestion_date", "rate_date", "left"
    )
    converted = with_rates.withColumn("usd", col("price_value") * rate)
    return describe_groups(
        converted, ["card_id", "ingestion_date"], "usd", {"median_usd": 0.5}
    ).select(
        "card_id",
        "ingestion_date",
        col("row_count").alias("listing_count"),
        col("value_count").alias("converted_count"),
        col("min_value").alias("min_usd"),
        "median_usd",
        col("max_value").alias("max_usd"),
    )
