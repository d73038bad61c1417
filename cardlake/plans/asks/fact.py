"""The cleaned asking-price fact table shared by the marketplace analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, lower, nullif, trim

from cardlake.plans.listings.snapshots import is_well_matched
from cardlake.plans.listings.summary import BASE_CURRENCY

UNKNOWN_CONDITION = "unknown"


def build_daily_asks(staged_listings: DataFrame) -> DataFrame:
    """Return one positive USD price per well-matched listing, card and day.

    Same-day observations are aggregated to the lowest ask, highest grade and alphabetically first condition.
    ``is_latest`` marks the most recent day for each card and listing.
    """
    price = col("price_value")
    condition = nullif(lower(trim("item_condition")), lit(""))
    latest_date = F.max("ingestion_date").over(
        Window.partitionBy("card_id", "listing_id")
    )
    return (
        staged_listings.filter(
            is_well_matched() & (col("currency") == BASE_CURRENCY) & (price > 0)
        )
        .groupBy("card_id", "listing_id", "ingestion_date")
        .agg(
            F.min(price).alias("ask"),
            F.max("grade_value").alias("grade_value"),
            coalesce(F.min(condition), lit(UNKNOWN_CONDITION)).alias("condition_label"),
        )
        .withColumn("is_latest", col("ingestion_date") == latest_date)
    )


def get_latest_asks(asks: DataFrame) -> DataFrame:
    """Return the latest ask for each card and listing."""
    return asks.filter("is_latest")


def filter_ungraded_asks(asks: DataFrame) -> DataFrame:
    return asks.filter(isnull("grade_value"))
