"""Listing churn and survival analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    posexplode,
    product,
    sort_array,
    unix_date,
    when,
)

from cardlake.operators.joins import join_dimension
from cardlake.operators.ranking import first_per_key
from cardlake.plans.asks.against_catalog import UNDERPRICED_RATIO, with_market_price


def compute_listing_churn(raw_listings: DataFrame) -> DataFrame:
    """Count retained, new, returning and delisted listings per card and crawl, relative to its previous crawl.

    Each observation is paired with the listing's previous one, and the date pairs are counted first.
    This pre-aggregation keeps each card's window partition bounded by the number of date pairs.
    """
    listings = (
        raw_listings.filter(isnotnull("listing_id"))
        .groupBy("card_id", "listing_id")
        .agg(sort_array(collect_set("ingestion_date")).alias("days"))
    )
    observations = listings.select(
        "card_id", "days", posexplode("days").alias("index", "ingestion_date")
    )
    pair_counts = observations.groupBy(
        "card_id", "ingestion_date", get("days", col("index") - 1).alias("since")
    ).count()

    card_window = Window.partitionBy("card_id")
    prior_dates_window = card_window.orderBy(unix_date("ingestion_date")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    prev_seen = col("since")
    prev_crawl = col("previous_date")
    predicates = {
        "kept_count": prev_seen == prev_crawl,
        "new_count": prev_seen.isNull(),
        "returned_count": prev_seen < prev_crawl,
    }
    crawl_counts = (
        pair_counts.withColumn(
            "previous_date", F.max("ingestion_date").over(prior_dates_window)
        )
        .groupBy("card_id", "ingestion_date", "previous_date")
        .agg(
            F.sum("count").alias("listing_count"),
            *(
                F.sum(when(pred, col("count")).otherwise(0)).alias(name)
                for name, pred in predicates.items()
            ),
        )
    )
    prev_listing_count = lag("listing_count", default=0).over(
        card_window.orderBy("ingestion_date")
    )
    return crawl_counts.withColumn("gone_count", prev_listing_count - col("kept_count"))


def compute_survival_curves(
    asks: DataFrame,
    quotes: DataFrame,
    raw_listings: DataFrame,
    max_ratio: float = UNDERPRICED_RATIO,
) -> DataFrame:
    """Compute Kaplan-Meier curves of time on the market for underpriced versus other listings.

    A listing enters at its first ask, provided that ask is ungraded and has a catalogue price. It is
    considered delisted at its card's first crawl after its last observation. If there is no such
    crawl, it is right-censored and is at risk only until that observation.
    """
    listing_keys = ["card_id", "listing_id"]
    first_asks = with_market_price(
        first_per_key(asks, listing_keys, ["ingestion_date"]), quotes
    )
    last_seen = raw_listings.groupBy(*listing_keys).agg(
        F.max("ingestion_date").alias("last_seen")
    )
    crawls = raw_listings.select(
        "card_id", col("ingestion_date").alias("last_seen")
    ).distinct()
    crawls = crawls.withColumn(
        "left_on",
        lead("last_seen").over(Window.partitionBy("card_id").orderBy("last_seen")),
    )
    lifetimes = join_dimension(
        join_dimension(first_asks, last_seen, listing_keys),
        crawls,
        ["card_id", "last_seen"],
    )

    duration_counts = lifetimes.groupBy(
        (col("price_ratio") < max_ratio).alias("is_underpriced"),
        datediff(coalesce("left_on", "last_seen"), "ingestion_date").alias(
            "duration_days"
        ),
    ).agg(
        count("left_on").alias("left_count"),
        count_if(isnull("left_on")).alias("open_count"),
    )
    cohort_window = Window.partitionBy("is_underpriced")
    at_risk = F.sum(col("left_count") + col("open_count")).over(
        cohort_window.orderBy(desc("duration_days"))
    )
    survival = product(1 - col("left_count") / col("at_risk_count")).over(
        cohort_window.orderBy("duration_days")
    )
    risk_table = duration_counts.select(
        "is_underpriced",
        "duration_days",
        at_risk.alias("at_risk_count"),
        "left_count",
        "open_count",
    )
    return risk_table.withColumn("survival_share", survival)
