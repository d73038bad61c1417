"""Unmet demand in the request log: zero-result searches and crawl coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from cardlake.operators.calendar import latest_date
from cardlake.plans.catalog.leaderboard import filter_known_cards
from cardlake.plans.serving.search import find_matching_names, filter_valid_searches


def find_zero_result_terms(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the lowercased terms of valid searches that match no card, with their request counts."""
    term_counts = (
        filter_valid_searches(requests)
        .groupBy("pattern")
        .agg(count("*").alias("request_count"))
    )
    unmatched = term_counts.join(
        find_matching_names(term_counts, cards, limit=1), "pattern", "left_anti"
    )
    return unmatched.withColumnRenamed("pattern", "term")


def find_uncrawled_demand(
    requests: DataFrame, raw_listings: DataFrame, cards: DataFrame, days: int = 7
) -> DataFrame:
    """Return requested catalog cards with no listings in the ``days`` days ending at the latest crawl.

    Crawl searches are prioritized by price alone; this identifies cards to add based on popularity.
    """
    lookups = requests.filter(col("endpoint").isin("detail", "listings"))
    requested_cards = filter_known_cards(
        lookups.groupBy("card_id").agg(count("*").alias("request_count")), cards
    )
    last_crawls = raw_listings.groupBy("card_id").agg(
        F.max("ingestion_date").alias("last_crawled")
    )
    age_days = datediff(latest_date(last_crawls, "last_crawled"), "last_crawled")
    return requested_cards.join(last_crawls, "card_id", "left").filter(
        age_days.isNull() | (age_days >= days)
    )
