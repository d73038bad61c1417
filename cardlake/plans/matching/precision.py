"""Evaluate rule-based title matching against human review labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from cardlake.plans.listings.titles import with_outcome


def compute_rule_precision(reviews: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute the labelled review count and the count and share of true matches for each rule outcome."""
    labelled = with_outcome(reviews.filter(isnotnull("is_match")), cards)
    counts = labelled.groupBy("outcome").agg(
        count("*").alias("review_count"), count_if("is_match").alias("match_count")
    )
    return counts.withColumn("match_share", col("match_count") / col("review_count"))
