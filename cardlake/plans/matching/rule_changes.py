"""Dry-run proposed word lists against historical crawls before restaging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cardlake.functions.text import NAME_DESCRIPTORS, base_name
from cardlake.functions.titles import NON_CARD_KEYWORDS, is_non_card, match_confidence
from cardlake.operators.execution import with_columns_once
from cardlake.plans.listings.titles import build_match_keys, score_against_keys


def evaluate_rule_changes(
    raw_listings: DataFrame,
    cards: DataFrame,
    keywords: Sequence[str] = NON_CARD_KEYWORDS,
    descriptors: Sequence[str] = NAME_DESCRIPTORS,
) -> DataFrame:
    """Find listings of known cards whose non-card flag or match confidence would change under these lists.

    Both lists must be normalized (lowercase, single spaces). Returns one row per card, listing
    and title, with its row count and first and last seen dates. Nothing is written.
    """
    group_keys = ["card_id", "listing_id", "title"]
    aggs = {
        "row_count": count("*"),
        "first_seen": F.min("ingestion_date"),
        "last_seen": F.max("ingestion_date"),
    }
    listings = raw_listings.fillna({"title": ""})
    listing_stats = listings.groupBy(*group_keys).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    match_keys = build_match_keys(
        cards, base_name(col("card_name"), descriptors).alias("proposed_name")
    )

    normalized = col("title_normalized")
    new_name_match = normalized.contains(col("proposed_name"))
    comparison_cols = {
        "old_non_card": col("is_non_card"),
        "new_non_card": is_non_card(normalized, keywords),
        "old_confidence": col("title_match_confidence"),
        "new_confidence": match_confidence(
            new_name_match, col("number_match"), col("set_match")
        ),
    }
    compared = with_columns_once(
        score_against_keys(listing_stats, match_keys), **comparison_cols
    )
    changed = compared.filter(
        "old_non_card != new_non_card OR old_confidence != new_confidence"
    )
    return changed.select(*group_keys, *comparison_cols, *aggs)
