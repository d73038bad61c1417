"""Resolve listings found under multiple cards, and group cards by shared listings and listings by shared photos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    isnotnull,
    lit,
    max_by,
    when,
)

from cardlake.functions.titles import CONFIDENCES, TRUSTED_CONFIDENCES
from cardlake.operators.components import with_group_statistics
from cardlake.operators.joins import join_dimension
from cardlake.sources.scratch import materialize

# A photo used by more listings than this is treated as a stock image, not a photo of one physical card.
MAX_LISTINGS_PER_PHOTO = 20


def resolve_shared_listings(staged: DataFrame) -> DataFrame:
    """Resolve each listing found under multiple cards on the same day to its single best match, if any.

    The outcome is ``unmatched`` if no match has a trusted confidence, otherwise ``resolved`` or ``ambiguous``.
    """
    levels = lit(list(CONFIDENCES))
    per_card = (
        staged.filter(isnotnull("listing_id"))
        .groupBy("listing_id", "ingestion_date", "card_id")
        .agg(
            F.max(
                array_position(levels, col("title_match_confidence")).cast("int")
            ).alias("level")
        )
    )
    counts_by_level = array(
        *(count_if(col("level") == level + 1) for level in range(len(CONFIDENCES)))
    )
    per_listing = per_card.groupBy("listing_id", "ingestion_date").agg(
        count("*").alias("card_count"),
        element_at(levels, F.max("level")).alias("best_confidence"),
        element_at(counts_by_level, F.max("level")).alias("best_count"),
        max_by("card_id", "level").alias("best_card"),
    )
    outcome = (
        when(~col("best_confidence").isin(*TRUSTED_CONFIDENCES), "unmatched")
        .when(col("best_count") == 1, "resolved")
        .otherwise("ambiguous")
    )
    return (
        per_listing.filter(col("card_count") > 1)
        .withColumn("outcome", outcome)
        .withColumn("card_id", when(col("outcome") == "resolved", col("best_card")))
        .drop("best_card")
    )


def group_confusable_cards(staged: DataFrame) -> DataFrame:
    """Group cards into connected components linked by shared, non-rejected listings."""
    accepted = staged.filter(
        isnotnull("listing_id") & (col("title_match_confidence") != "reject")
    )
    card_listings = materialize(accepted.select("card_id", "listing_id").distinct())
    edges = _build_shared_value_edges(card_listings, "card_id", "listing_id")
    return with_group_statistics(
        card_listings.select("card_id").distinct(), "card_id", edges
    )


def group_relistings(
    raw_listings: DataFrame, max_listings_per_photo: int = MAX_LISTINGS_PER_PHOTO
) -> DataFrame:
    """Group listings into connected components by shared photos, with each group's first and last seen dates."""
    listings = raw_listings.filter(isnotnull("listing_id"))
    urls = array_append(
        coalesce("thumbnails.image_url", array()), col("image.image_url")
    )
    photos = listings.select("listing_id", explode(urls).alias("photo")).filter(
        col("photo") != ""
    )
    edges = _build_shared_value_edges(
        photos.distinct(), "listing_id", "photo", max_listings_per_photo
    )

    listing_dates = listings.groupBy("listing_id").agg(
        F.min("ingestion_date").alias("first_seen"),
        F.max("ingestion_date").alias("last_seen"),
    )
    group_aggs = F.min("first_seen").alias("group_first_seen"), F.max(
        "last_seen"
    ).alias("group_last_seen")
    return with_group_statistics(listing_dates, "listing_id", edges, *group_aggs)


def _build_shared_value_edges(
    pairs: DataFrame, member_col: str, value_col: str, max_members: int | None = None
) -> DataFrame:
    """Build an edge from each member to the smallest member sharing its value, so n members need only n edges."""
    hubs = pairs.groupBy(value_col).agg(
        F.min(member_col).alias("b"), count("*").alias("members")
    )
    hubs = hubs.filter(col("members") > 1)
    if max_members is not None:
        hubs = hubs.filter(col("members") <= max_members)
    return join_dimension(pairs, hubs, [value_col]).select(
        col(member_col).alias("a"), "b"
    )
