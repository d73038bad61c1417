"""Card detail records: attributes, latest price, price history and marketplace summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)

from cardlake.functions.parsing import parse_slash_date

CARD_COLUMNS = (
    "card_id",
    "card_name",
    "set_name",
    "card_number",
    "rarity",
    "release_date",
    "image_small_url",
    "image_large_url",
)
MARKET_COLUMNS = (
    "listing_count",
    "min_price",
    "median_price",
    "max_price",
    "graded_listing_count",
    "ungraded_listing_count",
)


def build_card_details(
    cards: DataFrame,
    history: DataFrame,
    summary: DataFrame,
    card_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Build a detail record per card, optionally filtered to ``card_ids``. Unknown IDs are ignored.

    ``price_history`` combines all of a card's variants, sorted ascending by date and price; the latest
    price is its last entry. It has one entry per variant and price date, so its size is independent
    of listing volume.
    """
    if card_ids is not None:
        is_requested = col("card_id").isin(list(card_ids))
        cards, history, summary = (
            df.filter(is_requested) for df in (cards, history, summary)
        )

    price_points = sort_array(collect_list(struct("price_date", "market_price")))
    histories = history.groupBy("card_id").agg(price_points.alias("price_history"))
    latest = try_element_at("price_history", lit(-1))
    return (
        cards.withColumn("release_date", parse_slash_date(col("release_date")))
        .join(histories, "card_id", "left")
        .join(summary, "card_id", "left")
        .select(
            *CARD_COLUMNS,
            latest["price_date"].alias("latest_price_date"),
            latest["market_price"].alias("latest_market_price"),
            coalesce("price_history", array()).alias("price_history"),
            col("price_date").alias("summary_price_date"),
            *MARKET_COLUMNS,
        )
    )


def to_nested_records(details: DataFrame) -> DataFrame:
    """Nest each record's columns under ``card``, ``latest_price``, ``price_history`` and ``market``."""
    market = struct(col("summary_price_date").alias("price_date"), *MARKET_COLUMNS)
    return details.select(
        struct(*CARD_COLUMNS).alias("card"),
        try_element_at("price_history", lit(-1)).alias("latest_price"),
        "price_history",
        when(isnotnull("listing_count"), market).alias("market"),
    )


def to_json_records(details: DataFrame) -> DataFrame:
    """Return each card's ID and its nested ``record`` serialized as JSON, including null fields."""
    record = to_json(struct("*"), {"ignoreNullFields": "false"})
    return to_nested_records(details).select("card.card_id", record.alias("record"))
