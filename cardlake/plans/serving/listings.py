"""Current listings per card, sorted by price and taken from the latest market-wide snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, lit, when

from cardlake.operators.joins import join_dimension
from cardlake.operators.ranking import top_k_per_group
from cardlake.plans.listings.snapshots import latest_snapshot
from cardlake.plans.serving.limits import (
    DEFAULT_LIMIT,
    MAX_LIMIT,
    validate_limit,
    filter_endpoint_requests,
)

SORT_PRICE_ASC = "price_asc"
SORT_PRICE_DESC = "price_desc"

_LISTING_COLUMNS = (
    "listing_id",
    "title",
    "price",
    "currency",
    "listing_url",
    "ingestion_date",
)


def _get_current_listings(snapshots: DataFrame) -> DataFrame:
    return (
        latest_snapshot(snapshots)
        .withColumnRenamed("price_value", "price")
        .select("card_id", *_LISTING_COLUMNS)
    )


def _price_sort_order(sort_order: Column) -> list[Column]:
    """Build sort expressions that order by price in the given direction, with null prices always last."""
    price = when(sort_order == SORT_PRICE_DESC, -col("price")).otherwise(col("price"))
    return [
        asc_nulls_last(column)
        for column in (price, "listing_id", "title", "currency", "listing_url")
    ]


def get_card_listings(
    snapshots: DataFrame,
    card_id: str,
    sort_order: str = SORT_PRICE_ASC,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return a card's first ``limit`` current listings across all currencies, or no rows for an unknown card."""
    validate_limit(limit)
    if sort_order not in (SORT_PRICE_ASC, SORT_PRICE_DESC):
        raise ValueError(
            f"sort order must be {SORT_PRICE_ASC} or {SORT_PRICE_DESC}, not {sort_order!r}"
        )
    card_listings = _get_current_listings(snapshots).filter(col("card_id") == card_id)
    return card_listings.orderBy(*_price_sort_order(lit(sort_order))).limit(limit)


def build_listing_results(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build the results for each valid listing request, numbered from 1.

    Each distinct (card, sort order) pair is ranked once, regardless of how often it is requested.
    """
    query_keys = ["card_id", "sort_order"]
    valid_requests = (
        filter_endpoint_requests(requests, "listings")
        .fillna({"sort_order": SORT_PRICE_ASC})
        .filter(col("sort_order").isin(SORT_PRICE_ASC, SORT_PRICE_DESC))
        .select("request_id", "row_limit", *query_keys)
    )
    matches = join_dimension(
        _get_current_listings(snapshots),
        valid_requests.select(*query_keys).distinct(),
        ["card_id"],
    )
    ranked = top_k_per_group(
        matches,
        query_keys,
        _price_sort_order(col("sort_order")),
        MAX_LIMIT,
        "result_no",
    )
    within_limit = col("result_no") <= col("row_limit")
    return join_dimension(
        valid_requests, ranked, query_keys, where=within_limit
    ).select("request_id", "result_no", "card_id", *_LISTING_COLUMNS)


def get_first_page_per_card(
    snapshots: DataFrame, page_size: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return each card's ``page_size`` cheapest current listings, with its total listing count."""
    current = _get_current_listings(snapshots)
    cheapest = top_k_per_group(
        current,
        ["card_id"],
        _price_sort_order(lit(SORT_PRICE_ASC)),
        page_size,
        "result_no",
    )
    totals = current.groupBy("card_id").agg(count("*").alias("available_count"))
    return cheapest.join(totals, "card_id").select(
        "card_id", "result_no", *_LISTING_COLUMNS, "available_count"
    )
