"""Case-insensitive card name search with wildcards: % matches any sequence of characters and _ matches one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, lower

from cardlake.operators.joins import join_dimension
from cardlake.operators.ranking import top_k_per_group
from cardlake.operators.text_search import contains_pattern, find_top_k_matches
from cardlake.plans.serving.limits import (
    DEFAULT_LIMIT,
    MAX_LIMIT,
    validate_limit,
    filter_endpoint_requests,
)

MIN_TERM_LENGTH = 2
RESULT_ATTRIBUTES = ("card_name", "set_name", "card_number", "image_small_url")


def search_cards(
    cards: DataFrame, term: str, limit: int = DEFAULT_LIMIT, literal: bool = False
) -> DataFrame:
    """Return the first ``limit`` cards whose name contains ``term``, sorted by name. ``literal`` disables wildcards."""
    validate_limit(limit)
    if len(term or "") < MIN_TERM_LENGTH:
        raise ValueError(f"a search term needs at least {MIN_TERM_LENGTH} characters")
    name = lower("card_name")
    pattern = lower(lit(term))
    matches = cards.filter(
        name.contains(pattern) if literal else contains_pattern(name, pattern)
    )
    return (
        matches.orderBy("card_name", "card_id")
        .limit(limit)
        .select("card_id", *RESULT_ATTRIBUTES)
    )


def filter_valid_searches(requests: DataFrame) -> DataFrame:
    """Return logged searches with a valid term and limit, with the lowercased term as ``pattern``."""
    valid_searches = filter_endpoint_requests(requests, "search").filter(
        length("term") >= MIN_TERM_LENGTH
    )
    return valid_searches.select(
        "request_id", "row_limit", lower("term").alias("pattern")
    )


def find_matching_names(searches: DataFrame, cards: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` distinct card names matching each distinct ``pattern``."""
    names = (
        cards.select("card_name").distinct().withColumn("folded", lower("card_name"))
    )
    return find_top_k_matches(
        searches, names, "pattern", "folded", ["card_name"], limit
    ).drop("folded")


def build_search_results(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Build the results for each valid search request, numbered from 1.

    Each distinct term is matched once against the distinct card names, keeping up to ``MAX_LIMIT``
    results. These are then joined back to the requests and truncated to each request's limit.
    """
    valid_searches = filter_valid_searches(requests)
    matched_names = find_matching_names(valid_searches, cards, MAX_LIMIT)
    cards_per_name = top_k_per_group(cards, ["card_name"], ["card_id"], MAX_LIMIT)
    matched_cards = join_dimension(matched_names, cards_per_name, ["card_name"])
    ranked = top_k_per_group(
        matched_cards, ["pattern"], ["card_name", "card_id"], MAX_LIMIT, "result_no"
    )
    within_limit = col("result_no") <= col("row_limit")
    return join_dimension(
        valid_searches, ranked, ["pattern"], where=within_limit
    ).select("request_id", "result_no", "card_id", *RESULT_ATTRIBUTES)
