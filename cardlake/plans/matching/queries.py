"""Title matching analytics that read a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.functions.text import NAME_DESCRIPTORS
from cardlake.functions.titles import NON_CARD_KEYWORDS
from cardlake.plans.listings.queries import (
    card_match_keys,
    load_listings,
    load_match_cards,
    load_scored_titles,
)
from cardlake.plans.matching import groups, precision, rejects, rule_changes
from cardlake.sources.inputs import read_input
from cardlake.tables import MATCH_REVIEWS, RAW_LISTINGS

# Proposed word lists: drop words that cause false positives and cover more kinds of merchandise.
PROPOSED_KEYWORDS = (
    *(keyword for keyword in NON_CARD_KEYWORDS if keyword not in ("print", "display")),
    *("art print", "handmade", "keychain", "magnet", "playmat"),
)
PROPOSED_DESCRIPTORS = (
    *(word for word in NAME_DESCRIPTORS if word not in ("vmax", "vstar")),
    "jr",
    "lv x",
)


def catalog_wide_rematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rematch rejected titles against the full card catalogue."""
    return rejects.rematch_rejected_titles(
        load_scored_titles(spark, data_dir), card_match_keys(spark, data_dir)
    )


def misspelled_name_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles rejected only because the card name is misspelled or missing its accents."""
    return rejects.fuzzy_match_names(load_scored_titles(spark, data_dir))


def frequent_reject_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that occur in at least 1% of the rejected and non-card titles."""
    return rejects.find_frequent_words(load_scored_titles(spark, data_dir))


def shared_listing_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve listings returned by multiple searches on the same day to their best-matching card."""
    return groups.resolve_shared_listings(load_listings(spark, data_dir))


def confusable_card_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards that title matching cannot distinguish."""
    return groups.group_confusable_cards(load_listings(spark, data_dir))


def relisting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings of the same physical card by their shared photos."""
    return groups.group_relistings(read_input(spark, data_dir, RAW_LISTINGS))


def match_rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of reviewer-confirmed matches for each title rule outcome."""
    return precision.compute_rule_precision(
        read_input(spark, data_dir, MATCH_REVIEWS), load_match_cards(spark, data_dir)
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose non-card flag or match confidence would change under the proposed word lists."""
    raw = read_input(spark, data_dir, RAW_LISTINGS)
    cards = load_match_cards(spark, data_dir)
    return rule_changes.evaluate_rule_changes(
        raw, cards, PROPOSED_KEYWORDS, PROPOSED_DESCRIPTORS
    )
