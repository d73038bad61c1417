"""Parse listing titles and score them against the searched card."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, when

from cardlake.functions import text, titles
from cardlake.operators.execution import with_columns_once
from cardlake.operators.joins import join_lookup

# Card dimension columns required for title matching.
MATCH_ATTRIBUTES = ("card_name", "set_name", "card_number")

OUTCOMES = ("unknown_card", "non_card", *titles.CONFIDENCES)


def build_match_keys(cards: DataFrame, *extra_cols: Column) -> DataFrame:
    """Compute the title match keys and any ``extra_cols`` once per card rather than per listing."""
    return cards.select(
        "card_id",
        text.base_name(col("card_name")).alias("base_name"),
        text.normalize_text(col("set_name")).alias("set_key"),
        "card_number",
        *extra_cols,
    )


def with_title_features(df: DataFrame) -> DataFrame:
    """Add the features derived from the title alone. Null titles become empty strings."""
    title = col("title")
    normalized = col("title_normalized")
    grade = col("grade_value")
    parsed = with_columns_once(
        df.fillna({"title": ""}),
        title_normalized=text.normalize_text(title),
        title_number=titles.stated_number(title),
    )
    return parsed.withColumn(
        "grade_value", titles.stated_grade(normalized)
    ).withColumns(
        {
            "is_graded": grade.isNotNull(),
            "parsed_grade": titles.grade_label(grade),
            "is_non_card": titles.is_non_card(normalized),
        }
    )


def filter_searched_cards(cards: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the match attributes of the cards referenced by ``listings``."""
    return join_lookup(
        cards.select("card_id", *MATCH_ATTRIBUTES),
        listings.select("card_id").distinct(),
        ["card_id"],
    )


def rate_titles(
    df: DataFrame, cards: DataFrame, how: str = "inner", broadcast: bool = False
) -> DataFrame:
    """Add the title features, card match keys, match flags and match confidence.

    Rows for unknown cards are dropped unless ``how="left"``, which keeps them with a null ``base_name``.
    Set ``broadcast`` to broadcast the cards instead of shuffling both sides of the join.
    """
    return score_against_keys(df, build_match_keys(cards), how, broadcast)


def score_against_keys(
    df: DataFrame, match_keys: DataFrame, how: str = "inner", broadcast: bool = False
) -> DataFrame:
    normalized = col("title_normalized")
    number = col("title_number")
    # Parse titles before the join, while rows with a skewed card_id are still spread across all tasks.
    compared = join_lookup(
        with_title_features(df), match_keys, ["card_id"], how, broadcast
    ).withColumns(
        {
            "name_match": normalized.contains(col("base_name")),
            "number_match": when(
                number.isNotNull(), number.eqNullSafe(col("card_number"))
            ),
            "set_match": (col("set_key") != "") & normalized.contains(col("set_key")),
        }
    )
    confidence = titles.match_confidence(
        col("name_match"), col("number_match"), col("set_match")
    )
    return compared.withColumn("title_match_confidence", confidence)


def with_outcome(df: DataFrame, cards: DataFrame) -> DataFrame:
    """Add ``outcome``, the first value in ``OUTCOMES`` that applies to the row's card and title."""
    outcome = (
        when(isnull("base_name"), "unknown_card")
        .when(col("is_non_card"), "non_card")
        .otherwise(col("title_match_confidence"))
    )
    return with_columns_once(rate_titles(df, cards, "left"), outcome=outcome).select(
        *df.columns, "outcome"
    )


def distinct_titles(listings: DataFrame) -> DataFrame:
    """Return distinct (card_id, title) pairs. Listings recur, so this greatly reduces the row count."""
    return listings.fillna({"title": ""}).select("card_id", "title").distinct()


def parse_titles(listings: DataFrame) -> DataFrame:
    """Return each distinct title with its normalized text, parsed card number, grade and row count."""
    return _count_and_parse_titles(listings).select(
        "title",
        "title_normalized",
        "title_number",
        "grade_value",
        "is_graded",
        "parsed_grade",
        titles.grading_bucket(col("grade_value")).alias("grading_bucket"),
        "row_count",
    )


def screen_titles(listings: DataFrame) -> DataFrame:
    """Return distinct titles flagged as fakes or merchandise, with the rules they matched."""
    normalized = col("title_normalized")
    non_card_titles = _count_and_parse_titles(listings).filter("is_non_card")
    return non_card_titles.select(
        "title",
        titles.non_card_keywords(normalized).alias("keywords"),
        titles.has_coloured_foil(normalized).alias("has_foil_pattern"),
        "row_count",
    )


def _count_and_parse_titles(listings: DataFrame) -> DataFrame:
    title_counts = (
        listings.fillna({"title": ""})
        .groupBy("title")
        .agg(count("*").alias("row_count"))
    )
    return with_title_features(title_counts)
