"""Rematch and profile the titles rejected by title matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    col,
    count,
    explode,
    isnotnull,
    length,
    levenshtein,
    lit,
    struct,
    transform,
    when,
)

from cardlake.functions.text import word_ngrams_like, words
from cardlake.functions.titles import match_confidence
from cardlake.operators.execution import with_columns_once
from cardlake.operators.joins import join_dimension
from cardlake.operators.text_search import join_on_phrase


def _is_rejected() -> Column:
    return col("title_match_confidence") == "reject"


def rematch_rejected_titles(
    scored_titles: DataFrame, match_keys: DataFrame
) -> DataFrame:
    """Match rejected titles against the full catalogue by card number, name and set.

    Name and set must occur as whole words. Titles are joined on number and name first, then
    on set, to avoid comparing each title with every card that shares its number.
    """
    titles = (
        scored_titles.filter(
            _is_rejected() & ~col("is_non_card") & isnotnull("title_number")
        )
        .select("title", "title_normalized", col("title_number").alias("card_number"))
        .distinct()
    )
    names = match_keys.select("card_number", "base_name").distinct()
    name_matches = join_on_phrase(
        titles, names, "title_normalized", "base_name", ["card_number"]
    )
    candidates = join_on_phrase(
        name_matches,
        match_keys,
        "title_normalized",
        "set_key",
        ["card_number", "base_name"],
    )
    matches = candidates.select("title", "card_id", "card_number").distinct()
    return join_dimension(
        matches,
        matches.groupBy("title").agg(count("*").alias("candidate_count")),
        ["title"],
    )


def fuzzy_match_names(
    scored_titles: DataFrame, max_edits: int = 2, min_name_length: int = 6
) -> DataFrame:
    """Fuzzy-match titles that fail only on the card name, up to a Levenshtein distance of ``max_edits``.

    Short names are excluded because they are within two edits of too many other words.
    """
    name = col("base_name")
    name_mismatches = scored_titles.filter(
        ~col("name_match")
        & ~col("number_match").eqNullSafe(False)
        & ~col("is_non_card")
        & (length(name) >= min_name_length)
    )

    def score_phrase(phrase: Column, index: Column) -> Column:
        distance = levenshtein(phrase, name).alias("edit_distance")
        return struct(distance, index.alias("index"), phrase.alias("matched_phrase"))

    candidates = word_ngrams_like(col("title_normalized"), name)
    best_matches = with_columns_once(
        name_mismatches, best=array_min(transform(candidates, score_phrase))
    )
    confidence = match_confidence(lit(True), col("number_match"), col("set_match"))
    return best_matches.filter(col("best.edit_distance") <= max_edits).select(
        "card_id",
        "title",
        "best.matched_phrase",
        "best.edit_distance",
        confidence.alias("rescued_confidence"),
    )


def find_frequent_words(scored_titles: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find words that occur in at least ``min_share`` of the rejected and non-card titles.

    Partial aggregation before the shuffle makes exact counts practical.
    """
    # Add an empty-string sentinel to every title, so its count equals the total number of titles.
    title_words = array_union(words(col("title_normalized")), array(lit("")))
    counts = (
        scored_titles.filter(_is_rejected() | col("is_non_card"))
        .select(explode(title_words).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("estimated_count"))
    )
    with_total = counts.withColumn(
        "title_count", counts.select(F.max("estimated_count")).scalar()
    )
    is_frequent = col("estimated_count") / col("title_count") >= min_share
    return with_total.filter(when(col("word") != "", is_frequent))
