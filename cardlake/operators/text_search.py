"""Join search terms to texts using an inverted index to avoid a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    flatten,
    isnotnull,
    left,
    lit,
    regexp_like,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
)

from cardlake.functions.text import contains_phrase, words
from cardlake.operators.execution import with_columns_once
from cardlake.operators.joins import join_dimension
from cardlake.operators.ranking import first_per_key, top_k_per_group

# Longer n-grams are barely more selective, and each extra length adds one n-gram per character of text.
MAX_NGRAM_LENGTH = 10

# N-grams this short may occur in most texts, so they are chosen by frequency rather than length.
_SHORT_NGRAM_LENGTH = 2

_WILDCARD = "[%_]"


def contains_pattern(text: Column, pattern: Column) -> Column:
    """Return whether ``text`` contains ``pattern``, where % matches any sequence and _ any single character."""
    escaped = translate(
        regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0"), "_", "."
    )
    # Atomic groups commit each segment between % wildcards to its first match. This loses no
    # matches and prevents catastrophic backtracking.
    regex = concat(
        lit(r"(?s)\A(?>.*?"), regexp_replace(escaped, "%+", ")(?>.*?"), lit(")")
    )
    has_wildcard = pattern.contains("%") | pattern.contains("_")
    return when(has_wildcard, regexp_like(text, regex)).otherwise(
        text.contains(pattern)
    )


def find_top_k_matches(
    patterns: DataFrame,
    texts: DataFrame,
    pattern_col: str,
    text_col: str,
    order_by: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` matching rows of ``texts`` by ``order_by`` for each distinct pattern.

    A text can match a pattern only if it contains the pattern's literal segments. Texts are
    indexed by n-gram, each pattern probes the index with one n-gram of its most selective literal,
    and the candidates are checked against the full pattern. A wildcard-only pattern just requires
    a minimum length, so its candidates are the first ``k`` texts of each length.
    """
    top_k_by_length = top_k_per_group(
        texts.withColumn("_length", F.length(text_col)), ["_length"], order_by, k
    )
    index = texts.withColumn(
        "_gram", explode(_char_ngrams(col(text_col), MAX_NGRAM_LENGTH))
    ).unionByName(top_k_by_length.select(*texts.columns, lit("").alias("_gram")))
    short_ngrams = texts.select(
        explode(_char_ngrams(col(text_col), _SHORT_NGRAM_LENGTH)).alias("_gram")
    )
    probes = _build_probes(
        patterns.select(pattern_col).distinct(),
        pattern_col,
        short_ngrams.groupBy("_gram").count(),
    )
    matches = _join_index(
        index, probes, ["_gram"], contains_pattern(col(text_col), col(pattern_col))
    )
    return top_k_per_group(matches, [pattern_col], order_by, k).select(
        pattern_col, *texts.columns
    )


def join_on_phrase(
    texts: DataFrame,
    phrases: DataFrame,
    text_col: str,
    phrase_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join rows that match on ``keys`` and whose normalized text contains the phrase as whole words.

    The phrase's longest word is used as a join key. An empty phrase matches nothing.
    """
    index = texts.withColumn("_word", explode(array_distinct(words(col(text_col)))))
    probes = phrases.withColumn("_word", _longest_string(words(col(phrase_col))))
    has_phrase = contains_phrase(col(text_col), col(phrase_col))
    return _join_index(index, probes, [*keys, "_word"], has_phrase).drop("_word")


def _build_probes(
    patterns: DataFrame, pattern_col: str, short_ngram_counts: DataFrame
) -> DataFrame:
    """Pick each pattern's ``_gram`` from its longest literal (the rarest if all are short; empty if it has none)."""
    literals = explode_outer(array_remove(split(pattern_col, _WILDCARD), "")).alias(
        "_literal"
    )
    ngram = left(coalesce("_literal", lit("")), lit(MAX_NGRAM_LENGTH)).alias("_gram")
    ngrams = patterns.select(pattern_col, literals).select(pattern_col, ngram)
    candidates = join_dimension(ngrams, short_ngram_counts, ["_gram"], "left")
    return first_per_key(
        candidates,
        [pattern_col],
        [asc_nulls_first("count"), -F.length("_gram"), "_gram"],
    ).drop("count")


def _join_index(
    index: DataFrame, probes: DataFrame, keys: Sequence[str], where: Column
) -> DataFrame:
    """Inner join ``index`` to ``probes`` without ever broadcasting ``index``.

    Spark estimates an exploded table at its pre-explode size, so it may badly underestimate the index.
    It can't broadcast the left side of a left outer join, or optimize this one into an inner join.
    """
    joined = join_dimension(
        index, probes.withColumn("_probe", lit(True)), keys, "left", where
    )
    return (
        with_columns_once(joined, _is_hit=isnotnull("_probe"))
        .filter("_is_hit")
        .drop("_probe", "_is_hit")
    )


def _longest_string(parts: Column) -> Column:
    with_lengths = transform(
        parts, lambda part: struct(F.length(part).alias("length"), part.alias("part"))
    )
    return array_max(with_lengths)["part"]


def _char_ngrams(text: Column, max_length: int) -> Column:
    """Return the distinct character n-grams of ``text`` with lengths from 1 to ``max_length``."""
    lengths = sequence(lit(1), lit(max_length))
    starts = when(text != "", sequence(lit(1), F.length(text)))
    ngrams = transform(
        starts,
        lambda start: transform(lengths, lambda length: text.substr(start, length)),
    )
    return array_distinct(flatten(ngrams))
