"""Unicode-aware normalization of titles, card names and set names."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    get,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

# Java's \w and \b are ASCII-only, and with (?U) they include combining marks and exclude ½.
WORD_CHARACTERS = r"\p{L}\p{N}_"
WHITE_SPACE = r"\p{IsWhite_Space}"

# Parts of a card's name that describe its printing. Sellers often leave them out.
NAME_DESCRIPTORS = (
    "ex",
    "gx",
    "v",
    "vmax",
    "vstar",
    "promo",
    "alt",
    "art",
    "lvx",
    "gold foil",
)
NAME_SYMBOL = "δ"


def normalize_text(text: Column) -> Column:
    """Normalize text to lowercase words separated by single spaces, preserving accents and all scripts."""
    return trim(regexp_replace(lower(text), f"[^{WORD_CHARACTERS}]+", " "))


def base_name(
    card_name: Column, descriptors: Sequence[str] = NAME_DESCRIPTORS
) -> Column:
    """Normalize a card name and strip its descriptors: 'Othofang-GX' becomes 'othofang'."""
    cleaned = regexp_replace(
        lower(card_name), f"[^{WORD_CHARACTERS}{WHITE_SPACE}]", " "
    )
    alternation = "|".join(map(re.escape, sorted(descriptors, key=len, reverse=True)))
    descriptor_pattern = f"(?<![^{WHITE_SPACE}])(?:{alternation})(?![^{WHITE_SPACE}])"
    stripped = regexp_replace(cleaned, f"{NAME_SYMBOL}|{descriptor_pattern}", "")
    return trim(regexp_replace(stripped, f"{WHITE_SPACE}+", " "))


def words(normalized: Column) -> Column:
    """Split normalized text into words. An empty string returns an empty array."""
    return array_remove(split(normalized, " "), "")


def contains_phrase(normalized: Column, phrase: Column) -> Column:
    """Check whether normalized text contains ``phrase`` on word boundaries."""
    space = lit(" ")
    return concat(space, normalized, space).contains(concat(space, phrase, space))


def word_ngrams_like(normalized: Column, reference: Column) -> Column:
    """Return the word n-grams in order, where n is the word count of ``reference``; null if the text is too short."""

    def build_ngrams(text: Column) -> Column:
        count = size(text["words"]) - text["length"] + 1
        starts = when(count > 0, sequence(lit(1), count))
        return transform(
            starts,
            lambda start: array_join(
                F.slice(text["words"], start, text["length"]), " "
            ),
        )

    # Bind the words to a lambda argument so the text is split once rather than once per n-gram.
    tokenized = struct(
        words(normalized).alias("words"), size(words(reference)).alias("length")
    )
    return get(transform(array(tokenized), build_ngrams), 0)
