"""Parse listing titles: extract the card number and grade, and detect fakes and merchandise."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    translate,
    when,
)

from cardlake.functions.logic import any_of, matching_labels
from cardlake.functions.text import WORD_CHARACTERS

# Keywords that indicate a fake or merchandise. Matched as substrings, even inside a word.
NON_CARD_KEYWORDS = (
    "art case",
    "artwork case",
    "custom",
    "custom foil",
    "display",
    "fake",
    "fan art",
    "fan made",
    "fanart",
    "fanmade",
    "gold foil",
    "goldfoil",
    "orange foil",
    "poster",
    "print",
    "proxy",
    "rainbow foil",
    "replica",
    "reprint",
    "sticker",
    "unofficial",
)

# Foil colours found only on home-made cards.
FOIL_COLOURS = (
    "gold",
    "silver",
    "orange",
    "blue",
    "red",
    "green",
    "pink",
    "purple",
    "rainbow",
)

# Match confidence levels from worst to best, and the subset reliable enough for pricing.
CONFIDENCES = ("reject", "low", "medium", "high")
TRUSTED_CONFIDENCES = ("medium", "high")

_COMMON_FRAGMENTS = ("foil", "fan", "case", "print")
_CARD_NUMBER = (
    rf"[^{WORD_CHARACTERS}](\p{{Nd}}{{1,3}}/\p{{Nd}}{{1,3}})(?![{WORD_CHARACTERS}])"
)
_GRADE = r" psa ?(\p{Nd}{1,2})(?: |\z)"
_COLOURED_FOIL = rf" (?:{'|'.join(FOIL_COLOURS)}) ?foil(?: |\z)"


def _prepend_space(text: Column) -> Column:
    """Prepend a space so patterns need no special case for the start of the string."""
    return concat(lit(" "), text)


@cache
def _decimal_digits() -> tuple[str, str]:
    """Return all Unicode decimal digits and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))
    return digits, "".join(str(int(digit)) for digit in digits)


def _extract_first_match(text: Column, pattern: str) -> Column:
    """Return capture group 1 of the first match, or null. Unlike ``nullif``, this evaluates the regex once."""
    return get(
        array_remove(array(regexp_extract(_prepend_space(text), pattern, 1)), ""), 0
    )


def stated_number(title: Column) -> Column:
    """Extract the first standalone card number, such as 4/102, verbatim from a raw title; null if absent."""
    return when(title.contains("/"), _extract_first_match(title, _CARD_NUMBER))


def stated_grade(normalized: Column) -> Column:
    """Extract the first numeric PSA grade, accepting any Unicode decimal digits; null if absent."""
    digits = when(normalized.contains("psa"), _extract_first_match(normalized, _GRADE))
    return translate(digits, *_decimal_digits()).try_cast("int")


def grade_label(grade: Column) -> Column:
    """Return a label such as 'PSA 9', or null for an ungraded card."""
    return concat(lit("PSA "), grade.cast("string"))


def grading_bucket(grade: Column) -> Column:
    """Return a bucket name such as 'PSA_9', or 'UNGRADED' for a null grade."""
    return coalesce(concat(lit("PSA_"), grade.cast("string")), lit("UNGRADED"))


def non_card_keywords(normalized: Column) -> Column:
    """Return the non-card keywords found in a normalized title."""
    return matching_labels(
        {keyword: normalized.contains(keyword) for keyword in NON_CARD_KEYWORDS}
    )


def has_coloured_foil(normalized: Column) -> Column:
    return normalized.contains("foil") & _prepend_space(normalized).rlike(
        _COLOURED_FOIL
    )


def is_non_card(
    normalized: Column, keywords: Sequence[str] = NON_CARD_KEYWORDS
) -> Column:
    """Check whether a normalized title advertises a fake or merchandise."""
    # Substring checks run on the UTF-8 bytes, several times faster than one regex of all keywords.
    # Keywords that share a fragment are checked only in the few titles that contain that fragment.
    groups = defaultdict(list)
    for keyword in keywords:
        groups[
            next((part for part in _COMMON_FRAGMENTS if part in keyword), keyword)
        ].append(keyword)
    matches = (
        normalized.contains(part) & any_of(map(normalized.contains, group))
        for part, group in groups.items()
    )
    return any_of(matches) | has_coloured_foil(normalized)


def match_confidence(
    name_match: Column, number_match: Column, set_match: Column
) -> Column:
    """Return the confidence that a title matches a card. ``number_match`` is null if the title has no number."""
    by_number = when(number_match, "high").when(~number_match, "reject")
    by_set = when(set_match, "medium").otherwise("low")
    return when(name_match, coalesce(by_number, by_set)).otherwise("reject")
