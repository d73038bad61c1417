"""Tests for column expressions, using fixed examples and Python reference implementations on random text."""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from cardlake.functions import dates, keys, parsing, paths, text, titles
from cardlake.plans.listings.titles import rate_titles
from tests.building import create_df
from tests.comparing import assert_rows

# Synthetic title fragments, plus characters that regex engines handle differently.
TEXT_FRAGMENTS = [
    *"psa PSA ex V vmax gold foil Blue print fan art 1 23 456 / 4/10 - _ . δ Δ é İ ß ½ ² ① ９ ٣ 𝟗 𝐀 😀 ピ".split(),
    *(" ", " ", " ", "\t", "\n", " ", "　", "́", "‍"),
]


def apply_column_function(spark, function, values):
    df = create_df(spark, "place int, value string", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("place", function(col("value"))).collect())
    ]


def assert_column_results(spark, function, expected):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected)))
        == expected
    )


@pytest.fixture(scope="module")
def random_texts():
    rng = random.Random(7)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]


def normalized(value):
    return " ".join(re.findall(r"\w+", value.lower()))


def test_normalization_matches_python_reference(spark, random_texts):
    assert apply_column_function(spark, text.normalize_text, random_texts) == list(
        map(normalized, random_texts)
    )
    assert_column_results(
        spark,
        text.normalize_text,
        {"İstanbul ΣΑΣ": "i stanbul σας", "ピカ　ex #25": "ピカ ex 25", None: None},
    )


def test_stated_number_matches_python_reference(spark, random_texts):
    expected = [
        next(iter(re.findall(r"(?<!\w)\d{1,3}/\d{1,3}(?!\w)", value)), None)
        for value in random_texts
    ]
    assert sum(map(bool, expected)) > 500
    assert apply_column_function(spark, titles.stated_number, random_texts) == expected


def test_stated_grade_matches_python_reference(spark, random_texts):
    def extract_grade(value):
        for word, next_word in itertools.pairwise([*value.split(), ""]):
            digits = next_word if word == "psa" else word.removeprefix("psa")
            if word.startswith("psa") and digits.isdecimal() and len(digits) <= 2:
                return int(digits)
        return None

    values = list(map(normalized, random_texts))
    assert apply_column_function(spark, titles.stated_grade, values) == list(
        map(extract_grade, values)
    )


def test_base_name(spark):
    expected = {
        "Emberwing-EX": "emberwing",
        "Ember & Moss-GX": "ember moss",
        "Flâmbé δ": "flâmbé",
        "Golem LV.X": "golem lv x",
        "V": "",
        "ex ex v Vex": "vex",
        "gold-foil X": "x",
        "gold  foil": "gold foil",
        "gold foil": "gold foil",
        "δex": "ex",
        "𝐀ex 😀ex": "𝐀ex",
    }
    assert_column_results(spark, text.base_name, expected)


def test_non_card_rules(spark):
    expected = {
        "first printing": True,
        "blue foil": True,
        "a redfoil b": True,
        "textured foil": False,
        "": False,
    }
    assert_column_results(spark, titles.is_non_card, expected)
    assert_column_results(
        spark,
        titles.non_card_keywords,
        {"reprint custom foil": ["custom", "custom foil", "print", "reprint"]},
    )


def test_rate_titles_returns_match_confidence_and_grade(spark):
    cards_df = create_df(
        spark,
        "card_id string, card_name string, set_name string, card_number string",
        [
            ("ember", "Ember ex", "First Light", "4/102"),
            ("v", "V", "", "1/1"),
            ("bare", "Ember", "First Light", None),
        ],
    )
    expected = [
        ("ember", "Ember 4/102 First Light PSA 10", "high", 10),
        ("ember", "EMBER-EX first light psa9", "medium", 9),
        ("ember", "Emberwing BGS 9.5 First Light", "medium", None),
        ("ember", "Ember SV4/SV102 PSA 100", "low", None),
        ("ember", "Ember 004/102 First Light", "reject", None),
        ("ember", "Ember lot 12/25 and 4/102", "reject", None),
        ("ember", "Golem 4/102 psa  9.5", "reject", 9),
        ("v", "Anything at all 1/1", "high", None),
        ("v", "", "low", None),
        ("bare", "Ember 4/102 First Light", "reject", None),
    ]
    titles_df = create_df(
        spark, "card_id string, title string", [*expected, ("unknown", "Ember")]
    )
    assert_rows(
        rate_titles(titles_df, cards_df).select(
            "card_id", "title", "title_match_confidence", "grade_value"
        ),
        expected,
    )


def test_number_parsing_is_strict(spark):
    valid = {"12.99": 12.99, " 5 ": 5.0, "1.5e2": 150.0, "-.5": -0.5, "+3.": 3.0}
    invalid = [
        "",
        "N/A",
        "NaN",
        "Infinity",
        "1,299.00",
        "12.5d",
        "1_000",
        "0x1p3",
        "1e999",
        "5\n",
        "\t5",
        "５",
        None,
    ]
    assert_column_results(spark, parsing.parse_price, valid | dict.fromkeys(invalid))
    assert_column_results(
        spark,
        parsing.parse_code,
        {"007": 7, **dict.fromkeys(["", "-1", " 1", "1.0", "1234567890", "１"])},
    )


def test_date_parsing_is_strict(spark):
    expected_date = dt.date(2025, 1, 5)
    invalid = [
        "junk",
        "2025/02/30",
        "25/1/5",
        "2025/1/5 ",
        "2025-01-05",
        "0000/1/1",
        None,
    ]
    assert_column_results(
        spark,
        parsing.parse_slash_date,
        {
            "2025/1/5": expected_date,
            "2025/01/05": expected_date,
            **dict.fromkeys(invalid),
        },
    )
    assert_column_results(
        spark,
        paths.first_date_segment,
        {
            "a/2025-02-30/2025-01-05/2025-01-06/b": expected_date,
            "day=2025-01-05/b": None,
            "2025-1-5/b": None,
        },
    )


def test_variant_id_matches_sha1_modulo_1e18(spark, random_texts):
    expected = [
        int.from_bytes(hashlib.sha1(f"{v}|holofoil".encode()).digest(), "big") % 10**18
        for v in random_texts
    ]
    assert (
        apply_column_function(
            spark,
            lambda card_id: keys.variant_id(card_id, lit("holofoil")),
            random_texts,
        )
        == expected
    )


def test_epoch_micros_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_timestamp = "2025-03-09 02:30:00.000001"
    assert_column_results(
        spark,
        lambda value: dates.epoch_micros(value.cast("timestamp_ntz")),
        {dst_gap_timestamp: 1741487400000001},
    )
