"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "x",
    "Two Words",
    "two\twords\n",
    "ÉCLAIR İstanbul ΣΟΦΟΣ e\u0301 ß",
    "😀😀 漢字かな\u3000全角\u00a0 \u2003 x\u0085 y\u2028 z",
    "nul\x00byte \x1c\x1d sep\x7f",
    "it's we'll THEY'RE don't 'quoted' 1234567 3.14 ...",
    "a  b   c \n d\n\n e \r\n",
    '<|endoftext|> </s> [INST] \\ "quotes"',
]

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row rest first node Score spans n_words item_ids n_hit contaminated n_removed ranges later ids decoded "
    "findings license host rule verdict stack fingerprint line_scores set_id text_hash component_id a.b"
).split()


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_documents_df_with_ids(spark, enumerate(texts))


def create_documents_df_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``original`` with random word substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2))
    return edited
