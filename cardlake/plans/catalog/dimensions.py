"""Build the card and price-variant dimensions and the card attribute history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from cardlake.functions.keys import card_number, variant_id
from cardlake.operators.ranking import first_per_key
from cardlake.plans.catalog.staging import CARDS, LANDED_LOADS, stage_catalog
from cardlake.sources.lake import Lake
from cardlake.tables import CARD_MASTER, STAGED_CARDS, VARIANT_MASTER, Table

Keep = Literal["earliest", "latest"]

CARD_ATTRIBUTE_HISTORY = Table(
    "processed",
    "card_attribute_history",
    """card_id string not null, version_no int not null, card_name string not null, rarity string,
    set_name string not null, image_small_url string, valid_from date not null, valid_to date""",
    key=("card_id", "version_no"),
)

TRACKED_ATTRIBUTES = ("card_name", "rarity", "set_name", "image_small_url")

# Maps each renamed or derived dimension column to the last staging column it depends on.
_STAGED_SOURCE = {"release_date": "set_release_date", "card_number": "number_in_set"}


def pull_sort_order(keep: Keep) -> Column:
    """Return the sort expression that ranks the earliest or latest pull first."""
    if keep not in ("earliest", "latest"):
        raise ValueError(f"keep must be 'earliest' or 'latest', not {keep!r}")
    return asc("ingestion_date") if keep == "earliest" else desc("ingestion_date")


def _tie_breaker_columns(attributes: Sequence[str]) -> list[Column]:
    """Return tie-breakers for a card's rows within a pull, up to the last column that affects ``attributes``.

    Later columns would only break ties between rows with identical ``attributes``, so they are
    omitted to avoid reading and shuffling them.
    """
    staged_columns = [
        name
        for name in STAGED_CARDS.columns
        if name not in ("card_id", "ingestion_date")
    ]
    last_index = max(
        staged_columns.index(_STAGED_SOURCE.get(name, name)) for name in attributes
    )
    return [asc_nulls_last(name) for name in staged_columns[: last_index + 1]]


def build_card_master(
    staged_cards: DataFrame,
    attributes: Sequence[str] | None = None,
    keep: Keep = "earliest",
) -> DataFrame:
    """Deduplicate to one row per card, taking ``attributes`` (all by default) from a single staged row."""
    attributes = attributes or CARD_MASTER.columns[1:]
    return (
        first_per_key(
            staged_cards,
            ["card_id"],
            [pull_sort_order(keep), *_tie_breaker_columns(attributes)],
        )
        .withColumn(
            "card_number", card_number(col("number_in_set"), col("set_printed_total"))
        )
        .withColumnRenamed("set_release_date", "release_date")
        .select("card_id", *attributes)
    )


def publish_card_master(
    lake: Lake, staged_cards: DataFrame, keep: Keep = "earliest"
) -> DataFrame:
    """Rebuild and overwrite the card dimension from the full staging table."""
    return lake.replace(CARD_MASTER, build_card_master(staged_cards, keep=keep))


def build_variant_master(staged_prices: DataFrame) -> DataFrame:
    """Return one row per card and price type, with its stable variant id."""
    variants = staged_prices.select("card_id", "price_type").distinct()
    return with_variant_id(variants).select(*VARIANT_MASTER.columns)


def publish_variant_master(lake: Lake, staged_prices: DataFrame) -> DataFrame:
    """Rebuild and overwrite the variant dimension from the full staging table."""
    return lake.replace(VARIANT_MASTER, build_variant_master(staged_prices))


def with_variant_id(prices: DataFrame) -> DataFrame:
    return prices.withColumn(
        "card_price_variant_id", variant_id(col("card_id"), col("price_type"))
    )


def upsert_card_master(lake: Lake, files: DataFrame) -> DataFrame:
    """Stage landed files, upsert them into the card dimension, and return it with a ``change_type`` column."""
    before = lake.read(CARD_MASTER)
    return with_change_type(
        before,
        merge_landed_cards(
            lake, min(stage_catalog(lake, files, [CARDS]).dates, default=None)
        ),
    )


def merge_landed_cards(lake: Lake, start_date: dt.date | None) -> DataFrame:
    """Upsert cards staged from files dated on or after ``start_date`` into the stored dimension.

    A card's latest landed row replaces its entire existing row, and no card is deleted. Newer pulls
    are reprocessed, so a late-arriving older pull cannot overwrite them.
    """
    landed_cards = lake.read(STAGED_CARDS, load=LANDED_LOADS).filter(
        col("ingestion_date") >= start_date
    )
    incoming = build_card_master(landed_cards, keep="latest")
    unmatched_existing = lake.read_or_empty(CARD_MASTER).join(
        incoming, "card_id", "left_anti"
    )
    return lake.replace(CARD_MASTER, incoming.unionByName(unmatched_existing))


def with_change_type(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with each card marked ``inserted``, ``updated`` or ``unchanged`` relative to ``before``."""
    card_struct = struct(*CARD_MASTER.columns)
    change_type = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier") == card_struct, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        before.select("card_id", card_struct.alias("earlier")), "card_id", "left"
    )
    return joined.select(*CARD_MASTER.columns, change_type.alias("change_type"))


def build_attribute_history(staged_cards: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per card and version of its tracked attributes.

    ``valid_to`` is exclusive, and null for the current version.
    """
    snapshots = first_per_key(
        staged_cards,
        ["card_id", "ingestion_date"],
        _tie_breaker_columns(TRACKED_ATTRIBUTES),
    )
    card_window = Window.partitionBy("card_id").orderBy("ingestion_date")
    tracked_values = struct(*TRACKED_ATTRIBUTES)
    return (
        snapshots.withColumn(
            "is_repeat",
            tracked_values.eqNullSafe(lag(tracked_values).over(card_window)),
        )
        .filter(~col("is_repeat"))
        .select(
            "card_id",
            row_number().over(card_window).alias("version_no"),
            *TRACKED_ATTRIBUTES,
            col("ingestion_date").alias("valid_from"),
            lead("ingestion_date").over(card_window).alias("valid_to"),
        )
    )


def publish_attribute_history(lake: Lake, staged_cards: DataFrame) -> DataFrame:
    return lake.replace(CARD_ATTRIBUTE_HISTORY, build_attribute_history(staged_cards))
