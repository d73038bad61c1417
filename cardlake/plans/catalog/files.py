"""Validate and parse landed catalogue files, and extract their cards and prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    isnotnull,
    isnull,
    json_array_length,
    try_variant_get,
    when,
)

from cardlake.functions.paths import first_date_segment, is_json_file
from cardlake.operators.execution import with_columns_once
from cardlake.sources.landed import (
    STRICT_JSON,
    is_single_json_value,
    json_starts_with,
    with_strict_json_value,
)
from cardlake.tables import BACKFILL_LOAD, FILES_LOAD

# Schema of a card's top-level fields in the catalogue JSON. Price entries are read as VARIANT
# so that a non-object entry doesn't break parsing of the other entries.
CARD_FIELDS = {
    "id": "string",
    "name": "string",
    "supertype": "string",
    "number": "string",
    "rarity": "string",
    "set": "struct<id string, name string, printedTotal int, releaseDate string>",
    "images": "struct<small string, large string>",
    "tcgplayer": "struct<updatedAt string, prices map<string, variant>>",
}

_FILE_DDL = f"array<struct<{', '.join(f'`{name}` {dtype}' for name, dtype in CARD_FIELDS.items())}>>"


def is_backfill() -> Column:
    """Return whether ``file_path`` is a backfill file, i.e. a retry of a pull's failed pages."""
    return col("file_path").endswith("_backfill.json")


def load_id_from_path() -> Column:
    """Derive the load id. A pull and its backfill are separate loads, so each can be restaged independently."""
    return when(is_backfill(), BACKFILL_LOAD).otherwise(FILES_LOAD)


def filter_files_by_pull(files: DataFrame, ingestion_date: dt.date | None) -> DataFrame:
    """Return the files for ``ingestion_date``, or all files if it is ``None``."""
    return (
        files
        if ingestion_date is None
        else files.filter(first_date_segment(col("file_path")) == ingestion_date)
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file with its ``ingestion_date``, ``status`` and ``payload`` (null unless the status is ``ok``).

    The status is ``ignored`` (not a .json file), ``no_date``, ``bad_json``, ``not_array`` or ``ok``.
    """
    payload = when(col("status") == "ok", col("payload")).alias("payload")
    validated = _with_status(files, is_single_json_value(col("payload")))
    return validated.select("file_path", "ingestion_date", "status", payload)


def audit_files(files: DataFrame) -> DataFrame:
    """Return one row per landed file with its status and, for valid files, its card count."""
    return (
        validate_files(files)
        .withColumn("card_count", json_array_length("payload").cast("bigint"))
        .drop("payload")
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each landed file into a ``cards`` array using the declared schema (null unless the status is ``ok``)."""
    parsed = with_strict_json_value(files, _FILE_DDL, '[{"id":"%s"}]')
    validated = _with_status(
        parsed, isnotnull("clean") | is_single_json_value(col("payload"))
    )
    cards = when(
        col("status") == "ok",
        coalesce("clean", from_json("payload", _FILE_DDL, STRICT_JSON)),
    )
    return with_columns_once(validated, cards=cards).select(
        "file_path", "ingestion_date", "status", "cards"
    )


def flatten_cards(parsed: DataFrame) -> DataFrame:
    """Flatten parsed files to one row per card, with its source ``file_path``. Missing fields are null."""
    return _explode_cards(parsed).select(
        col("card.id").alias("card_id"),
        col("card.name").alias("card_name"),
        "card.supertype",
        col("card.set.printedTotal").alias("set_printed_total"),
        col("card.number").alias("number_in_set"),
        "card.rarity",
        col("card.set.id").alias("set_id"),
        col("card.set.name").alias("set_name"),
        col("card.set.releaseDate").alias("set_release_date"),
        col("card.images.small").alias("image_small_url"),
        col("card.images.large").alias("image_large_url"),
        "ingestion_date",
        "file_path",
    )


def flatten_prices(parsed: DataFrame) -> DataFrame:
    """Return one row per card and price type that has a market price, with its source ``file_path``."""
    price_entries = explode("card.tcgplayer.prices").alias("price_type", "entry")
    return (
        _explode_cards(parsed)
        .select("*", price_entries)
        .withColumn("market", try_variant_get("entry", "$.market", "double"))
        .filter(isnotnull("market"))
        .select(
            col("card.id").alias("card_id"),
            "price_type",
            "market",
            col("card.tcgplayer.updatedAt").alias("tcg_update_date"),
            "ingestion_date",
            "file_path",
        )
    )


def _with_status(files: DataFrame, is_valid_json: Column) -> DataFrame:
    path = col("file_path")
    payload = col("payload")
    status = (
        when(~is_json_file(path), "ignored")
        .when(isnull("ingestion_date"), "no_date")
        .when(~is_valid_json, "bad_json")
        .when(~json_starts_with(payload, "["), "not_array")
        .otherwise("ok")
    )
    return with_columns_once(
        files.withColumn("ingestion_date", first_date_segment(path)), status=status
    )


def _explode_cards(parsed: DataFrame) -> DataFrame:
    return parsed.select("file_path", "ingestion_date", explode("cards").alias("card"))
