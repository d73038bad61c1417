"""Parse and validate landed marketplace files (one per searched card) and extract their listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    from_json,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from cardlake.functions import paths
from cardlake.functions.logic import all_of
from cardlake.operators.execution import with_columns_once
from cardlake.operators.joins import join_dimension
from cardlake.sources.landed import (
    STRICT_JSON,
    is_single_json_value,
    json_starts_with,
    with_strict_json_value,
)

# Schema of the marketplace's JSON search result.
RESULT_DDL = """itemSummaries array<struct<itemId string, title string,
    price struct<value string, currency string>, condition string, conditionId string,
    image struct<imageUrl string>, thumbnailImages array<struct<imageUrl string>>, itemWebUrl string>>"""

UNREADABLE_STATUSES = ("bad_path", "bad_json", "not_object")


def with_path_columns(files: DataFrame) -> DataFrame:
    """Add the card and dates of a path that ends in price_date=D/ingestion_date=D/CARD.json.

    All three are null for any other path.
    """
    path = col("file_path")
    path_cols = {
        "card_id": paths.json_file_stem(path),
        "price_date": paths.partition_date(
            paths.segment_from_end(path, 3), "price_date"
        ),
        "ingestion_date": paths.partition_date(
            paths.segment_from_end(path, 2), "ingestion_date"
        ),
    }
    is_valid_path = all_of(map(isnotnull, path_cols))
    return files.withColumns(path_cols).withColumns(
        {name: when(is_valid_path, col(name)) for name in path_cols}
    )


def filter_files_by_crawl(
    files: DataFrame, price_date: dt.date | None, ingestion_date: dt.date | None
) -> DataFrame:
    """Filter files by the partition dates in their paths. Pass ``None`` to skip either filter."""
    date_filters = {"price_date": price_date, "ingestion_date": ingestion_date}
    matches_dates = all_of(
        col(name) == day for name, day in date_filters.items() if day is not None
    )
    return with_path_columns(files).filter(matches_dates).select(*files.columns)


def parse_files(files: DataFrame, cards: DataFrame) -> DataFrame:
    """Parse each landed file into a row with its path columns, ``status``, ``item_count`` and ``items``.

    The status is ``ignored`` (not a .json file), ``bad_path``, ``unknown_card``, ``bad_json``,
    ``not_object``, ``no_items`` or ``ok``.
    """
    payload = col("payload")
    parse_error = (
        when(isnull("card_id"), "bad_path")
        .when(isnull("clean") & ~is_single_json_value(payload), "bad_json")
        .when(~json_starts_with(payload, "{"), "not_object")
    )
    result = coalesce("clean", from_json(payload, RESULT_DDL, STRICT_JSON))
    items = when(isnull("fault"), result["itemSummaries"])
    decoded = with_strict_json_value(
        with_path_columns(files),
        f"struct<{RESULT_DDL}>",
        '{"itemSummaries":[{"itemId":"%s"}]}',
    )
    parsed = with_columns_once(
        with_columns_once(decoded, fault=parse_error), items=items
    )
    parsed = parsed.withColumn(
        "item_count", zeroifnull(array_size("items")).cast("bigint")
    )
    known_cards = cards.select("card_id").distinct().withColumn("is_known", lit(True))
    status = (
        when(~paths.is_json_file(col("file_path")), "ignored")
        .when(isnull("card_id"), "bad_path")
        .when(isnull("is_known"), "unknown_card")
        .when(isnotnull("fault"), col("fault"))
        .when(col("item_count") == 0, "no_items")
        .otherwise("ok")
    )
    return (
        join_dimension(parsed, known_cards, ["card_id"], "left")
        .withColumn("status", status)
        .withColumn(
            "item_count", when(col("status").isin("ok", "no_items"), col("item_count"))
        )
        .select(
            "file_path",
            "card_id",
            "price_date",
            "ingestion_date",
            "status",
            "item_count",
            "items",
        )
    )


def audit_files(files: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the path columns, status and listing count of each landed file."""
    return parse_files(files, cards).drop("items")


def flatten_listings(parsed: DataFrame) -> DataFrame:
    """Explode valid files into one row per listing, using the raw listings schema."""
    path_cols = ["card_id", "price_date", "ingestion_date"]
    items = parsed.filter(col("status") == "ok").select(
        *path_cols, explode("items").alias("item")
    )
    return items.select(
        col("item.itemId").alias("listing_id"),
        *path_cols,
        "item.title",
        "item.price",
        col("item.condition").alias("item_condition"),
        col("item.conditionId").alias("condition_id"),
        col("item.image").cast("struct<image_url string>").alias("image"),
        col("item.thumbnailImages")
        .cast("array<struct<image_url string>>")
        .alias("thumbnails"),
        col("item.itemWebUrl").alias("listing_url"),
    )
