"""Streaming jobs that stage, deduplicate and aggregate marketplace listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cardlake.functions.dates import week_start
from cardlake.functions.parsing import parse_price
from cardlake.operators.execution import run_concurrently, spread
from cardlake.plans.listings.snapshots import is_well_matched
from cardlake.plans.listings.staging import UNREADABLE_LISTING_FILES, add_listing_files
from cardlake.plans.listings.summary import BASE_CURRENCY
from cardlake.plans.listings.titles import rate_titles
from cardlake.sources.lake import Lake
from cardlake.streaming.runner import MicroBatch, start
from cardlake.tables import RAW_LISTINGS, STAGED_LISTINGS, Table

MAX_DELAY_DAYS = 7

SIGHTINGS = Table(
    "processed",
    "sightings",
    """card_id string not null, listing_id string not null, ingestion_date date not null,
    price_text string, currency string""",
    key=("card_id", "listing_id", "ingestion_date", "price_text", "currency"),
    partition_by=("ingestion_date",),
)

LATE_SIGHTINGS = Table(
    "quarantine",
    "late_sightings",
    RAW_LISTINGS.ddl,
    partition_by=("ingestion_date",),
    by_load=True,
)

# Partial weekly aggregates, stored per micro-batch.
WEEKLY_MARKET_PARTIALS = Table(
    "staging",
    "weekly_market_parts",
    """card_id string not null, week_start date not null, is_late boolean not null,
    listing_count bigint not null, graded_listing_count bigint not null, price_count bigint not null,
    price_sum double, min_price double, max_price double""",
    partition_by=("week_start",),
    by_load=True,
)

WEEKLY_MARKET = Table(
    "analytics",
    "weekly_market",
    """card_id string not null, week_start date not null, listing_count bigint not null,
    graded_listing_count bigint not null, min_price double, mean_price double, max_price double""",
    key=("card_id", "week_start"),
    partition_by=("week_start",),
)


def is_late() -> Column:
    """Flag rows that landed more than a week after their crawl date, independently of other rows."""
    return datediff(col("landed_at").cast("date"), "ingestion_date") > MAX_DELAY_DAYS


def follow_listing_files(
    lake: Lake, files: DataFrame, cards: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stage each marketplace file in the stream exactly once and quarantine unreadable files."""

    def process_batch(batch: MicroBatch) -> None:
        for table in (STAGED_LISTINGS, UNREADABLE_LISTING_FILES):
            batch.compact_loads(table)
        add_listing_files(batch.lake, spread(batch.rows), cards, batch.load)

    return start(
        files.select("file_path", "payload"),
        lake,
        "listing_files",
        process_batch,
        every,
    )


def follow_sightings(
    lake: Lake, raw_listings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated listing sightings and quarantine late-arriving rows.

    Each micro-batch is deduplicated against only the date partitions it has rows for.
    """

    def process_batch(batch: MicroBatch) -> None:
        sightings = batch.rows.filter(~is_late()).select(
            "card_id",
            "listing_id",
            "ingestion_date",
            col("price.value").alias("price_text"),
            "price.currency",
        )
        run_concurrently(
            batch.lake.spark,
            lambda: batch.lake.append_missing(SIGHTINGS, sightings.distinct()),
            lambda: batch.add(LATE_SIGHTINGS, batch.rows.filter(is_late())),
        )

    return start(
        raw_listings.filter(isnotnull("listing_id")),
        lake,
        "sightings",
        process_batch,
        every,
    )


def follow_weekly_market(
    lake: Lake, raw_listings: DataFrame, cards: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain weekly counts and price statistics per card for well-matched USD listings.

    Running sums would double-count a replayed micro-batch, so each micro-batch stores its own
    partial aggregates and the affected weeks are recomputed from the partials.
    """
    usd_listings = raw_listings.filter(col("price.currency") == BASE_CURRENCY).select(
        "listing_id",
        "card_id",
        "title",
        parse_price(col("price.value")).alias("price_value"),
        week_start(col("ingestion_date")).alias("week_start"),
        is_late().alias("is_late"),
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.add(
            WEEKLY_MARKET_PARTIALS,
            _aggregate_weekly_partials(rate_titles(spread(batch.rows), cards)),
        )
        weeks = batch.lake.partitions(WEEKLY_MARKET_PARTIALS, batch.load)
        batch.lake.replace_partitions(
            WEEKLY_MARKET,
            _merge_weekly_partials(batch.lake.read(WEEKLY_MARKET_PARTIALS, weeks)),
        )

    return start(usd_listings, lake, "weekly_market", process_batch, every)


def count_late_market_rows(lake: Lake) -> int:
    """Count the rows excluded from the weekly aggregates solely because they arrived late."""
    late_partials = lake.read_or_empty(WEEKLY_MARKET_PARTIALS).filter("is_late")
    return late_partials.select(F.sum("listing_count")).first()[0] or 0


def _aggregate_weekly_partials(scored_listings: DataFrame) -> DataFrame:
    return (
        scored_listings.filter(is_well_matched() & ~col("is_non_card"))
        .withColumn("price", when(col("price_value") > 0, col("price_value")))
        .groupBy("card_id", "week_start", "is_late")
        .agg(
            count("*").alias("listing_count"),
            count_if("is_graded").alias("graded_listing_count"),
            count("price").alias("price_count"),
            F.sum("price").alias("price_sum"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def _merge_weekly_partials(partials: DataFrame) -> DataFrame:
    return (
        partials.filter(~col("is_late"))
        .groupBy(*WEEKLY_MARKET.key)
        .agg(
            F.sum("listing_count").alias("listing_count"),
            F.sum("graded_listing_count").alias("graded_listing_count"),
            F.min("min_price").alias("min_price"),
            try_divide(F.sum("price_sum"), F.sum("price_count")).alias("mean_price"),
            F.max("max_price").alias("max_price"),
        )
    )
