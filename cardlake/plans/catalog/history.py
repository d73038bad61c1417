"""Variant price history. Append-only, except that a date is overwritten when its pull is restaged."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnan, isnotnull, lit

from cardlake.functions.dates import utc_today
from cardlake.operators.ranking import first_per_key
from cardlake.plans.catalog.dimensions import Keep, pull_sort_order, with_variant_id
from cardlake.sources.lake import Lake, Partition
from cardlake.tables import PRICE_HISTORY, STAGED_PRICES

VARIANT_KEYS = ("card_id", "price_type")


def quote_priority_order() -> list[Column]:
    """Return the sort order for deduplicating quotes per variant and pull: highest price, then latest update."""
    return [desc("market_price"), desc("tcg_update_date")]


def to_quotes(staged_prices: DataFrame) -> DataFrame:
    """Map staged prices to history column names, using the ingestion date as ``price_date``. Keeps duplicates."""
    dated_prices = staged_prices.withColumn("price_date", col("ingestion_date"))
    return dated_prices.withColumnRenamed("market", "market_price")


def build_price_history(staged_prices: DataFrame) -> DataFrame:
    """Return one history row per variant and pull."""
    deduplicated = first_per_key(
        to_quotes(staged_prices), [*VARIANT_KEYS, "price_date"], quote_priority_order()
    )
    return with_variant_id(deduplicated).select(*PRICE_HISTORY.columns)


def rebuild_history(lake: Lake, staged_prices: DataFrame) -> DataFrame:
    """Append any staged prices missing from the history, and return the full history."""
    lake.append_missing(PRICE_HISTORY, build_price_history(staged_prices))
    return lake.read(PRICE_HISTORY)


def upsert_history(lake: Lake, restaged_partitions: Collection[Partition]) -> DataFrame:
    """Append missing staged pulls, overwrite restaged partitions, and return the full history."""
    existing_partitions = set(lake.partitions(PRICE_HISTORY))
    stale_partitions = existing_partitions.intersection(restaged_partitions)
    # Until an append has completed, existing partitions may be incomplete (e.g. after an import).
    skipped_partitions = (
        existing_partitions
        if lake.has_completed_append(PRICE_HISTORY)
        else stale_partitions
    )
    rebuild_history(
        lake,
        lake.read(
            STAGED_PRICES, set(lake.partitions(STAGED_PRICES)) - skipped_partitions
        ),
    )
    if stale_partitions:
        recomputed = build_price_history(lake.read(STAGED_PRICES, stale_partitions))
        lake.replace_partitions(PRICE_HISTORY, recomputed, covering=stale_partitions)
    return lake.read(PRICE_HISTORY)


def build_run_prices(
    staged_prices: DataFrame,
    variants: DataFrame,
    price_date: dt.date,
    keep: Keep = "earliest",
) -> DataFrame:
    """Select one history row per known variant across all staged pulls and set its ``price_date``.

    ``earliest`` gives the price at which a variant was first seen. Use ``latest`` to record
    current prices when the staging table also contains older pulls.
    """
    selected = first_per_key(
        to_quotes(staged_prices),
        VARIANT_KEYS,
        [pull_sort_order(keep), *quote_priority_order()],
    )
    dated_prices = selected.withColumn("price_date", lit(price_date))
    return dated_prices.join(variants, list(VARIANT_KEYS)).select(
        *PRICE_HISTORY.columns
    )


def append_run(
    lake: Lake,
    staged_prices: DataFrame,
    variants: DataFrame,
    price_date: dt.date | None = None,
    keep: Keep = "earliest",
) -> DataFrame:
    """Append one run for ``price_date`` (today in UTC by default) and return that date's rows."""
    price_date = price_date or utc_today()
    lake.append_missing(
        PRICE_HISTORY, build_run_prices(staged_prices, variants, price_date, keep)
    )
    return lake.read(PRICE_HISTORY, [(price_date,)])


def variant_prices(quotes: DataFrame) -> DataFrame:
    """Return the highest ``market_price`` per variant and price date."""
    return quotes.groupBy(*VARIANT_KEYS, "price_date").agg(
        F.max("market_price").alias("market_price")
    )


def max_card_prices(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``max_market_price`` and any ``extra_aggs`` per card and price date, across all variants."""
    # Exclude NaN, which Spark sorts above every number.
    valid_quotes = quotes.filter(isnotnull("market_price") & ~isnan("market_price"))
    return valid_quotes.groupBy("card_id", "price_date").agg(
        F.max("market_price").alias("max_market_price"), *extra_aggs
    )
