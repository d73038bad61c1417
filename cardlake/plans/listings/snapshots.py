"""Daily market snapshots of the confidently matched listings from each day's current crawl."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    exists,
    inline,
    isnotnull,
    struct,
)

from cardlake.functions.titles import TRUSTED_CONFIDENCES
from cardlake.operators.calendar import latest_date
from cardlake.operators.execution import spread
from cardlake.plans.listings.staging import build_staged_listings
from cardlake.sources.lake import Lake, get_partitions
from cardlake.sources.scratch import materialize
from cardlake.tables import MARKET_SNAPSHOT, STAGED_LISTINGS

CRAWL_KEYS = ("price_date", "ingestion_date")


def is_well_matched() -> Column:
    """Return whether a staged listing has a listing ID and a trusted match confidence."""
    return isnotnull("listing_id") & col("title_match_confidence").isin(
        *TRUSTED_CONFIDENCES
    )


def publish_snapshot(lake: Lake) -> DataFrame:
    """Publish the latest crawl of the latest price date and return that day's snapshot.

    A rerun overwrites that day's partition. If no listing qualifies, nothing is written and the result is empty.
    """
    current = (
        lake.read_latest(STAGED_LISTINGS)
        .filter(is_well_matched())
        .select(*MARKET_SNAPSHOT.columns)
    )
    lake.replace_partitions(MARKET_SNAPSHOT, current)
    return lake.read(MARKET_SNAPSHOT, get_partitions(current, MARKET_SNAPSHOT))


def get_current_crawls(staged: DataFrame) -> DataFrame:
    """Return the crawls not superseded by one with a later price date as of their ingestion date.

    At most one crawl per day is current, so the result size is bounded by the number of days.
    """

    def is_current(crawl: Column) -> Column:
        return ~exists(
            "crawls",
            lambda other: (other.price_date > crawl.price_date)
            & (other.ingestion_date <= crawl.ingestion_date),
        )

    daily_crawls = staged.groupBy("ingestion_date").agg(
        F.max("price_date").alias("price_date")
    )
    crawls = daily_crawls.select(collect_list(struct(*CRAWL_KEYS)).alias("crawls"))
    return crawls.select(inline(F.filter("crawls", is_current)))


def filter_publishable_listings(
    staged: DataFrame, all_staged: DataFrame | None = None
) -> DataFrame:
    """Return the staged listings that a snapshot after each crawl would have published.

    If ``staged`` is a subset of the staging table, pass ``all_staged`` to determine the current crawls.
    """
    crawls = get_current_crawls(staged if all_staged is None else all_staged)
    return staged.filter(is_well_matched()).join(
        broadcast(crawls), list(CRAWL_KEYS), "left_semi"
    )


def publish_snapshot_history(
    lake: Lake, staged: DataFrame, all_staged: DataFrame | None = None
) -> DataFrame:
    """Overwrite the snapshot partitions for the days in ``staged`` and return all stored snapshots."""
    partitions = (
        get_partitions(staged, MARKET_SNAPSHOT) if lake.exists(MARKET_SNAPSHOT) else ()
    )
    publishable = filter_publishable_listings(staged, all_staged).select(
        *MARKET_SNAPSHOT.columns
    )
    lake.replace_partitions(MARKET_SNAPSHOT, publishable, covering=partitions)
    return lake.read(MARKET_SNAPSHOT)


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows with the latest ingestion date."""
    return snapshots.filter(
        col("ingestion_date") == latest_date(snapshots, "ingestion_date")
    )


def stage_latest_snapshot(
    raw_listings: DataFrame, cards: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the latest non-empty snapshot without staging earlier crawls.

    Crawls are checked newest first, skipping any that are superseded or have no confidently matched listings.
    """

    def stage_crawl(price_date: dt.date, ingestion_date: dt.date) -> DataFrame:
        crawl = raw_listings.filter(
            (col("price_date") == price_date)
            & (col("ingestion_date") == ingestion_date)
        )
        return build_staged_listings(spread(crawl), cards)

    crawls = get_partitions(raw_listings, STAGED_LISTINGS)
    for price_date, ingestion_date in sorted(
        crawls, key=lambda crawl: crawl[::-1], reverse=True
    ):
        superseding_crawls = [
            other
            for other in crawls
            if other[0] > price_date and other[1] <= ingestion_date
        ]
        if all(stage_crawl(*other).isEmpty() for other in superseding_crawls):
            snapshot = materialize(
                stage_crawl(price_date, ingestion_date)
                .filter(is_well_matched())
                .select(*columns)
            )
            if not snapshot.isEmpty():
                return snapshot
    return build_staged_listings(raw_listings.limit(0), cards).select(*columns)
