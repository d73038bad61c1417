"""The end-to-end marketplace pipeline, from landed files to the card summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from cardlake.plans.listings.snapshots import (
    publish_snapshot_history,
    filter_publishable_listings,
)
from cardlake.plans.listings.staging import stage_listing_files
from cardlake.plans.listings.summary import BASE_CURRENCY, publish_summary
from cardlake.sources.lake import Lake
from cardlake.tables import CARD_MASTER, FILES_LOAD, MARKET_SUMMARY, STAGED_LISTINGS


def run_listing_chain(
    lake: Lake, files: DataFrame, snapshots_current: bool = False
) -> DataFrame:
    """Stage ``files``, refresh the snapshots and overwrite the summary.

    The lake must contain the card dimension and the leaderboard. Returns the summary with the number
    of listings per card that came from ``files``. Every stage is idempotent, so an interrupted run
    can be restarted. Set ``snapshots_current`` if all previously staged crawls already have snapshots,
    to avoid rewriting them when the lake has no summary yet.
    """
    crawls = stage_listing_files(lake, files, lake.read(CARD_MASTER)).crawls

    # A crawl only affects snapshots on or after its ingestion date. Earlier snapshots can be skipped
    # if a previous run finished writing them, which an existing summary confirms.
    staged = lake.read(STAGED_LISTINGS)
    affected = staged
    if crawls and (snapshots_current or lake.exists(MARKET_SUMMARY)):
        affected = staged.filter(col("ingestion_date") >= min(day for _, day in crawls))
    publish_snapshot_history(lake, affected, staged)
    summary = publish_summary(lake)

    new_listing_counts = (
        filter_publishable_listings(
            lake.read(STAGED_LISTINGS, crawls, FILES_LOAD), staged
        )
        .filter(col("currency") == BASE_CURRENCY)
        .groupBy("card_id")
        .agg(count("*").alias("new_listing_count"))
    )
    return summary.join(new_listing_counts, "card_id", "left").fillna(
        {"new_listing_count": 0}
    )
