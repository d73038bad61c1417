"""The crawl pipeline: merge result pages, land one payload per search and stage the listings."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, size, when, zeroifnull

from cardlake.functions.logic import all_of
from cardlake.operators.execution import run_concurrently
from cardlake.plans.ingestion.pages import (
    SEARCH_PAYLOADS,
    land_payloads,
    payloads_to_listings,
)
from cardlake.plans.ingestion.requests import PaginationConfig
from cardlake.plans.listings.staging import build_staged_listings
from cardlake.sources.lake import Lake
from cardlake.tables import FILES_LOAD, STAGED_LISTINGS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CrawlReport:
    """Counts of passed and failed searches, and of accepted and non-card listings for known cards."""

    passed_searches: int
    failed_searches: int
    accepted: int
    non_card: int


def run_crawl_chain(
    lake: Lake,
    pages: DataFrame,
    cards: DataFrame,
    price_date: dt.date | None = None,
    ingestion_date: dt.date | None = None,
    pagination: PaginationConfig = PaginationConfig(),
) -> CrawlReport:
    """Merge and land the search results for one or all crawls, then stage listings from the landed payloads.

    Failed searches are skipped without affecting the others. A rerun overwrites only the crawls it processes.
    """
    date_filters = {"price_date": price_date, "ingestion_date": ingestion_date}
    pages = pages.filter(
        all_of(
            col(name) == day for name, day in date_filters.items() if day is not None
        )
    )
    search_counts, _ = run_concurrently(
        lake.spark,
        pages.groupBy(*date_filters).agg(count_distinct("card_id")).collect,
        lambda: land_payloads(lake, pages, pagination),
    )
    crawls = [row[:2] for row in search_counts]

    payloads = lake.read(SEARCH_PAYLOADS, crawls)
    staged = build_staged_listings(payloads_to_listings(payloads), cards)
    flagged_payloads = payloads.join(
        cards.select("card_id", lit(True).alias("is_known")), "card_id", "left"
    )
    (passed_count, listing_count), _ = run_concurrently(
        lake.spark,
        flagged_payloads.select(
            F.count("*"),
            zeroifnull(F.sum(when(col("is_known"), size("itemSummaries")))),
        ).first,
        lambda: lake.replace_partitions(
            STAGED_LISTINGS, staged, FILES_LOAD, superseding=[(c, "*") for c in crawls]
        ),
    )
    accepted_count = lake.read(STAGED_LISTINGS, crawls).count()
    report = CrawlReport(
        passed_count,
        sum(count for *_, count in search_counts) - passed_count,
        accepted_count,
        listing_count - accepted_count,
    )
    log.info("%s", report)
    return report
