"""Stage listings: drop non-cards, parse prices and grades, and score each title."""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get

from cardlake.errors import MissingDataError
from cardlake.functions.parsing import parse_code, parse_price
from cardlake.operators.execution import cached, run_concurrently
from cardlake.operators.joins import fits_broadcast
from cardlake.plans.listings.files import (
    UNREADABLE_STATUSES,
    filter_files_by_crawl,
    parse_files,
    flatten_listings,
    with_path_columns,
)
from cardlake.plans.listings.titles import rate_titles, filter_searched_cards
from cardlake.sources.lake import Lake, Partition, get_partitions
from cardlake.tables import FILES_LOAD, STAGED_LISTINGS, STREAM_LOADS, Table

log = logging.getLogger(__name__)

RESTAGED_LOAD = "restaged"

# Target number of listings per output part when restaging a crawl (about 100 MB of task memory).
LISTINGS_PER_PART = 200_000

UNREADABLE_LISTING_FILES = Table(
    "quarantine",
    "listing_files",
    "file_path string not null, reason string not null, price_date date, ingestion_date date",
    partition_by=("price_date", "ingestion_date"),
    by_load=True,
)

# Files already processed by batch staging, which a stream reading the same directory must skip.
STAGED_LISTING_FILES = Table(
    "staging",
    "listing_files",
    "file_path string not null, price_date date, ingestion_date date",
    partition_by=("price_date", "ingestion_date"),
    by_load=True,
)


@dataclass(frozen=True)
class StagingReport:
    """Processed crawls and listing and file counts for one staging run."""

    crawls: set[Partition]
    accepted: int
    non_card: int
    unreadable_files: int


def build_staged_listings(
    raw_listings: DataFrame, cards: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Clean and score raw listings, dropping unknown cards and non-cards. Poor matches are kept."""
    cleaned_cols = {
        "image_url": col("image.image_url"),
        "thumbnail_url": get("thumbnails", 0)["image_url"],
        "price_value": parse_price(col("price.value")),
        "currency": col("price.currency"),
        "condition_id": parse_code(col("condition_id")),
    }
    accepted = rate_titles(
        raw_listings.withColumns(cleaned_cols), cards, broadcast=broadcast
    ).filter(~col("is_non_card"))
    staged = accepted.withColumn(
        "card_number_match", col("number_match").eqNullSafe(True)
    )
    return staged.select(*STAGED_LISTINGS.columns)


def restage_listings(
    lake: Lake, raw_listings: DataFrame, cards: DataFrame
) -> DataFrame:
    """Rebuild historical crawls from raw rows, e.g. after a rule change, and return the staging table.

    All existing rows for those crawls are overwritten, regardless of which load wrote them.
    """
    counts = raw_listings.groupBy(*STAGED_LISTINGS.partition_by).count().collect()
    crawl_sizes = {
        (price_date, ingestion_date): size
        for price_date, ingestion_date, size in counts
    }
    superseded = (
        [(crawl, "*") for crawl in crawl_sizes] if lake.exists(STAGED_LISTINGS) else ()
    )
    num_parts = math.ceil(max(crawl_sizes.values(), default=1) / LISTINGS_PER_PART)
    with cached(filter_searched_cards(cards, raw_listings)) as searched_cards:
        staged = build_staged_listings(
            raw_listings, searched_cards, fits_broadcast(searched_cards)
        )
        lake.replace_partitions(
            STAGED_LISTINGS,
            staged,
            RESTAGED_LOAD,
            superseding=superseded,
            parts=num_parts,
        )
    return lake.read(STAGED_LISTINGS)


def stage_listing_files(
    lake: Lake,
    files: DataFrame,
    cards: DataFrame,
    price_date: dt.date | None = None,
    ingestion_date: dt.date | None = None,
) -> StagingReport:
    """Stage the files of one crawl or all crawls, raising ``MissingDataError`` if there are none.

    Overwrites rows that an earlier run or a stream staged from the files of the same crawls.
    """
    report = _load_files(
        lake,
        filter_files_by_crawl(files, price_date, ingestion_date),
        cards,
        FILES_LOAD,
        [STREAM_LOADS],
    )
    if report is None:
        partition_path = (
            f"price_date={price_date or '*'}/ingestion_date={ingestion_date or '*'}"
        )
        raise MissingDataError(f"no marketplace files under {partition_path}")
    return report


def add_listing_files(
    lake: Lake, files: DataFrame, cards: DataFrame, load: str
) -> None:
    """Incrementally stage ``files`` into their crawls, skipping any already processed by batch staging."""
    if lake.exists(STAGED_LISTING_FILES):
        processed = lake.read(
            STAGED_LISTING_FILES,
            get_partitions(with_path_columns(files), STAGED_LISTING_FILES),
        )
        files = files.join(processed.select("file_path"), "file_path", "left_anti")
    _load_files(lake, files, cards, load)


def _load_files(
    lake: Lake,
    files: DataFrame,
    cards: DataFrame,
    load: str,
    superseded_loads: Sequence[str] = (),
) -> StagingReport | None:
    """Write the listings in ``files`` as one load and quarantine the unreadable files.

    Files for unknown cards and files without listings are skipped. If ``files`` is empty,
    nothing is written and ``None`` is returned.
    """
    is_unreadable = col("status").isin(*UNREADABLE_STATUSES)
    with cached(parse_files(files, cards)) as parsed:
        crawl_stats = (
            parsed.groupBy("price_date", "ingestion_date")
            .agg(
                F.sum("item_count").alias("listings"),
                count_if(is_unreadable).alias("unreadable"),
            )
            .collect()
        )
        if not crawl_stats:
            return None
        crawls = {(crawl.price_date, crawl.ingestion_date) for crawl in crawl_stats}
        outputs = {
            STAGED_LISTINGS: build_staged_listings(flatten_listings(parsed), cards),
            UNREADABLE_LISTING_FILES: parsed.filter(is_unreadable).withColumnRenamed(
                "status", "reason"
            ),
            **({STAGED_LISTING_FILES: parsed} if load == FILES_LOAD else {}),
        }
        superseded = [
            (crawl, load_name)
            for crawl in crawls
            for load_name in (load, *superseded_loads)
        ]
        write = partial(lake.replace_partitions, load=load, superseding=superseded)
        write_jobs = (
            partial(write, table, df.select(*table.columns))
            for table, df in outputs.items()
        )
        run_concurrently(lake.spark, *write_jobs)
    accepted_count = lake.read(STAGED_LISTINGS, crawls, load).count()
    report = StagingReport(
        crawls={crawl for crawl in crawls if None not in crawl},
        accepted=accepted_count,
        non_card=sum(crawl.listings or 0 for crawl in crawl_stats) - accepted_count,
        unreadable_files=sum(crawl.unreadable for crawl in crawl_stats),
    )
    log.info("load %s: %s", load, report)
    return report
