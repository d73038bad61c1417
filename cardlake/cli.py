"""Run the lake's jobs and lookups: ``python -m cardlake --lake ROOT COMMAND``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import StreamingQuery

from cardlake.errors import MissingDataError
from cardlake.operators.validation import validate
from cardlake.plans.catalog import (
    backfill,
    compaction,
    dimensions,
    history,
    leaderboard,
)
from cardlake.plans.catalog import chain as catalog_chain
from cardlake.plans.catalog import staging as catalog_staging
from cardlake.plans.ingestion import archive, crawl, export, pages, pulls, requests
from cardlake.plans.listings import chain as listing_chain
from cardlake.plans.listings import snapshots, summary
from cardlake.plans.listings import staging as listing_staging
from cardlake.plans.serving import detail, listings, refresh, search, views
from cardlake.plans.serving.limits import DEFAULT_LIMIT
from cardlake.session import build_session
from cardlake.sources.inputs import read_input
from cardlake.sources.lake import Lake
from cardlake.sources.landed import (
    read_landing_folder,
    create_skipped_file_placeholders,
    stream_landing_folder,
)
from cardlake.streaming.catalog import follow_price_history
from cardlake.streaming.listings import follow_listing_files
from cardlake.tables import (
    CARD_MASTER,
    CATALOG_FETCHES,
    MARKET_SNAPSHOT,
    MARKET_SUMMARY,
    PRICE_HISTORY,
    RAW_LISTINGS,
    SEARCH_PAGES,
    STAGED_CARDS,
    STAGED_PRICES,
    VARIANT_MASTER,
)

_RELAY_INTERVAL_SECONDS = 300


def _read_catalog_files(
    lake: Lake, landing: str, ingestion_date: dt.date | None = None
) -> DataFrame:
    return read_landing_folder(
        lake.spark, landing, [str(ingestion_date)] if ingestion_date else []
    )


def _read_listing_files(
    lake: Lake, landing: str, price_date: dt.date | None, ingestion_date: dt.date | None
) -> DataFrame:
    partition_globs = [
        f"price_date={price_date or '*'}",
        f"ingestion_date={ingestion_date or '*'}",
    ]
    return read_landing_folder(
        lake.spark, landing, partition_globs if price_date or ingestion_date else []
    )


def _await_stream(lake: Lake, landing: str, query: StreamingQuery) -> None:
    while not query.awaitTermination(_RELAY_INTERVAL_SECONDS):
        create_skipped_file_placeholders(lake, landing)


def run_catalog(
    lake: Lake,
    landing: str,
    ingestion_date: dt.date | None = None,
    size: int = leaderboard.LEADERBOARD_SIZE,
    cards_from: catalog_chain.CardSource = "earliest",
) -> None:
    """Run all catalogue stages, from landed files to the leaderboard."""
    files = _read_catalog_files(lake, landing, ingestion_date)
    catalog_chain.run_catalog_chain(lake, files, ingestion_date, size, cards_from)


def run_listings(
    lake: Lake,
    landing: str,
    price_date: dt.date | None = None,
    ingestion_date: dt.date | None = None,
) -> None:
    """Run all marketplace stages, from landed files to the card summary."""
    listing_chain.run_listing_chain(
        lake, _read_listing_files(lake, landing, price_date, ingestion_date)
    )


def run_crawl(
    lake: Lake,
    inputs: str,
    price_date: dt.date | None = None,
    ingestion_date: dt.date | None = None,
) -> None:
    """Merge the crawler's result pages, land their payloads and stage their listings."""
    responses = read_input(lake.spark, inputs, SEARCH_PAGES)
    crawl.run_crawl_chain(
        lake, responses, lake.read(CARD_MASTER), price_date, ingestion_date
    )


def run_refresh(lake: Lake, catalog_landing: str, listing_landing: str) -> None:
    """Run the full weekly refresh: the catalogue pipeline with card upserts, then the marketplace pipeline."""
    refresh.refresh_lake(
        lake,
        *(
            read_landing_folder(lake.spark, root)
            for root in (catalog_landing, listing_landing)
        ),
    )


def load_pull(
    lake: Lake,
    landing: str,
    ingestion_date: dt.date | None = None,
    cards_from: catalog_chain.CardSource = "earliest",
) -> None:
    """Stage and publish the full pulls, excluding their backfills."""
    backfill.load_full_pulls(
        lake, _read_catalog_files(lake, landing, ingestion_date), keep=cards_from
    )


def apply_backfill(
    lake: Lake,
    landing: str,
    ingestion_date: dt.date | None = None,
    cards_from: catalog_chain.CardSource = "earliest",
) -> DataFrame:
    """Apply backfills to published pulls, and print how many prices and ranks changed."""
    changes = backfill.apply_backfills(
        lake, _read_catalog_files(lake, landing, ingestion_date), keep=cards_from
    )
    return (
        changes.groupBy("price_date", "change_type")
        .count()
        .orderBy("price_date", "change_type")
    )


def follow_catalog(lake: Lake, landing: str, every: str | None = None) -> None:
    """Incrementally upsert prices from new catalogue files into the price history."""
    _await_stream(
        lake,
        landing,
        follow_price_history(lake, stream_landing_folder(lake, landing), every),
    )


def follow_listings(lake: Lake, landing: str, every: str | None = None) -> None:
    """Incrementally stage new marketplace files."""
    files = stream_landing_folder(lake, landing)
    _await_stream(
        lake, landing, follow_listing_files(lake, files, lake.read(CARD_MASTER), every)
    )


def write_manifests(lake: Lake, inputs: str) -> None:
    """Record the pages that failed in each full pull."""
    pulls.write_manifests(lake, read_input(lake.spark, inputs, CATALOG_FETCHES))


def settle_manifests(lake: Lake, inputs: str) -> None:
    """Reconcile manifests with their backfills, leaving open only those with unrecovered pages."""
    pulls.reconcile_backfills(lake, read_input(lake.spark, inputs, CATALOG_FETCHES))


def merge_pages(lake: Lake, inputs: str) -> None:
    """Land one JSON payload for each search whose result pages are complete."""
    pages.land_payloads(lake, read_input(lake.spark, inputs, SEARCH_PAGES))


def archive_catalog(
    lake: Lake, landing: str, ingestion_date: dt.date | None = None
) -> None:
    """Copy landed catalogue files into the raw zone."""
    archive.archive_files(lake, _read_catalog_files(lake, landing, ingestion_date))


def export_catalog(
    lake: Lake, landing: str, ingestion_date: dt.date | None = None
) -> None:
    """Export each pull's cards to the raw zone as JSON Lines."""
    export.export_cards(
        lake, _read_catalog_files(lake, landing, ingestion_date), ingestion_date
    )


def stage_catalog(
    lake: Lake,
    landing: str,
    ingestion_date: dt.date | None = None,
    strict: bool = False,
) -> None:
    """Stage landed catalogue files as cards and prices."""
    files = _read_catalog_files(lake, landing, ingestion_date)
    catalog_staging.stage_catalog(
        lake, files, ingestion_date=ingestion_date, strict=strict
    )


def compact_staging(lake: Lake) -> None:
    """Compact the staged cards and prices into fewer files, dropping exact duplicates."""
    for table in (STAGED_CARDS, STAGED_PRICES):
        compaction.compact_in_place(lake, table)


def upsert_cards(
    lake: Lake, landing: str, ingestion_date: dt.date | None = None
) -> DataFrame:
    """Upsert landed pulls into the card dimension, and print how many cards were inserted and updated."""
    changes = dimensions.upsert_card_master(
        lake, _read_catalog_files(lake, landing, ingestion_date)
    )
    return changes.groupBy("change_type").count().orderBy("change_type")


def publish_dimensions(lake: Lake, keep: dimensions.Keep = "earliest") -> None:
    """Rebuild the card and variant dimensions from the staging tables."""
    dimensions.publish_card_master(lake, lake.read(STAGED_CARDS), keep)
    dimensions.publish_variant_master(lake, lake.read(STAGED_PRICES))


def append_prices(
    lake: Lake, price_date: dt.date | None = None, keep: dimensions.Keep = "earliest"
) -> None:
    """Append one price per variant to the price history for the given date (default: today)."""
    history.append_run(
        lake, lake.read(STAGED_PRICES), lake.read(VARIANT_MASTER), price_date, keep
    )


def publish_leaderboard(
    lake: Lake,
    price_date: dt.date | None = None,
    size: int = leaderboard.LEADERBOARD_SIZE,
) -> None:
    """Publish the card leaderboard for one price date, or for all dates."""
    tables = map(lake.read, (PRICE_HISTORY, VARIANT_MASTER, CARD_MASTER))
    leaderboard.publish_leaderboard(lake, *tables, price_date, size)


def stage_listings(
    lake: Lake,
    landing: str,
    price_date: dt.date | None = None,
    ingestion_date: dt.date | None = None,
) -> None:
    """Stage landed marketplace files as listings with a match confidence."""
    files = _read_listing_files(lake, landing, price_date, ingestion_date)
    listing_staging.stage_listing_files(
        lake, files, lake.read(CARD_MASTER), price_date, ingestion_date
    )


def restage_listings(lake: Lake, inputs: str) -> None:
    """Rebuild the staged listings of past crawls from their raw rows."""
    listing_staging.restage_listings(
        lake, read_input(lake.spark, inputs, RAW_LISTINGS), lake.read(CARD_MASTER)
    )


def publish_snapshot(lake: Lake) -> None:
    """Publish the latest crawl as the market snapshot for its date."""
    snapshots.publish_snapshot(lake)


def publish_summary(
    lake: Lake, currency: str = summary.BASE_CURRENCY, latest_only: bool = False
) -> None:
    """Rebuild the card summary from the snapshots."""
    summary.publish_summary(lake, currency, latest_only)


def top_cards(lake: Lake, top_n: int | None = None) -> DataFrame:
    """Print the latest leaderboard."""
    return leaderboard.read_latest_leaderboard(lake, top_n).orderBy("rank")


def plan_searches(lake: Lake, top_n: int = requests.CARDS_PER_CRAWL) -> DataFrame:
    """Print the marketplace searches for the latest leaderboard's top cards."""
    return requests.plan_searches(lake, lake.read(CARD_MASTER), top_n).orderBy("rank")


def search_cards(lake: Lake, term: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Print the cards whose name contains a term."""
    return search.search_cards(lake.read(CARD_MASTER), term, limit)


def card_detail(lake: Lake, card_id: str) -> DataFrame:
    """Print a card's detail record."""
    tables = (
        lake.read(CARD_MASTER),
        lake.read_or_empty(PRICE_HISTORY),
        lake.read_or_empty(MARKET_SUMMARY),
    )
    return detail.to_nested_records(detail.build_card_details(*tables, [card_id]))


def card_listings(
    lake: Lake,
    card_id: str,
    sort_order: str = listings.SORT_PRICE_ASC,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Print a card's current listings."""
    return listings.get_card_listings(
        lake.read_latest(MARKET_SNAPSHOT), card_id, sort_order, limit
    )


def describe(lake: Lake) -> DataFrame:
    """Print the size and freshness of the published tables."""
    views.register_views(lake)
    return views.describe_views(lake.spark)


def check_tables(lake: Lake) -> None:
    """Validate the published tables, failing if a required value is missing."""
    for table in views.PUBLISHED_TABLES:
        validate(lake.read(table), table)


COMMANDS = (
    run_catalog,
    run_listings,
    run_crawl,
    run_refresh,
    load_pull,
    apply_backfill,
    follow_catalog,
    follow_listings,
    write_manifests,
    settle_manifests,
    merge_pages,
    archive_catalog,
    export_catalog,
    stage_catalog,
    compact_staging,
    upsert_cards,
    publish_dimensions,
    append_prices,
    publish_leaderboard,
    stage_listings,
    restage_listings,
    publish_snapshot,
    publish_summary,
    top_cards,
    plan_searches,
    search_cards,
    card_detail,
    card_listings,
    describe,
    check_tables,
)

# argparse settings for each command parameter. Parameters with a default become optional flags.
PARAMETERS = {
    "landing": {"help": "folder above the dated folders of landed files"},
    "catalog_landing": {"help": "folder above the dated folders of catalogue files"},
    "listing_landing": {"help": "folder above the dated folders of marketplace files"},
    "inputs": {"help": "folder of input tables, each as NAME.parquet"},
    "cards_from": {
        "choices": ("earliest", "latest", "merged"),
        "help": "which pull a card's row is taken from",
    },
    "term": {"help": "text to look for"},
    "card_id": {"help": "the card's id in the catalogue"},
    "price_date": {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "ingestion_date": {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "keep": {"choices": ("earliest", "latest"), "help": "which staged pull counts"},
    "sort_order": {"choices": (listings.SORT_PRICE_ASC, listings.SORT_PRICE_DESC)},
    "every": {"help": "keep running and look for files this often, as in '5 minutes'"},
    "currency": {"help": "the only currency to count"},
    "size": {"type": int, "help": "cards per leaderboard"},
    "top_n": {"type": int, "help": "number of ranks"},
    "limit": {"type": int, "help": "number of rows"},
    "strict": {
        "action": "store_true",
        "help": "stop on a faulty file or row instead of quarantining it",
    },
    "latest_only": {"action": "store_true", "help": "count the latest snapshot alone"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardlake", description="Run the card lake's jobs and lookups."
    )
    parser.add_argument("--lake", required=True, help="root folder or URI of the lake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **PARAMETERS[name])
            else:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **PARAMETERS[name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Lookup results are small, so they are collected and printed as JSON Lines."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardlake").setLevel(logging.INFO)
    command = arguments.pop("command")
    root = arguments.pop("lake")
    try:
        result = command(Lake(build_session(), root), **arguments)
    except (MissingDataError, ValueError) as exc:
        raise SystemExit(f"cardlake: {exc}") from exc
    if result is not None:
        for (line,) in result.select(
            to_json(struct("*"), {"ignoreNullFields": "false"})
        ).collect():
            print(line)
