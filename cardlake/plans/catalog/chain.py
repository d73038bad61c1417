"""Orchestrate the weekly catalogue pipeline, from landed files to the leaderboard."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from cardlake.operators.execution import run_concurrently
from cardlake.plans.catalog.dimensions import (
    Keep,
    merge_landed_cards,
    publish_card_master,
    publish_variant_master,
)
from cardlake.plans.catalog.history import upsert_history
from cardlake.plans.catalog.leaderboard import LEADERBOARD_SIZE, reconcile_leaderboard
from cardlake.plans.catalog.staging import LANDED_LOADS, stage_catalog
from cardlake.sources.lake import Lake, Partition
from cardlake.tables import (
    CARD_MASTER,
    PRICE_HISTORY,
    STAGED_CARDS,
    STAGED_PRICES,
    WEEKLY_TOP_CARDS,
)

IMPORTED_LOAD = "imported"

# Card dimension strategy: use each card's earliest or latest staged pull, or upsert new pulls into the stored table.
CardSource = Keep | Literal["merged"]


def import_staged_pulls(
    lake: Lake, staged_cards: DataFrame, staged_prices: DataFrame
) -> None:
    """Bootstrap a lake from externally staged pulls."""
    run_concurrently(
        lake.spark,
        lambda: lake.replace_partitions(STAGED_CARDS, staged_cards, IMPORTED_LOAD),
        lambda: lake.replace_partitions(STAGED_PRICES, staged_prices, IMPORTED_LOAD),
    )


def publish_pulls(
    lake: Lake,
    staged_dates: Sequence[dt.date],
    top_n: int = LEADERBOARD_SIZE,
    keep: CardSource = "earliest",
) -> None:
    """Sync the dimensions, history and leaderboard with the staging tables after loading ``staged_dates``."""

    def publish_cards() -> DataFrame:
        if keep == "merged":
            return merge_landed_cards(lake, min(staged_dates, default=None))
        return publish_card_master(lake, lake.read(STAGED_CARDS), keep)

    history, variants, cards = run_concurrently(
        lake.spark,
        lambda: upsert_history(lake, [(day,) for day in staged_dates]),
        lambda: publish_variant_master(lake, lake.read(STAGED_PRICES)),
        publish_cards,
    )
    reconcile_leaderboard(lake, history, variants, cards, top_n)


def landed_price_dates(lake: Lake) -> set[Partition]:
    """Return the date partitions that contain prices staged from landed files."""
    return {
        partition
        for partition, load in lake.loads(STAGED_PRICES)
        if load in LANDED_LOADS
    }


def run_catalog_chain(
    lake: Lake,
    files: DataFrame,
    ingestion_date: dt.date | None = None,
    top_n: int = LEADERBOARD_SIZE,
    keep: CardSource = "earliest",
) -> DataFrame:
    """Stage the files for ``ingestion_date`` (all dates by default) and publish the downstream tables.

    Returns the new leaderboards with each card's name, set, number and history row count.
    Every stage is idempotent, so an interrupted run can be rerun. The final state of the lake
    does not depend on the order in which pulls and backfills arrive.
    """
    staged_dates = stage_catalog(lake, files, ingestion_date=ingestion_date).dates
    publish_pulls(lake, staged_dates, top_n, keep)
    leaderboard = lake.read(
        WEEKLY_TOP_CARDS, landed_price_dates(lake).intersection(zip(staged_dates))
    )
    history_counts = (
        lake.read(PRICE_HISTORY)
        .groupBy("card_id")
        .agg(count("*").alias("history_rows"))
    )
    return (
        leaderboard.join(lake.read(CARD_MASTER), "card_id")
        .join(history_counts, "card_id")
        .select(
            "price_date",
            "card_id",
            "rank",
            "max_market_price",
            "card_name",
            "set_name",
            "card_number",
            "history_rows",
        )
    )
