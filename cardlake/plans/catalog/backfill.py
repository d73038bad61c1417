"""Publish a pull, apply its backfill later, and report the resulting changes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from cardlake.functions.paths import first_date_segment, is_json_file
from cardlake.plans.catalog.chain import CardSource, landed_price_dates, publish_pulls
from cardlake.plans.catalog.files import is_backfill
from cardlake.plans.catalog.history import max_card_prices
from cardlake.plans.catalog.leaderboard import LEADERBOARD_SIZE
from cardlake.plans.catalog.staging import stage_catalog
from cardlake.sources.lake import Lake, Partition, get_partitions
from cardlake.sources.scratch import materialize
from cardlake.tables import PRICE_HISTORY, WEEKLY_TOP_CARDS

_RANKING_KEYS = ["price_date", "card_id"]


def stage_files_if_present(lake: Lake, files: DataFrame) -> list[dt.date]:
    """Stage catalogue files and return their dates. Unlike ``stage_catalog``, accepts input with no JSON files."""
    return (
        []
        if files.filter(is_json_file(col("file_path"))).isEmpty()
        else stage_catalog(lake, files).dates
    )


def load_full_pulls(
    lake: Lake,
    files: DataFrame,
    top_n: int = LEADERBOARD_SIZE,
    keep: CardSource = "earliest",
) -> None:
    """Stage and publish ``files``, excluding backfills."""
    publish_pulls(
        lake, stage_files_if_present(lake, files.filter(~is_backfill())), top_n, keep
    )


def apply_backfills(
    lake: Lake,
    files: DataFrame,
    top_n: int = LEADERBOARD_SIZE,
    keep: CardSource = "earliest",
) -> DataFrame:
    """Apply the backfills in ``files`` to a lake with published pulls, updating the history and leaderboard.

    Returns the cards in each landed pull whose highest price or rank changed: ``recovered`` if the
    card previously had no price, otherwise ``repriced`` or ``reranked``. Applying a backfill is idempotent.
    """
    backfills = files.filter(is_backfill())
    backfill_dates = backfills.select(
        first_date_segment(col("file_path")).alias("price_date")
    )
    before = materialize(
        _read_prices_and_ranks(
            lake,
            landed_price_dates(lake) | get_partitions(backfill_dates, PRICE_HISTORY),
            "old",
        )
    )
    publish_pulls(lake, stage_files_if_present(lake, backfills), top_n, keep)

    partitions = landed_price_dates(lake)
    before = before.filter(col("price_date").isin([day for (day,) in partitions]))
    change_type = (
        when(isnull("old_price"), "recovered")
        .when(~col("old_price").eqNullSafe(col("new_price")), "repriced")
        .when(~col("old_rank").eqNullSafe(col("new_rank")), "reranked")
    )
    changes = before.join(
        _read_prices_and_ranks(lake, partitions, "new"), _RANKING_KEYS, "full"
    ).filter(change_type.isNotNull())
    report = changes.select(
        *_RANKING_KEYS, "old_price", "new_price", "old_rank", "new_rank"
    )
    return report.withColumn("change_type", change_type)


def _read_prices_and_ranks(
    lake: Lake, partitions: Collection[Partition], prefix: str
) -> DataFrame:
    """Read each card's published price and rank for the given date partitions."""
    ranked = max_card_prices(lake.read(PRICE_HISTORY, partitions)).join(
        lake.read(WEEKLY_TOP_CARDS, partitions).select(*_RANKING_KEYS, "rank"),
        _RANKING_KEYS,
        "left",
    )
    return ranked.withColumnsRenamed(
        {"max_market_price": f"{prefix}_price", "rank": f"{prefix}_rank"}
    )
