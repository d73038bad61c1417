"""The weekly leaderboard of the highest-priced cards, which determines the marketplace searches to run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    bool_or,
    broadcast,
    col,
    count,
    desc,
    inline,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from cardlake.operators.calendar import latest_date, with_calendar
from cardlake.operators.execution import cached
from cardlake.operators.joins import join_dimension
from cardlake.operators.ranking import top_k_per_group
from cardlake.operators.validation import assert_unique
from cardlake.plans.catalog.history import max_card_prices
from cardlake.sources.lake import Lake, get_partitions
from cardlake.tables import WEEKLY_TOP_CARDS

LEADERBOARD_SIZE = 200
PLANNED_LEADERBOARD_SIZE = 3000

_VARIANT_ID = "card_price_variant_id"


def price_desc_order() -> list[Column]:
    return [desc("max_market_price"), asc("card_id")]


def filter_known_cards(df: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the rows whose ``card_id`` exists in ``cards``, which may contain duplicates."""
    return join_dimension(
        df, cards.select("card_id").distinct(), ["card_id"], "left_semi"
    )


def rank_cards(
    quotes: DataFrame,
    cards: DataFrame,
    size: int = LEADERBOARD_SIZE,
    *extra_aggs: Column,
) -> DataFrame:
    """Return the ``size`` highest-priced known cards per price date, breaking ties by ``card_id``.

    ``extra_aggs`` are additional aggregations over each card's quotes for that date.
    """
    ranked = top_k_per_group(
        filter_known_cards(max_card_prices(quotes, *extra_aggs), cards),
        ["price_date"],
        price_desc_order(),
        size,
    )
    leading_cols = ["price_date", "card_id", "max_market_price", "rank"]
    return ranked.select(*leading_cols, *ranked.drop(*leading_cols).columns)


def publish_leaderboard(
    lake: Lake,
    history: DataFrame,
    variants: DataFrame,
    cards: DataFrame,
    price_date: dt.date | None = None,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Publish the leaderboard for one or all price dates and return the full table.

    Only prices of known variants are ranked. A rerun overwrites only the partitions for its dates.
    """
    if price_date is not None:
        history = history.filter(col("price_date") == price_date)
    ranked = _rank_with_ingestion_date(history, variants, cards, size)
    lake.replace_partitions(
        WEEKLY_TOP_CARDS, ranked, covering=[(price_date,)] if price_date else []
    )
    return lake.read(WEEKLY_TOP_CARDS)


def reconcile_leaderboard(
    lake: Lake,
    history: DataFrame,
    variants: DataFrame,
    cards: DataFrame,
    size: int = LEADERBOARD_SIZE,
) -> None:
    """Re-rank the full history and write only the missing or stale leaderboard partitions.

    A new pull can also affect past dates by adding a late-arriving card that already had prices.
    """
    if not lake.exists(WEEKLY_TOP_CARDS):
        publish_leaderboard(lake, history, variants, cards, size=size)
        return
    stored = lake.read(WEEKLY_TOP_CARDS)
    candidate_quotes = filter_candidate_quotes(history, variants, cards, stored, size)
    with cached(
        _rank_with_ingestion_date(candidate_quotes, variants, cards, size)
    ) as ranked:
        row_counts = ranked.unionByName(stored).groupBy(*ranked.columns).count()
        stale_partitions = get_partitions(
            row_counts.filter(col("count") == 1), WEEKLY_TOP_CARDS
        )
        corrected = ranked.filter(
            col("price_date").isin([day for (day,) in stale_partitions])
        )
        lake.replace_partitions(WEEKLY_TOP_CARDS, corrected, covering=stale_partitions)


def filter_candidate_quotes(
    history: DataFrame,
    variants: DataFrame,
    cards: DataFrame,
    stored: DataFrame,
    size: int,
) -> DataFrame:
    """Prune quotes from ``history`` that cannot affect the leaderboards, even if ``stored`` is stale.

    If a stored leaderboard's cards still fill all ``size`` ranks at their current prices, the lowest of those
    prices is a safe cutoff. Quotes from a date's older pulls are kept, as they may determine its ``ingestion_date``.
    """
    join_keys = ["price_date", "card_id"]
    leaderboard_quotes = _filter_known_variants(
        history.join(broadcast(stored.select(*join_keys)), join_keys, "left_semi"),
        variants,
    )
    last_ranked = rank_cards(leaderboard_quotes, cards, size).filter(
        col("rank") == size
    )
    latest_pulls = history.groupBy("price_date").agg(
        F.max("ingestion_date").alias("newest")
    )
    cutoffs = last_ranked.select(
        "price_date", col("max_market_price").alias("bar")
    ).join(broadcast(latest_pulls), "price_date")
    is_prunable = (col("market_price") < col("bar")) & (
        col("ingestion_date") == col("newest")
    )
    return (
        history.join(broadcast(cutoffs), "price_date", "left")
        .filter(~is_prunable.eqNullSafe(True))
        .select(history.columns)
    )


def _filter_known_variants(history: DataFrame, variants: DataFrame) -> DataFrame:
    return join_dimension(
        history, variants.select(_VARIANT_ID), [_VARIANT_ID], "left_semi"
    )


def _rank_with_ingestion_date(
    history: DataFrame, variants: DataFrame, cards: DataFrame, size: int
) -> DataFrame:
    """Rank cards per price date and tag each leaderboard with the earliest ingestion date of its quotes."""
    assert_unique(variants, [_VARIANT_ID], "variant dimension")
    known_variant_quotes = _filter_known_variants(history, variants)
    ranked = rank_cards(
        known_variant_quotes,
        cards,
        size,
        F.min("ingestion_date").alias("ingestion_date"),
    )
    return ranked.withColumn(
        "ingestion_date", F.min("ingestion_date").over(Window.partitionBy("price_date"))
    )


def latest_price_date(lake: Lake) -> dt.date | None:
    """Return the stored leaderboard's latest price date, or None if the table is empty."""
    latest = lake.latest_partition(WEEKLY_TOP_CARDS)
    return latest[0] if latest else None


def read_latest_leaderboard(lake: Lake, top_n: int | None = None) -> DataFrame:
    """Read the leaderboard for the latest price date, optionally limited to the first ``top_n`` ranks."""
    leaderboard = lake.read_latest(WEEKLY_TOP_CARDS)
    return leaderboard if top_n is None else leaderboard.filter(col("rank") <= top_n)


def latest_ranked_date(quotes: DataFrame, cards: DataFrame) -> Column:
    """Return the latest date on which a known card has a price, as a scalar subquery."""
    latest_date_per_card = quotes.groupBy("card_id").agg(
        F.max("price_date").alias("price_date")
    )
    return latest_date(filter_known_cards(latest_date_per_card, cards), "price_date")


def rank_latest(
    quotes: DataFrame, cards: DataFrame, size: int = PLANNED_LEADERBOARD_SIZE
) -> DataFrame:
    """Build the leaderboard for the latest date on which a known card has a price."""
    latest_prices = max_card_prices(
        quotes.filter(col("price_date") == latest_ranked_date(quotes, cards))
    )
    rank = row_number().over(
        Window.partitionBy("price_date").orderBy(*price_desc_order())
    )
    top_cards = (
        filter_known_cards(latest_prices, cards)
        .orderBy(*price_desc_order())
        .limit(size)
    )
    return top_cards.select(
        "card_id", "price_date", rank.alias("rank"), "max_market_price"
    )


def compute_rank_changes(leaderboard: DataFrame) -> DataFrame:
    """Classify each card's rank change between consecutive leaderboards: entered, left, up, down or same."""
    card_window = Window.partitionBy("card_id").orderBy("price_date")
    ranked_on_previous_date = lag("price_date").over(card_window) == col(
        "previous_date"
    )
    has_no_exit = lead("price_date").over(card_window).eqNullSafe(col("next_date"))
    transitions = with_calendar(leaderboard, "price_date").withColumns(
        {
            "previous_rank": when(
                ranked_on_previous_date, lag("rank").over(card_window)
            ),
            "leaves": ~has_no_exit,
        }
    )
    rank_event = struct("price_date", "rank", "previous_rank")
    exit_event = struct(
        col("next_date").alias("price_date"),
        lit(None).cast("int").alias("rank"),
        col("rank").alias("previous_rank"),
    )
    events = array(
        when(col("date_no") > 0, rank_event), when(col("leaves"), exit_event)
    )
    rank_gain = col("previous_rank") - col("rank")
    movement = (
        when(isnull("previous_rank"), "entered")
        .when(isnull("rank"), "left")
        .when(rank_gain > 0, "up")
        .when(rank_gain < 0, "down")
        .otherwise("same")
    )
    return transitions.select("card_id", inline(array_compact(events))).select(
        "price_date",
        "card_id",
        "rank",
        "previous_rank",
        rank_gain.alias("rank_gain"),
        movement.alias("movement"),
    )


def compute_streaks(leaderboard: DataFrame) -> DataFrame:
    """Compute each card's streaks of consecutive leaderboard appearances (gaps and islands)."""
    appearance_no = row_number().over(
        Window.partitionBy("card_id").orderBy("price_date")
    )
    return (
        with_calendar(leaderboard, "price_date")
        .withColumn("dates_missed", col("date_no") - appearance_no)
        .groupBy("card_id", "dates_missed")
        .agg(
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            count("*").alias("week_count"),
            F.min("rank").alias("best_rank"),
            F.max("max_market_price").alias("peak_price"),
            bool_or(isnull("next_date")).alias("is_current"),
        )
        .drop("dates_missed")
    )
