"""Catalogue jobs that read from a directory of input tables and publish to a scratch lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardlake.operators.execution import run_concurrently, spread
from cardlake.plans.catalog import (
    backfill,
    chain,
    compaction,
    dimensions,
    history,
    leaderboard,
    staging,
)
from cardlake.sources.inputs import read_input
from cardlake.sources.lake import Lake
from cardlake.tables import CATALOG_FILES, STAGED_CARDS, STAGED_PRICES, WEEKLY_TOP_CARDS


def load_cards(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Build the card dimension from the staged pulls, with the given attributes (all by default)."""
    return dimensions.build_card_master(
        read_input(spark, data_dir, STAGED_CARDS), attributes
    )


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged prices, using each pull's ingestion date as the price date."""
    return history.to_quotes(read_input(spark, data_dir, STAGED_PRICES))


def load_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leaderboard for every staged pull."""
    return leaderboard.rank_cards(
        load_quotes(spark, data_dir), read_input(spark, data_dir, STAGED_CARDS)
    )


def load_latest_price_date(spark: SparkSession, data_dir: str) -> Column:
    """Return the latest leaderboard date in the staged pulls."""
    return leaderboard.latest_ranked_date(
        load_quotes(spark, data_dir), read_input(spark, data_dir, STAGED_CARDS)
    )


def load_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_input(spark, data_dir, CATALOG_FILES))


def store_leaderboard(lake: Lake, data_dir: str) -> None:
    """Write the leaderboards for all staged pulls to ``lake``."""
    ranked = load_leaderboard(lake.spark, data_dir)
    lake.replace_partitions(
        WEEKLY_TOP_CARDS, ranked.withColumn("ingestion_date", col("price_date"))
    )


def store_staged_pulls(lake: Lake, data_dir: str) -> None:
    """Import the staged cards and prices from earlier pulls into ``lake``."""
    cards, prices = (
        read_input(lake.spark, data_dir, table)
        for table in (STAGED_CARDS, STAGED_PRICES)
    )
    chain.import_staged_pulls(lake, cards, prices)


def card_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the flattened, validated cards from all landed catalogue files."""
    lake = Lake.scratch(spark)
    staging.stage_catalog(lake, load_catalog_files(spark, data_dir), [staging.CARDS])
    return lake.read(STAGED_CARDS)


def price_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the validated variant prices from all landed catalogue files."""
    lake = Lake.scratch(spark)
    staging.stage_catalog(lake, load_catalog_files(spark, data_dir), [staging.PRICES])
    return lake.read(STAGED_PRICES)


def staging_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per staging table and pull, before and after removing exact duplicates."""
    lake = Lake.scratch(spark)
    card_counts, price_counts = run_concurrently(
        spark,
        lambda: compaction.import_and_compact(
            lake, STAGED_CARDS, read_input(spark, data_dir, STAGED_CARDS)
        ),
        lambda: compaction.import_and_compact(
            lake, STAGED_PRICES, read_input(spark, data_dir, STAGED_PRICES)
        ),
    )
    return card_counts.union(price_counts)


def card_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the card dimension: the earliest record for each card, with its printed number."""
    return dimensions.publish_card_master(
        Lake.scratch(spark), read_input(spark, data_dir, STAGED_CARDS)
    )


def variant_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the price-variant dimension."""
    return dimensions.publish_variant_master(
        Lake.scratch(spark), read_input(spark, data_dir, STAGED_PRICES)
    )


def card_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed pulls into the card dimension and return it with each card's merge outcome."""
    lake = Lake.scratch(spark)
    dimensions.publish_card_master(lake, read_input(spark, data_dir, STAGED_CARDS))
    return dimensions.upsert_card_master(lake, load_catalog_files(spark, data_dir))


def card_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 history of each card's name, rarity, set name and image."""
    staged_cards = read_input(spark, data_dir, STAGED_CARDS)
    return dimensions.publish_attribute_history(Lake.scratch(spark), staged_cards)


def price_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return one run's price history rows, using the date of the latest staged pull."""
    lake = Lake.scratch(spark)
    prices = read_input(spark, data_dir, STAGED_PRICES)
    variants, latest_ingestion_date = run_concurrently(
        spark,
        lambda: dimensions.publish_variant_master(lake, prices),
        lambda: prices.select(F.max("ingestion_date")).first()[0],
    )
    return history.append_run(lake, prices, variants, latest_ingestion_date)


def price_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full price history, using each staged pull's ingestion date as the price date."""
    return history.rebuild_history(
        Lake.scratch(spark), read_input(spark, data_dir, STAGED_PRICES)
    )


def weekly_top_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 200 highest-priced cards for each price date."""
    lake = Lake.scratch(spark)
    return leaderboard.publish_leaderboard(
        lake,
        history=dimensions.with_variant_id(load_quotes(spark, data_dir)),
        variants=dimensions.publish_variant_master(
            lake, read_input(spark, data_dir, STAGED_PRICES)
        ),
        cards=read_input(spark, data_dir, STAGED_CARDS),
    )


def latest_top_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3,000 highest-priced cards for the latest price date, with their attributes."""
    ranked = leaderboard.rank_latest(
        load_quotes(spark, data_dir), read_input(spark, data_dir, STAGED_CARDS)
    )
    cards = load_cards(
        spark, data_dir, "card_name", "set_name", "card_number", "rarity"
    )
    return ranked.join(cards, "card_id")


def leaderboard_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries, exits and rank changes between consecutive leaderboards."""
    return leaderboard.compute_rank_changes(load_leaderboard(spark, data_dir))


def leaderboard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's streaks of consecutive leaderboard appearances."""
    return leaderboard.compute_streaks(load_leaderboard(spark, data_dir))


def catalog_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the landed pulls in a lake seeded with the earlier pulls and return their leaderboards."""
    lake = Lake.scratch(spark)
    store_staged_pulls(lake, data_dir)
    return chain.run_catalog_chain(lake, load_catalog_files(spark, data_dir))


def backfill_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed backfills to already published pulls and return the changed prices and ranks."""
    lake = Lake.scratch(spark)
    files = load_catalog_files(spark, data_dir)
    store_staged_pulls(lake, data_dir)
    backfill.load_full_pulls(lake, files)
    return backfill.apply_backfills(lake, files)
