"""SQL views over the published tables.

The views are defined in SQL over the table paths, which Spark resolves again on every query. A view
therefore always reflects the latest published data, even if another application wrote it.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, zeroifnull

from cardlake.errors import MissingDataError
from cardlake.operators.calendar import latest_date
from cardlake.operators.execution import run_concurrently
from cardlake.sources import folders
from cardlake.sources.lake import Lake
from cardlake.tables import (
    CARD_MASTER,
    MARKET_SNAPSHOT,
    PRICE_HISTORY,
    WEEKLY_TOP_CARDS,
    Table,
)

PUBLISHED_TABLES = (CARD_MASTER, PRICE_HISTORY, WEEKLY_TOP_CARDS, MARKET_SNAPSHOT)


def register_views(lake: Lake, prefix: str = "") -> None:
    """Create or replace a view named ``prefix`` + table name for each published table. Raise if one is missing."""
    run_concurrently(
        lake.spark,
        *(partial(_register_view, lake, table, prefix) for table in PUBLISHED_TABLES),
    )


def drop_views(spark: SparkSession, prefix: str = "") -> None:
    for table in PUBLISHED_TABLES:
        spark.catalog.dropTempView(prefix + table.name)


def describe_views(spark: SparkSession) -> DataFrame:
    """Return size and freshness statistics for each registered view."""
    view_stats = run_concurrently(
        spark, *(partial(_describe_view, spark, table) for table in PUBLISHED_TABLES)
    )
    return reduce(DataFrame.union, view_stats)


def build_card_overview(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Query the views for each card's history and snapshot row counts, latest price and current rank."""
    cards, history, ranks, snapshots = (
        spark.table(prefix + table.name) for table in PUBLISHED_TABLES
    )
    latest_price = F.max(struct("price_date", "market_price"))["market_price"].alias(
        "latest_market_price"
    )
    prices = history.groupBy("card_id").agg(
        count("*").alias("history_rows"), latest_price
    )
    listing_counts = snapshots.groupBy("card_id").agg(count("*").alias("snapshot_rows"))
    current_ranks = ranks.filter(col("price_date") == latest_date(ranks, "price_date"))
    joined = reduce(
        lambda acc, df: acc.join(df, "card_id", "left"),
        (prices, listing_counts, current_ranks),
        cards,
    )
    counts = (
        zeroifnull(name).alias(name) for name in ("history_rows", "snapshot_rows")
    )
    return joined.select(
        "card_id", "card_name", "card_number", *counts, "latest_market_price", "rank"
    )


def _register_view(lake: Lake, table: Table, prefix: str) -> None:
    if not lake.exists(table):
        raise MissingDataError(f"table {table.name} is missing at {lake.path(table)}")
    path = lake.path(table).replace("`", "``")
    source = f"parquet.`{path}`"
    if table.partition_by:
        _ensure_schema_file(lake, table)
    else:
        latest_version_sql = (
            f"SELECT max(int(value)) FROM text.`{folders.version_records(path)}`"
        )
        source += f" WHERE int({folders.VERSION}) = ({latest_version_sql})"
    columns = ", ".join(
        f"date({name}) AS {name}" if name in table.partition_by else name
        for name in table.columns
    )
    lake.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {prefix}{table.name} AS SELECT {columns} FROM {source}"
    )


def _ensure_schema_file(lake: Lake, table: Table) -> None:
    """Write a zero-row Parquet file for an empty table, since Spark SQL infers the schema from data files."""
    folder = lake.folder_of(table, [dt.date(1970, 1, 1)])
    if not lake.partitions(table) and not folders.exists(lake.spark, folder):
        lake.no_rows(table).drop(*table.partition_by).write.parquet(folder)
        folders.rename(
            lake.spark,
            folders.find_data_file(lake.spark, folder),
            f"{folder}/schema.parquet",
        )


def _describe_view(spark: SparkSession, table: Table) -> DataFrame:
    partition_date = (
        col(table.partition_by[0]) if table.partition_by else lit(None).cast("date")
    )
    return spark.table(table.name).select(
        lit(table.name).alias("view_name"),
        count("*").alias("row_count"),
        count_distinct("card_id").alias("card_count"),
        count_distinct(partition_date).alias("date_count"),
        F.max(partition_date).alias("latest_date"),
    )
