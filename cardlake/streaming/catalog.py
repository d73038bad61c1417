"""Streaming jobs that keep catalogue prices up to date as files and pulls arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from cardlake.operators.execution import cached, spread
from cardlake.operators.ranking import first_per_key
from cardlake.plans.catalog.dimensions import with_variant_id
from cardlake.plans.catalog.files import parse_files
from cardlake.plans.catalog.history import VARIANT_KEYS, to_quotes, quote_priority_order
from cardlake.plans.catalog.staging import PRICES
from cardlake.sources.lake import Lake
from cardlake.streaming.runner import MicroBatch, read_merged, start
from cardlake.tables import PRICE_HISTORY, Table

CURRENT_PRICES = Table(
    "processed",
    "current_prices",
    """card_id string not null, price_type string not null, price_date date not null,
    market_price double not null, previous_date date, previous_price double, peak_price double not null""",
    key=VARIANT_KEYS,
    partition_by=("price_date",),
)


def follow_price_history(
    lake: Lake, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert prices from a stream of catalogue files into the price history, and quarantine invalid records."""

    def deduplicate_quotes(rows: DataFrame) -> DataFrame:
        return first_per_key(rows, PRICE_HISTORY.key, quote_priority_order())

    def process_batch(batch: MicroBatch) -> None:
        with cached(parse_files(spread(batch.rows))) as parsed_df:
            quotes_df = with_variant_id(to_quotes(PRICES.accepted(parsed_df))).select(
                *PRICE_HISTORY.columns
            )
            batch.merge(PRICE_HISTORY, quotes_df, deduplicate_quotes)
            batch.add(PRICES.quarantine, PRICES.refused(parsed_df))

    return start(
        files.select("file_path", "payload"),
        lake,
        "price_history",
        process_batch,
        every,
    )


def follow_current_prices(
    lake: Lake, staged_prices: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each variant's current, previous and peak price from a stream of staged prices."""

    def process_batch(batch: MicroBatch) -> None:
        quotes_df = to_quotes(batch.rows).withColumns(
            {
                "previous_date": lit(None).cast("date"),
                "previous_price": lit(None).cast("double"),
                "peak_price": col("market_price"),
            }
        )
        batch.merge_later(
            CURRENT_PRICES,
            quotes_df.select(*CURRENT_PRICES.columns),
            combine_current_prices,
        )

    return start(
        staged_prices.drop("tcg_update_date"),
        lake,
        "current_prices",
        process_batch,
        every,
    )


def read_current_prices(lake: Lake) -> DataFrame:
    """Read the current prices, with one row per variant."""
    return read_merged(lake, CURRENT_PRICES, combine_current_prices)


def combine_current_prices(rows: DataFrame) -> DataFrame:
    """Aggregate each variant to its two latest dates, the highest price on each, and its overall peak price."""
    previous_point = struct(
        col("previous_date").alias("price_date"),
        col("previous_price").alias("market_price"),
    )
    price_points = inline(array(struct("price_date", "market_price"), previous_point))
    points_newest_first = sort_array(
        collect_list(struct("price_date", "market_price")), asc=False
    )
    return (
        rows.select(*VARIANT_KEYS, "peak_price", price_points)
        .filter(isnotnull("price_date"))
        .groupBy(*VARIANT_KEYS, "price_date")
        .agg(
            F.max("market_price").alias("market_price"),
            F.max("peak_price").alias("peak_price"),
        )
        .groupBy(*VARIANT_KEYS)
        .agg(
            points_newest_first.alias("points"), F.max("peak_price").alias("peak_price")
        )
        .select(
            *VARIANT_KEYS,
            get("points.price_date", 0).alias("price_date"),
            get("points.market_price", 0).alias("market_price"),
            get("points.price_date", 1).alias("previous_date"),
            get("points.market_price", 1).alias("previous_price"),
            "peak_price",
        )
    )
