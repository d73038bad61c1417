"""Streaming jobs that track listings across crawls: latest state, spells (active periods) and price drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    date_sub,
    datediff,
    explode,
    flatten,
    get,
    isnotnull,
    isnull,
    lag,
    posexplode,
    size,
    sort_array,
    struct,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from cardlake.functions.dates import epoch_micros
from cardlake.functions.parsing import parse_price
from cardlake.operators.execution import cached
from cardlake.operators.joins import join_dimension
from cardlake.plans.listings.summary import BASE_CURRENCY
from cardlake.sources.lake import Lake, get_partitions
from cardlake.streaming.runner import MicroBatch, read_merged, start
from cardlake.tables import Table

MAX_SPELL_GAP_DAYS = 7
MAX_DROP_RATIO = 0.9

# Rows with a null listing ID share one state row per card, which records when the card was crawled.
LISTING_STATE = Table(
    "processed",
    "listing_state",
    """card_id string not null, listing_id string, seen_on array<date> not null, last_seen date not null,
    last_landed_micros bigint not null, last_price double, last_currency string, last_title string""",
    key=("card_id", "listing_id"),
    partition_by=("last_seen",),
)

LISTING_SPELLS = Table(
    "processed",
    "listing_spells",
    "listing_id string not null, seen_on array<date> not null, last_seen date not null",
    key=("listing_id", "last_seen"),
    partition_by=("last_seen",),
)

LISTING_DAY_PRICES = Table(
    "staging",
    "listing_day_prices",
    "listing_id string not null, ingestion_date date not null, price double not null",
    partition_by=("ingestion_date",),
    by_load=True,
)

LAST_PRICES = Table(
    "processed",
    "listing_last_prices",
    "listing_id string not null, seen_on array<date> not null, ingestion_date date not null, price double not null",
    key=("listing_id",),
    partition_by=("ingestion_date",),
)

PRICE_DROPS = Table(
    "analytics",
    "price_drops",
    """listing_id string not null, ingestion_date date not null, previous_date date not null,
    previous_price double not null, price double not null, price_ratio double not null""",
    key=("listing_id", "ingestion_date"),
    partition_by=("ingestion_date",),
)


def _union_seen_dates() -> Column:
    """Aggregate ``seen_on`` arrays into their sorted union. Unlike a count, this is unaffected by duplicates."""
    return sort_array(array_distinct(flatten(collect_set("seen_on"))))


def follow_listing_state(
    lake: Lake, raw_listings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally merge new crawls into one state row per card and listing."""
    observations_df = raw_listings.select(
        "card_id",
        "listing_id",
        array("ingestion_date").alias("seen_on"),
        col("ingestion_date").alias("last_seen"),
        epoch_micros(col("landed_at")).alias("last_landed_micros"),
        parse_price(col("price.value")).alias("last_price"),
        col("price.currency").alias("last_currency"),
        col("title").alias("last_title"),
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.merge_later(LISTING_STATE, batch.rows, combine_listing_state)

    return start(observations_df, lake, "listing_state", process_batch, every)


def combine_listing_state(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per card and listing, with all dates seen and the values of the latest observation.

    Ties on the latest date are broken by latest landing time, then by lowest price.
    """
    value_cols = ("last_price", "last_currency", "last_title")
    sort_key = struct(
        -unix_date("last_seen"),
        -col("last_landed_micros"),
        *(expr for name in value_cols for expr in (isnull(name), col(name))),
        "last_seen",
        "last_landed_micros",
    )
    merged_df = rows.groupBy(*LISTING_STATE.key).agg(
        _union_seen_dates().alias("seen_on"), F.min(sort_key).alias("last")
    )
    return merged_df.select("*", "last.*").select(*LISTING_STATE.columns)


def read_listing_state(lake: Lake) -> DataFrame:
    """Read each listing's state. A listing is active if it appeared in its card's latest crawl."""
    state_df = read_merged(lake, LISTING_STATE, combine_listing_state)
    latest_crawls_df = state_df.groupBy("card_id").agg(
        F.max("last_seen").alias("last_crawled")
    )
    return join_dimension(
        state_df.filter(isnotnull("listing_id")), latest_crawls_df, ["card_id"]
    ).select(
        "card_id",
        "listing_id",
        array_min("seen_on").alias("first_seen"),
        "last_seen",
        size("seen_on").cast("bigint").alias("days_seen"),
        "last_price",
        "last_currency",
        "last_title",
        (col("last_seen") == col("last_crawled")).alias("is_active"),
    )


def follow_spells(
    lake: Lake, raw_listings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Sessionize each listing's observations into spells, allowing gaps of up to a week."""
    observations_df = raw_listings.filter(isnotnull("listing_id")).select(
        "listing_id",
        array("ingestion_date").alias("seen_on"),
        col("ingestion_date").alias("last_seen"),
    )

    def process_batch(batch: MicroBatch) -> None:
        earliest_date = batch.rows.select(F.min("last_seen")).scalar()
        can_be_extended = col("last_seen") >= date_sub(
            earliest_date, MAX_SPELL_GAP_DAYS
        )
        batch.merge(
            LISTING_SPELLS,
            batch.rows,
            combine_spells,
            on=["listing_id"],
            reach=can_be_extended,
        )

    return start(observations_df, lake, "listing_spells", process_batch, every)


def combine_spells(rows: DataFrame) -> DataFrame:
    """Merge a listing's spells that overlap or are at most a week apart."""
    listing_window = Window.partitionBy("listing_id").orderBy("day")
    seen_dates_df = rows.groupBy("listing_id").agg(_union_seen_dates().alias("days"))
    is_new_spell = datediff("day", get("days", col("index") - 1)) > MAX_SPELL_GAP_DAYS
    return (
        seen_dates_df.select("*", posexplode("days").alias("index", "day"))
        .select(
            "listing_id",
            "day",
            count_if(is_new_spell).over(listing_window).alias("spell_no"),
        )
        .groupBy("listing_id", "spell_no")
        .agg(
            sort_array(collect_list("day")).alias("seen_on"),
            F.max("day").alias("last_seen"),
        )
        .drop("spell_no")
    )


def read_spells(lake: Lake) -> DataFrame:
    """Read each spell's first and last date, number of days seen, and duration in days."""
    first_seen = array_min("seen_on")
    return lake.read_or_empty(LISTING_SPELLS).select(
        "listing_id",
        first_seen.alias("first_seen"),
        "last_seen",
        size("seen_on").cast("bigint").alias("days_seen"),
        datediff("last_seen", first_seen).alias("span_days"),
    )


def follow_price_drops(
    lake: Lake, raw_listings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain an alert for each drop of 10% or more in a listing's USD price between observations.

    An in-order row is compared with the listing's latest price, which is kept as state. For a
    late-arriving row, the listing's history is reread and recomputed from the preceding observation
    onward, which updates or retracts any alerts that the row invalidates.
    """
    prices_df = (
        raw_listings.filter(
            isnotnull("listing_id") & (col("price.currency") == BASE_CURRENCY)
        )
        .select(
            "listing_id",
            "ingestion_date",
            parse_price(col("price.value")).alias("price"),
        )
        .filter(col("price") > 0)
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.add(LISTING_DAY_PRICES, _get_daily_min_prices(batch.rows))
        affected_partitions = batch.lake.partitions(LISTING_DAY_PRICES, batch.load)
        new_prices_df = batch.lake.read(
            LISTING_DAY_PRICES, affected_partitions, batch.load
        )
        if batch.number == 0:
            batch.lake.replace_partitions(
                PRICE_DROPS,
                _get_daily_price_changes(new_prices_df).filter(_is_price_drop()),
            )
        else:
            _recompute_alerts(batch, new_prices_df)
        batch.merge_later(
            LAST_PRICES,
            new_prices_df.withColumn("seen_on", array("ingestion_date")),
            _combine_last_prices,
        )

    return start(prices_df, lake, "price_drops", process_batch, every)


def _recompute_alerts(batch: MicroBatch, new_prices_df: DataFrame) -> None:
    """Recompute the alerts for each listing in ``new_prices_df``, from its earliest new date onward."""
    lake = batch.lake
    ingestion_date = col("ingestion_date")
    since = col("since")
    changed_listings_df = new_prices_df.groupBy("listing_id").agg(
        F.min(ingestion_date).alias("since")
    )
    state_df = read_merged(
        lake,
        LAST_PRICES,
        _combine_last_prices,
        changed_listings_df.select("listing_id"),
    )
    with cached(
        state_df.join(changed_listings_df, "listing_id")
    ) as existing_listings_df:
        late_listings_df = existing_listings_df.filter(since <= ingestion_date)
        lookback_start = coalesce(
            array_max(F.filter("seen_on", lambda seen_date: seen_date < since)), since
        )
        seen_dates_df = late_listings_df.select(
            lookback_start.alias("first_needed"),
            explode("seen_on").alias("ingestion_date"),
        )
        history_df = lake.read(
            LISTING_DAY_PRICES,
            get_partitions(
                seen_dates_df.filter(ingestion_date >= col("first_needed")), PRICE_DROPS
            ),
        )
        existing_prices_df = existing_listings_df.select(*new_prices_df.columns).union(
            history_df.join(late_listings_df, "listing_id", "left_semi")
        )
        price_changes_df = (
            _get_daily_price_changes(new_prices_df.union(existing_prices_df))
            .join(changed_listings_df, "listing_id")
            .filter(ingestion_date >= since)
            .drop("since")
        )
        affected_partitions = get_partitions(price_changes_df, PRICE_DROPS)
        unchanged_alerts_df = lake.read(PRICE_DROPS, affected_partitions).join(
            price_changes_df, list(PRICE_DROPS.key), "left_anti"
        )
        batch.rewrite(
            PRICE_DROPS,
            unchanged_alerts_df.unionByName(price_changes_df.filter(_is_price_drop())),
            affected_partitions,
        )


def _get_daily_price_changes(prices_df: DataFrame) -> DataFrame:
    """Compare each listing's daily minimum price with that of its previous observed date."""
    listing_window = Window.partitionBy("listing_id").orderBy("ingestion_date")
    return (
        _get_daily_min_prices(prices_df)
        .withColumn("previous_date", lag("ingestion_date").over(listing_window))
        .withColumn("previous_price", lag("price").over(listing_window))
        .withColumn("price_ratio", col("price") / col("previous_price"))
    )


def _is_price_drop() -> Column:
    return col("price_ratio") <= MAX_DROP_RATIO


def _combine_last_prices(rows: DataFrame) -> DataFrame:
    latest_price = F.min(
        struct(-unix_date("ingestion_date"), "price", "ingestion_date")
    ).alias("last")
    merged_df = rows.groupBy("listing_id").agg(
        _union_seen_dates().alias("seen_on"), latest_price
    )
    return merged_df.select(
        "listing_id", "seen_on", "last.ingestion_date", "last.price"
    )


def _get_daily_min_prices(prices_df: DataFrame) -> DataFrame:
    return prices_df.groupBy("listing_id", "ingestion_date").agg(
        F.min("price").alias("price")
    )
