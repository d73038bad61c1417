"""Merge the result pages of each marketplace search using the crawler's pagination stop conditions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    flatten,
    format_string,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from cardlake.functions.parsing import parse_price
from cardlake.operators.ranking import first_per_key
from cardlake.plans.ingestion.pulls import is_successful_fetch
from cardlake.plans.ingestion.requests import PaginationConfig
from cardlake.sources.lake import Lake, get_partitions
from cardlake.tables import RAW_LISTINGS, Table

SEARCH_KEYS = ("card_id", "price_date", "ingestion_date")

# Templates for a search's summary line in the crawl log, with and without valid prices.
PRICED_LINE = "Listings: %d | min: $%.2f | max: $%.2f"
UNPRICED_LINE = "Listings: 0 | no valid prices"

_ITEMS_DDL = "array<struct<itemId string, title string, price struct<value string, currency string>>>"

# One JSON line per search. itemPages holds the source page number of each item.
SEARCH_PAYLOADS = Table(
    "raw",
    "search_payloads",
    f"""card_id string not null, price_date date not null, ingestion_date date not null,
    total_hits int, itemSummaries {_ITEMS_DDL} not null, itemPages array<int> not null""",
    key=SEARCH_KEYS,
    partition_by=("price_date", "ingestion_date"),
    format="json",
)


def merge_pages(
    pages: DataFrame, pagination: PaginationConfig = PaginationConfig()
) -> DataFrame:
    """Merge pages into one row per search, with ``passed``, ``items``, ``item_pages`` and ``total_hits``.

    Only the latest response per page is used. Pages are consumed in order until a partial page or a limit
    is reached; a missing or failed page before that point fails the search, which then has no items.
    Pages beyond the page limit are unreachable and dropped, which bounds the array collected per search.
    """
    latest_responses = first_per_key(
        pages, [*SEARCH_KEYS, "page_no"], [desc("response_id")]
    )
    is_usable = is_successful_fetch() & col("page_no").between(
        0, pagination.max_pages - 1
    )
    page = struct(
        "page_no", "total_hits", coalesce("summaries", array()).alias("entries")
    )
    searches = latest_responses.groupBy(*SEARCH_KEYS).agg(
        sort_array(collect_list(when(is_usable, page))).alias("pages")
    )

    searches_with_state = searches.withColumn(
        "walk", _pagination_state(col("pages"), pagination)
    )
    consumed_pages = F.slice(
        "pages", 1, when(col("walk.ended"), col("walk.page_count")).otherwise(0)
    )
    return searches_with_state.withColumn(
        "taken", F.filter(consumed_pages, lambda page: size(page.entries) > 0)
    ).select(
        *SEARCH_KEYS,
        col("walk.ended").alias("passed"),
        try_element_at("taken.total_hits", lit(-1)).alias("total_hits"),
        flatten("taken.entries").alias("items"),
        flatten(transform("taken", _entry_page_numbers)).alias("item_pages"),
    )


def _pagination_state(pages: Column, pagination: PaginationConfig) -> Column:
    """Count the pages and items consumed from the sorted ``pages`` and flag whether a stop condition was met."""

    def build_state(page_count: Column, item_count: Column, ended: Column) -> Column:
        return struct(
            page_count.alias("page_count"),
            item_count.alias("item_count"),
            ended.alias("ended"),
        )

    def consume_page(acc: Column, page: Column) -> Column:
        page_count = acc.page_count + 1
        item_count = acc.item_count + size(page.entries)
        is_partial_page = size(page.entries) < pagination.page_size
        ended = (
            is_partial_page
            | (item_count >= pagination.max_results)
            | (page_count >= pagination.max_pages)
        )
        is_next_page = ~acc.ended & (page.page_no == acc.page_count)
        return when(is_next_page, build_state(page_count, item_count, ended)).otherwise(
            acc
        )

    return aggregate(pages, build_state(lit(0), lit(0), lit(False)), consume_page)


def _entry_page_numbers(page: Column) -> Column:
    return array_repeat(page.page_no, size(page.entries))


def land_payloads(
    lake: Lake, pages: DataFrame, pagination: PaginationConfig = PaginationConfig()
) -> DataFrame:
    """Write one JSON payload per successful search and return the stored payloads.

    A rerun overwrites the payloads of the crawls it processes.
    """
    successful_searches = merge_pages(pages, pagination).filter("passed")
    payloads = successful_searches.select(
        *SEARCH_KEYS,
        "total_hits",
        col("items").cast(_ITEMS_DDL).alias("itemSummaries"),
        col("item_pages").alias("itemPages"),
    )
    crawls = (
        get_partitions(pages, SEARCH_PAYLOADS) if lake.exists(SEARCH_PAYLOADS) else ()
    )
    lake.replace_partitions(SEARCH_PAYLOADS, payloads, covering=crawls)
    return lake.read(SEARCH_PAYLOADS)


def explode_payload_entries(payloads: DataFrame) -> DataFrame:
    """Explode each payload into one row per item, numbered from 1 in the order collected."""
    return payloads.select(
        *SEARCH_KEYS, "itemPages", posexplode("itemSummaries").alias("index", "item")
    ).select(
        *SEARCH_KEYS,
        (col("index") + 1).alias("seq_no"),
        get("itemPages", "index").alias("page_no"),
        col("item.itemId").alias("listing_id"),
        "item.title",
        col("item.price.value").alias("price_text"),
        "item.price.currency",
    )


def payloads_to_listings(payloads: DataFrame) -> DataFrame:
    """Convert stored payload items to the raw listings schema, filling missing columns with nulls."""
    items = payloads.select(*SEARCH_KEYS, explode("itemSummaries").alias("item"))
    listings = items.select(
        *SEARCH_KEYS, col("item.itemId").alias("listing_id"), "item.title", "item.price"
    )
    missing_fields = (
        field for field in RAW_LISTINGS.schema if field.name not in listings.columns
    )
    return listings.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def report_searches(
    pages: DataFrame, pagination: PaginationConfig = PaginationConfig()
) -> DataFrame:
    """Return the outcome, item count and price range of each search."""
    prices = array_compact(transform("items.price.value", parse_price))
    return (
        merge_pages(pages, pagination)
        .withColumn("prices", prices)
        .select(
            *SEARCH_KEYS,
            "passed",
            size("items").cast("bigint").alias("item_count"),
            size("prices").cast("bigint").alias("priced_count"),
            array_min("prices").alias("min_price"),
            array_max("prices").alias("max_price"),
        )
    )


def format_report_lines(report: DataFrame) -> DataFrame:
    """Format a summary line for each successful search, with its priced item count and price range."""
    priced_line = format_string(PRICED_LINE, "priced_count", "min_price", "max_price")
    line = when(col("priced_count") > 0, priced_line).otherwise(UNPRICED_LINE)
    return report.filter("passed").select(*SEARCH_KEYS, line.alias("line"))


def aggregate_report_totals(report: DataFrame) -> DataFrame:
    """Count the passed and failed searches in each crawl."""
    return report.groupBy("price_date", "ingestion_date").agg(
        count_if("passed").alias("passed_count"),
        count_if(~col("passed")).alias("failed_count"),
    )
