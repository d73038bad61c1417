"""Definitions of the input tables and the lake's core tables.

Each definition is the single source of truth for a table's schema, ``not null`` constraints, grain
and storage layout. Tables used by only one job are defined next to that job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

from cardlake.errors import SchemaError


@dataclass(frozen=True)
class Table:
    """Definition of a table stored in the lake under ``zone/name``.

    With ``by_load``, multiple writers share a partition. Each supplies a load ID and writes to its
    own subdirectory, so rerunning a load overwrites only that load's rows. Files are sorted by
    ``sort_by`` so that lookups can skip most row groups.
    """

    zone: str
    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    by_load: bool = False
    format: str = "parquet"
    sort_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.ddl.strip():
            raise SchemaError(f"{self.name}: the declaration has no columns")

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]


# Raw zone: inputs from the fetchers, the read service and other upstream systems.

LANDED_FILE_DDL = "file_path string not null, payload string not null, landed_at timestamp_ntz not null"

CATALOG_FILES = Table("raw", "catalog_files", LANDED_FILE_DDL, key=("file_path",))

LISTING_FILES = Table("raw", "listing_files", LANDED_FILE_DDL, key=("file_path",))

CATALOG_FETCHES = Table(
    "raw",
    "catalog_fetches",
    """fetch_id bigint not null, run_id string not null, phase string not null, page_no int not null,
    http_status int, card_count int, total_count int, requested_at timestamp_ntz not null""",
)

SEARCH_PAGES = Table(
    "raw",
    "search_pages",
    """response_id bigint not null, card_id string not null, price_date date not null,
    ingestion_date date not null, page_no int not null, http_status int, total_hits int,
    summaries array<struct<listing_id string, title string, price struct<value string, currency string>>>,
    fetched_at timestamp_ntz not null""",
    key=("response_id",),
)

RAW_LISTINGS = Table(
    "raw",
    "raw_listings",
    """listing_id string, card_id string not null, price_date date not null, ingestion_date date not null,
    title string, price struct<value string, currency string>, item_condition string, condition_id string,
    image struct<image_url string>, thumbnails array<struct<image_url string>>, listing_url string,
    landed_at timestamp_ntz not null""",
)

LOOKUP_REQUESTS = Table(
    "raw",
    "lookup_requests",
    """request_id bigint not null, endpoint string not null, term string, card_id string,
    sort_order string, row_limit int, requested_at timestamp_ntz not null""",
    key=("request_id",),
)

MATCH_REVIEWS = Table(
    "raw",
    "match_reviews",
    """review_id bigint not null, listing_id string not null, card_id string not null, title string,
    is_match boolean, reviewed_at timestamp_ntz not null""",
    key=("review_id",),
)

FX_RATES = Table(
    "raw",
    "fx_rates",
    "currency string not null, rate_date date not null, usd_per_unit double not null",
    key=("currency", "rate_date"),
)

# Staging zone: flattened and typed, but not deduplicated.

# Load IDs used by batch staging of landed files, and a glob matching all streaming load IDs.
FILES_LOAD = "files"
BACKFILL_LOAD = "backfill"
STREAM_LOADS = "stream*"

STAGED_CARDS = Table(
    "staging",
    "staged_cards",
    """card_id string not null, card_name string not null, supertype string not null,
    set_printed_total int not null, number_in_set string not null, rarity string,
    set_id string not null, set_name string not null, set_release_date string,
    image_small_url string, image_large_url string, ingestion_date date not null""",
    partition_by=("ingestion_date",),
    by_load=True,
)

STAGED_PRICES = Table(
    "staging",
    "staged_prices",
    """card_id string not null, price_type string not null, market double not null,
    tcg_update_date string not null, ingestion_date date not null""",
    partition_by=("ingestion_date",),
    by_load=True,
)

_LISTING_DDL = """listing_id string not null, card_id string not null, price_date date not null,
    ingestion_date date not null, title string not null, title_normalized string not null,
    image_url string, thumbnail_url string, price_value {price} not null, currency string not null,
    item_condition string, condition_id int, is_graded boolean not null, grade_value {grade},
    parsed_grade string, listing_url string not null, card_number_match boolean not null,
    set_match boolean not null, title_match_confidence string not null"""

# Seller data is too messy to enforce constraints at ingestion: staging keeps rows with nulls in
# required columns, and only VALIDATED_LISTINGS guarantees those columns are non-null.
STAGED_LISTINGS = Table(
    "staging",
    "staged_listings",
    _LISTING_DDL.format(price="double", grade="int"),
    partition_by=("price_date", "ingestion_date"),
    by_load=True,
)

# Processed zone: dimensions and facts.

VALIDATED_LISTINGS = Table(
    "processed",
    "checked_listings",
    _LISTING_DDL.format(price="decimal(10,2)", grade="decimal(3,1)"),
    partition_by=("price_date", "ingestion_date"),
)

CARD_MASTER = Table(
    "processed",
    "card_master",
    """card_id string not null, card_name string not null, supertype string, rarity string,
    set_id string not null, set_name string not null, number_in_set string not null,
    set_printed_total int, image_small_url string, image_large_url string, release_date string,
    card_number string""",
    key=("card_id",),
    sort_by=("card_id",),
)

VARIANT_MASTER = Table(
    "processed",
    "variant_master",
    "card_price_variant_id bigint not null, card_id string not null, price_type string not null",
    key=("card_id", "price_type"),
)

PRICE_HISTORY = Table(
    "processed",
    "price_history",
    """card_id string not null, card_price_variant_id bigint not null, price_date date not null,
    tcg_update_date string not null, market_price double not null, ingestion_date date not null""",
    key=("card_id", "card_price_variant_id", "price_date"),
    partition_by=("price_date",),
    sort_by=("card_id",),
)

# Analytics zone: tables for the serving layer.

WEEKLY_TOP_CARDS = Table(
    "analytics",
    "weekly_top_cards",
    """price_date date not null, card_id string not null, max_market_price double not null,
    rank int not null, ingestion_date date not null""",
    key=("price_date", "card_id"),
    partition_by=("price_date",),
)

MARKET_SNAPSHOT = Table(
    "analytics",
    "market_snapshot",
    """listing_id string not null, card_id string not null, price_value double, currency string,
    item_condition string, is_graded boolean not null, title_match_confidence string not null,
    title string not null, listing_url string, ingestion_date date not null""",
    partition_by=("ingestion_date",),
    sort_by=("card_id",),
)

MARKET_SUMMARY = Table(
    "analytics",
    "market_summary",
    """card_id string not null, price_date date, listing_count bigint not null, min_price double,
    median_price double, max_price double, graded_listing_count bigint not null,
    ungraded_listing_count bigint not null""",
    key=("card_id",),
    sort_by=("card_id",),
)
