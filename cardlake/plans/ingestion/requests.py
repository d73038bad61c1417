"""Build marketplace search requests. The crawler is responsible for sending them."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, explode, lit, nullif, sequence, when

from cardlake.operators.validation import assert_unique
from cardlake.plans.catalog.leaderboard import read_latest_leaderboard
from cardlake.sources.lake import Lake

# The marketplace's category for single trading cards.
CARD_CATEGORY_ID = "183454"
CARDS_PER_CRAWL = 10


@dataclass(frozen=True)
class PaginationConfig:
    """The crawler's pagination limits for a single search."""

    page_size: int = 50
    max_results: int = 200
    max_pages: int = 10

    def __post_init__(self) -> None:
        if min(self.page_size, self.max_results, self.max_pages) < 1:
            raise ValueError(f"paging limits must be at least 1: {self}")


def plan_searches(
    lake: Lake,
    cards: DataFrame,
    top_n: int = CARDS_PER_CRAWL,
    pagination: PaginationConfig = PaginationConfig(),
) -> DataFrame:
    """Plan one search by name, number and set for each of the ``top_n`` cards on the latest stored leaderboard."""
    assert_unique(cards, ["card_id"], "card dimension")
    top_cards = read_latest_leaderboard(lake, top_n).join(cards, "card_id", "left")
    return top_cards.select(
        "card_id",
        "price_date",
        "rank",
        "max_market_price",
        concat_ws(" ", "card_name", "card_number", "set_name").alias("search_text"),
        *(lit(limit).alias(name) for name, limit in asdict(pagination).items()),
    )


def build_paged_requests(
    cards: DataFrame,
    page_size: int = 50,
    page_count: int = 4,
    category_id: str = CARD_CATEGORY_ID,
) -> DataFrame:
    """Build one request per card and page, searching by name, set and number. Empty if ``page_count`` < 1."""
    optional_terms = (
        nullif(col(name), lit("")) for name in ("set_name", "card_number")
    )
    page_numbers = when(lit(page_count > 0), sequence(lit(0), lit(page_count - 1)))
    searches = cards.select(
        "card_id", concat_ws(" ", "card_name", *optional_terms).alias("search_text")
    )
    return searches.select(
        "card_id", explode(page_numbers).alias("page_no"), "search_text"
    ).withColumns(
        {
            "page_limit": lit(page_size),
            "page_offset": col("page_no") * page_size,
            "category_id": lit(category_id),
        }
    )
