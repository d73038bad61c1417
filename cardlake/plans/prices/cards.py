"""Price views for a card's page: latest prices, prices pivoted by variant, and suspect prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, min_by, struct, when

from cardlake.functions.parsing import parse_slash_date
from cardlake.operators.calendar import latest_date
from cardlake.operators.ranking import first_per_key
from cardlake.plans.catalog.dimensions import with_variant_id
from cardlake.plans.catalog.history import VARIANT_KEYS

# Maps each common price type to its pivot column name.
PRICE_TYPE_COLUMNS = {
    "normal": "normal_price",
    "holofoil": "holofoil_price",
    "reverseHolofoil": "reverse_holofoil_price",
    "1stEditionHolofoil": "first_edition_holofoil_price",
    "1stEditionNormal": "first_edition_normal_price",
}


def get_latest_prices(quotes: DataFrame) -> DataFrame:
    """Return each card's highest price on its latest date, with its variant and age as of the latest pull."""
    newest_first = [desc("price_date"), desc("market_price")]
    per_variant = with_variant_id(first_per_key(quotes, VARIANT_KEYS, newest_first))
    return first_per_key(
        per_variant, ["card_id"], [*newest_first, "card_price_variant_id"]
    ).select(
        "card_id",
        "price_date",
        "market_price",
        "price_type",
        "card_price_variant_id",
        datediff(latest_date(quotes, "price_date"), "price_date").alias("age_days"),
    )


def pivot_prices_by_type(quotes: DataFrame) -> DataFrame:
    """Pivot prices by type for each card and date, and add the highest-priced type.

    Types not in ``PRICE_TYPE_COLUMNS`` are aggregated into ``other_price``.
    """
    price = col("market_price")
    price_type = col("price_type")
    conditions = {
        name: price_type == type_name for type_name, name in PRICE_TYPE_COLUMNS.items()
    }
    conditions["other_price"] = ~price_type.isin(*PRICE_TYPE_COLUMNS)
    return quotes.groupBy("card_id", "price_date").agg(
        *(
            F.max(when(condition, price)).alias(name)
            for name, condition in conditions.items()
        ),
        min_by(price_type, struct(-price, price_type)).alias("best_price_type"),
    )


def find_suspect_prices(quotes: DataFrame, max_age_days: int = 14) -> DataFrame:
    """Find ingested prices whose update date is ``unreadable``, in the ``future``, or ``stale``."""
    age = datediff("ingestion_date", "updated_on")
    problem = (
        when(age.isNull(), "unreadable")
        .when(age < 0, "future")
        .when(age > max_age_days, "stale")
    )
    variant_prices = quotes.groupBy(*VARIANT_KEYS, "ingestion_date").agg(
        F.max(parse_slash_date(col("tcg_update_date"))).alias("updated_on"),
        F.max("market_price").alias("market_price"),
    )
    return variant_prices.filter(problem.isNotNull()).select(
        *VARIANT_KEYS,
        "ingestion_date",
        "updated_on",
        age.alias("age_days"),
        "market_price",
        problem.alias("problem"),
    )
