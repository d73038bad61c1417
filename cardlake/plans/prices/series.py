"""Price time series per variant: change feed, top movers, rolling statistics and forward fill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    size,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from cardlake.operators.calendar import all_dates, with_calendar
from cardlake.operators.ranking import top_k_per_group
from cardlake.plans.catalog.history import VARIANT_KEYS, variant_prices


def _variant_date_window() -> WindowSpec:
    return Window.partitionBy(*VARIANT_KEYS).orderBy("price_date")


def _variant_day_number_window() -> WindowSpec:
    return Window.partitionBy(*VARIANT_KEYS).orderBy("day_number")


def _with_day_number(prices: DataFrame) -> DataFrame:
    return prices.withColumn("day_number", unix_date("price_date"))


def build_change_feed(quotes: DataFrame) -> DataFrame:
    """Return the variant prices added, changed or removed between consecutive price dates."""
    price = col("market_price")
    null_price = lit(None).cast("double")
    in_previous_snapshot = lag("price_date").over(_variant_date_window()) == col(
        "previous_date"
    )
    in_next_snapshot = (
        lead("price_date").over(_variant_date_window()).eqNullSafe(col("next_date"))
    )
    transitions = with_calendar(
        variant_prices(quotes), "price_date", quotes
    ).withColumns(
        {
            "old_price": when(
                in_previous_snapshot, lag(price).over(_variant_date_window())
            ),
            "leaves": ~in_next_snapshot,
        }
    )

    def build_change(
        date_col: str, change_type: str, old: Column, new: Column
    ) -> Column:
        return struct(
            col(date_col).alias("price_date"),
            lit(change_type).alias("change_type"),
            old.alias("old_price"),
            new.alias("new_price"),
        )

    old_price = col("old_price")
    changes = array(
        when(
            old_price.isNull(), build_change("price_date", "added", null_price, price)
        ),
        when(
            old_price != price, build_change("price_date", "changed", old_price, price)
        ),
        when(col("leaves"), build_change("next_date", "removed", price, null_price)),
    )
    return transitions.select(*VARIANT_KEYS, inline(changes)).filter(
        isnotnull("change_type")
    )


def rank_weekly_movers(
    quotes: DataFrame, top_k: int = 50, min_previous_price: float = 1.0
) -> DataFrame:
    """Rank each date's ``top_k`` gainers and losers relative to exactly seven days earlier.

    Variants previously priced below ``min_previous_price`` are excluded, because a one-cent move
    would be a large percentage change.
    """
    ratio = col("price_ratio")
    previous_week_price = F.max("market_price").over(
        _variant_day_number_window().rangeBetween(-7, -7)
    )
    price_changes = (
        _with_day_number(variant_prices(quotes))
        .withColumn("previous_price", previous_week_price)
        .filter(
            (col("market_price") > 0) & (col("previous_price") >= min_previous_price)
        )
        .withColumn("price_ratio", try_divide("market_price", "previous_price"))
        .filter(ratio != 1)
        .withColumn("direction", when(ratio > 1, "up").otherwise("down"))
    )
    order_by = [when(ratio > 1, -ratio).otherwise(ratio), *VARIANT_KEYS]
    return top_k_per_group(
        price_changes, ["price_date", "direction"], order_by, top_k
    ).select(
        "price_date",
        "direction",
        "rank",
        *VARIANT_KEYS,
        "previous_price",
        "market_price",
        "price_ratio",
    )


def compute_rolling_stats(quotes: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute the rolling mean and standard deviation over ``window_days``, and drawdown from the running peak."""
    price = col("market_price")
    peak = col("peak_price")
    rolling_window = _variant_day_number_window().rangeBetween(1 - window_days, 0)
    cumulative_window = _variant_day_number_window().rowsBetween(
        Window.unboundedPreceding, 0
    )
    stats = _with_day_number(variant_prices(quotes)).select(
        *VARIANT_KEYS,
        "price_date",
        price,
        count("*").over(rolling_window).alias("window_count"),
        avg(price).over(rolling_window).alias("mean_price"),
        stddev_samp(price).over(rolling_window).alias("stddev_price"),
        F.max(price).over(cumulative_window).alias("peak_price"),
    )
    return stats.withColumn("drawdown", when(peak > 0, (peak - price) / peak))


def forward_fill_prices(quotes: DataFrame) -> DataFrame:
    """Forward-fill each variant's last positive price across all price dates, starting at its first positive price."""
    observed = variant_prices(quotes.filter(col("market_price") > 0)).select(
        *VARIANT_KEYS,
        "market_price",
        col("price_date").alias("observed_date"),
        lead("price_date").over(_variant_date_window()).alias("next_observed"),
        all_dates(quotes, "price_date").alias("pulls"),
    )
    start = array_position("pulls", col("observed_date"))
    stop = coalesce(array_position("pulls", col("next_observed")), size("pulls") + 1)
    fill_dates = explode(F.slice("pulls", start, stop - start)).alias("price_date")
    return observed.select(
        *VARIANT_KEYS, fill_dates, "market_price", "observed_date"
    ).withColumn("is_filled", col("observed_date") != col("price_date"))
