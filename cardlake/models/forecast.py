"""Forecast a variant's next price from its history.

The forecast starts from the last price, unless that is a spike, and adds a weighted sum of
long-run drift, recent momentum and reversion to the rolling median. The weights are fitted on
price changes pooled across all variants, which helps variants with a short history.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    get,
    isnull,
    lag,
    lead,
    lit,
    log,
    sort_array,
    when,
    zeroifnull,
)

from cardlake.models.scoring import ErrorReport, price_from_log, report_errors
from cardlake.plans.catalog.history import VARIANT_KEYS, variant_prices
from cardlake.sources.lake import Lake
from cardlake.sources.scratch import materialize
from cardlake.tables import Table

PRICE_FORECASTS = Table(
    "analytics",
    "price_forecasts",
    """card_id string not null, price_type string not null, target_date date not null,
    last_price double not null, actual_price double, predicted_price double not null""",
    key=VARIANT_KEYS,
)

FEATURES = ("drift", "momentum", "reversion")

# A single-step log price change above this threshold (about 50%) is treated as a bad quote.
SPIKE_THRESHOLD = 0.4
MOMENTUM_STEPS = 4


def forecast_prices(quotes: DataFrame, target_date: dt.date) -> DataFrame:
    """Return each variant's ``last_price`` before ``target_date`` and its ``predicted_price`` for that date.

    Only positive prices dated before ``target_date`` are used.
    """
    target = lit(target_date).cast("date")
    history = variant_prices(
        quotes.filter((col("market_price") > 0) & (col("price_date") < target))
    )
    features = materialize(_with_features(history.withColumn("target_date", target)))
    weights = _fit_least_squares(
        features.filter(F.abs("next_change") < SPIKE_THRESHOLD)
    )
    predicted_change = sum(
        weight * col(name) for name, weight in zip(FEATURES, weights)
    )
    return features.filter(isnull("next_change")).select(
        *VARIANT_KEYS,
        "target_date",
        col("market_price").alias("last_price"),
        price_from_log(col("level") + predicted_change).alias("predicted_price"),
    )


def backtest_latest_pull(lake: Lake, quotes: DataFrame) -> ErrorReport:
    """Forecast the latest pull from earlier pulls and write the forecasts with the actual prices.

    The report's baseline is a naive forecast that repeats the last price.
    """
    valid_quotes = quotes.filter(col("market_price") > 0)
    target_date = valid_quotes.select(F.max("price_date")).first()[0]
    actuals = variant_prices(valid_quotes.filter(col("price_date") == target_date))
    joined = forecast_prices(valid_quotes, target_date).join(
        actuals, list(VARIANT_KEYS), "left"
    )
    forecasts = joined.withColumnRenamed("market_price", "actual_price").select(
        *PRICE_FORECASTS.columns
    )
    stored = lake.replace(PRICE_FORECASTS, forecasts)
    return report_errors(stored, "actual_price", "predicted_price", "last_price")


def _with_features(history: DataFrame) -> DataFrame:
    """Add point-in-time features and the label ``next_change``: the next log price minus ``level``."""
    window = Window.partitionBy(*VARIANT_KEYS).orderBy("price_date")
    day = col("price_date")
    log_price = log("market_price")
    last_three = (
        coalesce(lag(log_price, offset).over(window), log_price) for offset in range(3)
    )
    log_return = log_price - lag(log_price).over(window)
    with_returns = history.withColumns(
        {
            "typical": get(sort_array(array(*last_three)), 1),
            "daily_step": when(
                F.abs(log_return) < SPIKE_THRESHOLD,
                log_return / datediff(day, lag(day).over(window)),
            ),
            "days_ahead": datediff(
                coalesce(lead(day).over(window), "target_date"), day
            ),
        }
    )
    level = when(
        F.abs(log_price - col("typical")) > SPIKE_THRESHOLD, col("typical")
    ).otherwise(log_price)
    frame_starts = {"drift": Window.unboundedPreceding, "momentum": 1 - MOMENTUM_STEPS}
    return with_returns.select(
        *history.columns,
        level.alias("level"),
        *(
            (
                zeroifnull(avg("daily_step").over(window.rowsBetween(start, 0)))
                * col("days_ahead")
            ).alias(name)
            for name, start in frame_starts.items()
        ),
        (col("typical") - level).alias("reversion"),
        (lead(log_price).over(window) - level).alias("next_change"),
    )


def _fit_least_squares(examples: DataFrame) -> list[float]:
    """Fit least-squares weights in a single pass. Weights the data does not constrain are zero."""
    cross_products = (
        zeroifnull(F.sum(col(left) * col(right)))
        for left in FEATURES
        for right in (*FEATURES, "next_change")
    )
    system = np.reshape(examples.select(*cross_products).first(), (len(FEATURES), -1))
    return np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-9)[0].tolist()
