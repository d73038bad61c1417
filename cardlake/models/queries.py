"""Queries that fit the models on a directory of input tables. Any writes go to a scratch lake."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cardlake.models import ask_price, forecast, grade_values, trend_clusters
from cardlake.models.match_classifier import score_titles, train_classifier
from cardlake.plans.asks.queries import daily_asks
from cardlake.plans.catalog.queries import load_quotes
from cardlake.plans.listings.queries import load_match_cards, load_scored_titles
from cardlake.sources.inputs import read_input
from cardlake.sources.lake import Lake
from cardlake.sources.scratch import materialize
from cardlake.tables import MATCH_REVIEWS, RAW_LISTINGS

log = logging.getLogger(__name__)


def grade_adjusted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an ungraded base value per card and a market-wide price factor per grade."""
    return grade_values.fit_grade_values(daily_asks(spark, data_dir))


def match_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and predict the probability that each title matches the searched card."""
    reviews, raw_listings = (
        read_input(spark, data_dir, table) for table in (MATCH_REVIEWS, RAW_LISTINGS)
    )
    model, metrics = train_classifier(
        Lake.scratch(spark), reviews, raw_listings, load_match_cards(spark, data_dir)
    )
    log.info("match classifier on held-out reviews: %s", metrics)
    return score_titles(model, load_scored_titles(spark, data_dir))


def ask_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fair asking price for each listing first seen in the last week, training on earlier data."""
    lake = Lake.scratch(spark)
    asks = materialize(daily_asks(spark, data_dir))
    report = ask_price.backtest_new_listings(lake, asks, load_quotes(spark, data_dir))
    log.info("ask model against the card's median ask: %s", report)
    return lake.read(ask_price.PREDICTED_ASKS)


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's forecast for the latest pull, with its previous and actual prices."""
    lake = Lake.scratch(spark)
    report = forecast.backtest_latest_pull(lake, load_quotes(spark, data_dir))
    log.info("price forecast against repeating the last price: %s", report)
    return lake.read(forecast.PRICE_FORECASTS)


def price_trend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards into four clusters by the shape of their price history."""
    return trend_clusters.cluster_trends(load_quotes(spark, data_dir))
