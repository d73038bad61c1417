"""Estimate a fair asking price as a card's base price times a factor for its grade (or condition, if ungraded).

The base price uses the catalog price as a prior and moves towards the card's own asks as their count grows.
Every effect is estimated with a median, which is robust to the many outlier asks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    isnull,
    lit,
    log,
    median,
    rint,
    when,
    zeroifnull,
)

from cardlake.functions.titles import grade_label
from cardlake.models.scoring import ErrorReport, price_from_log, report_errors
from cardlake.operators.execution import run_concurrently
from cardlake.operators.joins import join_dimension
from cardlake.operators.quantiles import describe_groups
from cardlake.operators.ranking import first_per_key, top_k_per_group
from cardlake.plans.catalog.history import max_card_prices
from cardlake.sources.lake import Lake
from cardlake.sources.scratch import materialize
from cardlake.tables import Table

# A term's kind is 'card', 'quality' (a grade or a condition) or 'unseen_card'.
ASK_MODEL = Table(
    "models",
    "ask_model",
    "kind string not null, name string, log_effect double",
    key=("kind", "name"),
)

PREDICTED_ASKS = Table(
    "analytics",
    "predicted_asks",
    """card_id string not null, listing_id string not null, ingestion_date date not null,
    grade_value int, ask double not null, predicted_ask double not null""",
    key=("card_id", "listing_id"),
)

# Number of asks at which an effect's shrinkage weight reaches 0.5.
SHRINKAGE_ASKS = 5


def train_ask_model(
    lake: Lake,
    asks: DataFrame,
    quotes: DataFrame,
    anchor_snapshots: int = 3,
    resolution: float = 0.01,
) -> DataFrame:
    """Train on ``asks`` and catalog ``quotes``, and overwrite the stored model.

    A card's catalog anchor is the median log price over its last ``anchor_snapshots`` snapshots. Values are
    quantized to steps of ``resolution`` (a fraction of the price) to limit the cardinality of each group.
    """

    def quantized_median(log_value: Column) -> Column:
        return median(rint(log_value / resolution)) * resolution

    examples = asks.select(
        "card_id", _grade_or_condition().alias("quality"), log("ask").alias("log_ask")
    )
    anchors = _compute_catalog_anchors(quotes, anchor_snapshots)
    with_anchors = join_dimension(examples, anchors, ["card_id"], "left")
    log_premium = col("log_ask") - col("anchor")
    quality_effects = with_anchors.groupBy("quality").agg(
        (quantized_median(log_premium) * _shrinkage_weight()).alias("quality_effect")
    )

    # A card without a catalog price is estimated from its asks alone, so no shrinkage is applied.
    median_residual = quantized_median(
        col("log_ask") - zeroifnull("anchor") - zeroifnull("quality_effect")
    )
    correction = median_residual * when(
        count("anchor") > 0, _shrinkage_weight()
    ).otherwise(1.0)
    corrections = (
        join_dimension(with_anchors, quality_effects, ["quality"])
        .groupBy("card_id")
        .agg(correction.alias("by"))
    )
    fallback = describe_groups(
        examples.withColumn("kind", lit("unseen_card")),
        ["kind"],
        "log_ask",
        {"median": 0.5},
    )
    terms = (
        corrections.join(anchors, "card_id", "full")
        .select(lit("card"), "card_id", zeroifnull("anchor") + zeroifnull("by"))
        .union(quality_effects.select(lit("quality"), "quality", "quality_effect"))
        .union(fallback.select("kind", lit(None), "median"))
    )
    return lake.replace(ASK_MODEL, terms.toDF(*ASK_MODEL.columns))


def predict_asks(model: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``predicted_ask`` based on each row's card, grade and condition, with fallbacks for unseen values."""

    def get_terms(kind: str) -> DataFrame:
        return model.filter(col("kind") == kind).select("name", "log_effect")

    df = listings.withColumn("quality", _grade_or_condition())
    df = join_dimension(
        df, get_terms("card").toDF("card_id", "level"), ["card_id"], "left"
    )
    df = join_dimension(
        df, get_terms("quality").toDF("quality", "quality_effect"), ["quality"], "left"
    )
    log_base_price = coalesce(
        "level", get_terms("unseen_card").select(F.max("log_effect")).scalar(), lit(0.0)
    )
    return df.select(
        *listings.columns,
        price_from_log(log_base_price + zeroifnull("quality_effect")).alias(
            "predicted_ask"
        ),
    )


def backtest_new_listings(
    lake: Lake, asks: DataFrame, quotes: DataFrame, holdout_days: int = 7
) -> ErrorReport:
    """Train on all but the last ``holdout_days`` days, and store predictions for listings first seen in the holdout.

    The report's baseline is the card's median ask in the training period, falling back to the global median.
    """
    cutoff: dt.date | None = asks.select(
        date_sub(F.max("ingestion_date"), holdout_days)
    ).first()[0]
    is_train = col("ingestion_date") <= lit(cutoff)
    train_df = asks.filter(is_train)
    model, medians = run_concurrently(
        lake.spark,
        lambda: train_ask_model(lake, train_df, quotes.filter(is_train)),
        lambda: _compute_median_asks(train_df),
    )

    train_listing_ids = train_df.select("listing_id").distinct()
    new_listings = join_dimension(
        asks.filter(~is_train), train_listing_ids, ["listing_id"], "left_anti"
    )
    first_asks = first_per_key(new_listings, PREDICTED_ASKS.key, ["ingestion_date"])
    predictions = lake.replace(
        PREDICTED_ASKS, predict_asks(model, first_asks).select(*PREDICTED_ASKS.columns)
    )

    global_median = (
        medians.filter(isnull("card_id")).select(F.max("median_ask")).scalar()
    )
    baseline = coalesce("median_ask", global_median)
    eval_df = join_dimension(predictions, medians, ["card_id"], "left").withColumn(
        "baseline", baseline
    )
    return report_errors(eval_df, "ask", "predicted_ask", "baseline")


def _grade_or_condition() -> Column:
    return coalesce(grade_label(col("grade_value")), "condition_label")


def _shrinkage_weight() -> Column:
    return count("*") / (count("*") + SHRINKAGE_ASKS)


def _compute_catalog_anchors(quotes: DataFrame, n_snapshots: int) -> DataFrame:
    """Compute each card's ``anchor``: the median log price over its last ``n_snapshots`` catalog snapshots."""
    prices = max_card_prices(quotes.filter(col("market_price") > 0))
    recent_prices = top_k_per_group(
        prices, ["card_id"], [desc("price_date")], n_snapshots
    )
    return recent_prices.groupBy("card_id").agg(
        median(log("max_market_price")).alias("anchor")
    )


def _compute_median_asks(asks: DataFrame) -> DataFrame:
    """Compute the exact median ask per card, plus the global median in a row with a null ``card_id``."""
    exploded = asks.select(explode(array("card_id", lit(None))).alias("card_id"), "ask")
    return materialize(
        describe_groups(exploded, ["card_id"], "ask", {"median_ask": 0.5}).select(
            "card_id", "median_ask"
        )
    )
