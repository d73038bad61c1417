"""Find listings on the Pareto frontier of price and grade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit

from cardlake.operators.joins import join_dimension

MARKET_KEYS = ("card_id", "ingestion_date")
OFFER_COLUMNS = (*MARKET_KEYS, "listing_id", "ask", "grade_value")


def find_pareto_optimal_listings(asks: DataFrame) -> DataFrame:
    """Return the non-dominated listings per card and day, with the number of listings each dominates.

    A listing dominates another if it is no worse in price or grade, and strictly better in at least one.
    Ungraded ranks below every grade. Only a grade's lowest ask can be on the frontier, and grades have at
    most two digits, so each listing is compared with a few frontier points, avoiding pairwise comparison.
    """
    offers = asks.select(
        *OFFER_COLUMNS, coalesce("grade_value", lit(-1)).alias("level")
    )
    higher_grades = (
        Window.partitionBy(*MARKET_KEYS)
        .orderBy(desc("best_level"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    frontier = (
        offers.groupBy(*MARKET_KEYS, col("level").alias("best_level"))
        .agg(F.min("ask").alias("best_ask"))
        .withColumn(
            "is_undercut", F.min("best_ask").over(higher_grades) <= col("best_ask")
        )
        .filter(~col("is_undercut").eqNullSafe(True))
    )
    is_weakly_dominated = (col("ask") >= col("best_ask")) & (
        col("level") <= col("best_level")
    )
    is_strictly_worse = (col("ask") > col("best_ask")) | (
        col("level") < col("best_level")
    )
    dominance_counts = (
        join_dimension(offers, frontier, MARKET_KEYS, where=is_weakly_dominated)
        .groupBy(*MARKET_KEYS, "best_level", "best_ask")
        .agg(count_if(is_strictly_worse).alias("beaten_count"))
        .withColumnsRenamed({"best_level": "level", "best_ask": "ask"})
    )
    return join_dimension(
        offers, dominance_counts, [*MARKET_KEYS, "level", "ask"]
    ).drop("level")
