"""Decompose asking prices into card and grade effects: ask = card base value x grade factor.

The log-scale least-squares fit is solved in closed form. Given the grade factors, a card's
optimal log base value is a simple mean, so cards can be eliminated from the normal equations.
This leaves one equation per grade. Grades have two digits, so there are at most 100 unknowns.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    exp,
    get,
    isnotnull,
    isnull,
    log,
    sort_array,
    when,
)

from cardlake.functions.titles import grading_bucket
from cardlake.plans.asks.fact import get_latest_asks
from cardlake.sources.scratch import materialize


def fit_grade_values(asks: DataFrame) -> DataFrame:
    """Return the listing count, ``base_value`` and ``grade_factor`` for each card and grade.

    The ungraded factor is fixed at 1, so only cards with an ungraded listing are included.
    """
    grade_stats = materialize(_aggregate_by_card_and_grade(get_latest_asks(asks)))
    log_factor = when(isnull("grade_value"), 0.0)
    for grade, coefficient in _solve_log_factors(grade_stats).items():
        log_factor = log_factor.when(col("grade_value") == grade, coefficient)

    card_window = Window.partitionBy("card_id")
    log_base = F.sum(col("share") * (col("mean_log_ask") - log_factor)).over(
        card_window
    )
    return grade_stats.select(
        "card_id",
        grading_bucket(col("grade_value")).alias("grading_bucket"),
        "listing_count",
        exp(log_base).alias("base_value"),
        exp(log_factor).alias("grade_factor"),
    )


def _aggregate_by_card_and_grade(asks: DataFrame) -> DataFrame:
    """Compute the listing count, mean log ask and share of the card's listings per card and grade."""
    card_window = Window.partitionBy("card_id")
    return (
        asks.groupBy("card_id", "grade_value")
        .agg(count("*").alias("listing_count"), avg(log("ask")).alias("mean_log_ask"))
        .withColumn(
            "share", col("listing_count") / F.sum("listing_count").over(card_window)
        )
        .withColumn("has_ungraded", bool_or(isnull("grade_value")).over(card_window))
        .filter("has_ungraded")
    )


def _solve_log_factors(grade_stats: DataFrame) -> dict[int, float]:
    grades = grade_stats.select(sort_array(collect_set("grade_value"))).first()[0]
    if not grades:
        return {}

    def weighted_deviation(value: Column) -> Column:
        """Subtract the card's mean from ``value`` and weight the result by listing count."""
        card_mean = F.sum(col("share") * value).over(Window.partitionBy("card_id"))
        return col("listing_count") * (value - card_mean)

    indicators = [
        col("grade_value").eqNullSafe(grade).cast("double") for grade in grades
    ]
    terms = array(*map(weighted_deviation, [*indicators, col("mean_log_ask")]))
    equations = (
        grade_stats.select("grade_value", terms.alias("terms"))
        .filter(isnotnull("grade_value"))
        .groupBy("grade_value")
        .agg(*(F.sum(get("terms", index)) for index in range(len(grades) + 1)))
    )
    system = np.array(sorted(equations.collect()))
    return dict(zip(grades, np.linalg.solve(system[:, 1:-1], system[:, -1]).tolist()))
