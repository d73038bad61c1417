"""Log-scale price scoring, which weights a 10% error equally for cheap and expensive cards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, exp, greatest, least, lit, log

_MAX_EXPONENT = 700.0


@dataclass(frozen=True)
class ErrorReport:
    """Mean absolute log errors over rows with an actual price. Errors are None if there are no such rows."""

    rows: int
    model_error: float | None
    baseline_error: float | None


def price_from_log(log_price: Column) -> Column:
    """Convert a log price to a price, clamping the exponent so the result is finite and positive."""
    return exp(greatest(least(log_price, lit(_MAX_EXPONENT)), lit(-_MAX_EXPONENT)))


def report_errors(
    df: DataFrame, actual_col: str, model_col: str, baseline_col: str
) -> ErrorReport:
    errors = (
        avg(F.abs(log(prediction_col) - log(actual_col)))
        for prediction_col in (model_col, baseline_col)
    )
    return ErrorReport(*df.select(count(actual_col), *errors).first())
