"""Operators on a table's distinct dates, which stay small (at most one per day) at any table size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    get,
    posexplode,
    sort_array,
)


def latest_date(df: DataFrame, date_col: str) -> Column:
    """Return the latest date in ``df`` as a scalar subquery, or null if ``df`` is empty."""
    return df.select(F.max(date_col)).scalar()


def all_dates(df: DataFrame, date_col: str) -> Column:
    """Return an ascending array of the distinct dates in ``df`` as a scalar subquery."""
    return _date_list(df, date_col).scalar()


def with_calendar(
    df: DataFrame, date_col: str, dates_from: DataFrame | None = None
) -> DataFrame:
    """Add each row's index and adjacent dates among the distinct dates of ``dates_from`` (default: ``df``).

    ``date_no`` is zero-based; ``previous_date`` and ``next_date`` are null at the boundaries.
    """
    dates = _date_list(df if dates_from is None else dates_from, date_col)
    calendar = dates.select(
        "dates", posexplode("dates").alias("date_no", date_col)
    ).select(
        date_col,
        "date_no",
        get("dates", col("date_no") - 1).alias("previous_date"),
        get("dates", col("date_no") + 1).alias("next_date"),
    )
    return df.join(broadcast(calendar), date_col, "left")


def _date_list(df: DataFrame, date_col: str) -> DataFrame:
    return df.select(sort_array(collect_set(date_col)).alias("dates"))
