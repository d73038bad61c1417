"""Date and time arithmetic that doesn't depend on the session's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

MICROS_PER_SECOND = 1_000_000


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return trunc(date, "week")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to microseconds since the Unix epoch."""
    seconds = (timestamp - expr("timestamp_ntz'1970-01-01 00:00:00'")).cast(
        "decimal(20,6)"
    )
    return (seconds * MICROS_PER_SECOND).cast("bigint")
