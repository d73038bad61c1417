"""Row limits for serving requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

DEFAULT_LIMIT = 20
MAX_LIMIT = 50


def validate_limit(limit: int) -> None:
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be from 1 to {MAX_LIMIT}, not {limit}")


def filter_endpoint_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    """Return logged requests to ``endpoint`` with a valid limit, filling null limits with the default."""
    endpoint_requests = requests.filter(col("endpoint") == endpoint).fillna(
        {"row_limit": DEFAULT_LIMIT}
    )
    return endpoint_requests.filter(col("row_limit").between(1, MAX_LIMIT))
