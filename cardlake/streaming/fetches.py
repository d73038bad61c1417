"""Streaming jobs that monitor catalogue pulls: source health metrics and failures recovered by a retry."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    floor,
    isnotnull,
    lit,
    pmod,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cardlake.functions.dates import MICROS_PER_SECOND, epoch_micros
from cardlake.operators.joins import join_dimension
from cardlake.operators.ranking import first_per_key
from cardlake.operators.sequences import with_preceding_max
from cardlake.plans.ingestion.pulls import is_successful_fetch
from cardlake.sources.lake import Lake
from cardlake.streaming.runner import MicroBatch, start
from cardlake.tables import Table

PAGE_KEYS = ("run_id", "page_no")
MAX_WAIT_SECONDS = 3600

FETCH_LOG = Table(
    "staging",
    "fetch_log",
    """fetch_id bigint not null, run_id string not null, page_no int not null, http_status int,
    requested_micros bigint not null, request_month date not null""",
    partition_by=("request_month",),
    by_load=True,
)

# The hourly health job needs its own copy of the log because each table supports only one writer.
COUNTED_FETCHES = replace(FETCH_LOG, name="counted_fetches")

FETCH_RECOVERIES = Table(
    "analytics",
    "fetch_recoveries",
    """fetch_id bigint not null, run_id string not null, page_no int not null, http_status int,
    recovery_fetch_id bigint, wait_seconds double, request_month date not null""",
    key=("request_month", "fetch_id"),
    partition_by=("request_month",),
)

FETCH_HEALTH = Table(
    "analytics",
    "fetch_health",
    """request_date date not null, request_hour int not null, request_count bigint not null,
    failed_count bigint not null, throttled_count bigint not null, request_month date not null""",
    key=("request_month", "request_date", "request_hour"),
    partition_by=("request_month",),
)


def follow_fetch_health(
    lake: Lake, fetches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count total, failed and throttled (HTTP 429) requests per UTC hour.

    Each fetch is counted once, even if it arrives late or is duplicated: the log is persisted, and
    the hours affected by a micro-batch are recomputed from it.
    """

    def with_request_hour(log_df: DataFrame) -> DataFrame:
        epoch_hours = floor(
            col("requested_micros").cast("decimal(19)") / (3600 * MICROS_PER_SECOND)
        ).cast("int")
        request_date = date_from_unix_date(floor(epoch_hours / 24).cast("int"))
        return log_df.withColumns(
            {"request_date": request_date, "request_hour": pmod(epoch_hours, lit(24))}
        )

    def keep_highest_count(df: DataFrame) -> DataFrame:
        return first_per_key(df, FETCH_HEALTH.key, [desc("request_count")])

    def process_batch(batch: MicroBatch) -> None:
        batch.add(COUNTED_FETCHES, batch.rows)
        log_df = batch.lake.read(
            COUNTED_FETCHES, batch.lake.partitions(COUNTED_FETCHES, batch.load)
        )
        affected_hours_df = (
            with_request_hour(batch.rows).select(*FETCH_HEALTH.key).distinct()
        )
        affected_fetches_df = join_dimension(
            with_request_hour(log_df), affected_hours_df, FETCH_HEALTH.key, "left_semi"
        ).distinct()
        counts_df = affected_fetches_df.groupBy(*FETCH_HEALTH.key).agg(
            count("*").alias("request_count"),
            count_if(~is_successful_fetch()).alias("failed_count"),
            count_if(col("http_status") == 429).alias("throttled_count"),
        )
        batch.merge(FETCH_HEALTH, counts_df, keep_highest_count)

    return start(_to_fetch_log(fetches), lake, "fetch_health", process_batch, every)


def follow_fetch_recoveries(
    lake: Lake, fetches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per failed fetch, with its first successful retry within an hour, if any."""

    def keep_earliest_recovery(df: DataFrame) -> DataFrame:
        return first_per_key(
            df,
            FETCH_RECOVERIES.key,
            [asc_nulls_last("wait_seconds"), "recovery_fetch_id"],
        )

    def process_batch(batch: MicroBatch) -> None:
        batch.add(FETCH_LOG, batch.rows)
        # Include adjacent months, since a failure and its recovery may span a month boundary.
        affected_partitions = batch.lake.partitions(FETCH_LOG, batch.load)
        log_df = batch.lake.read(
            FETCH_LOG,
            [
                (month_start,)
                for (month,) in affected_partitions
                for month_start in _surrounding_month_starts(month)
            ],
        )
        affected_fetches_df = join_dimension(
            log_df, batch.rows.select(*PAGE_KEYS).distinct(), PAGE_KEYS, "left_semi"
        )
        batch.merge(
            FETCH_RECOVERIES,
            match_failures_to_recoveries(affected_fetches_df),
            keep_earliest_recovery,
        )

    return start(_to_fetch_log(fetches), lake, "fetch_recoveries", process_batch, every)


def match_failures_to_recoveries(
    log_df: DataFrame, max_wait_seconds: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Match each failed fetch to the next success for the same run and page within ``max_wait_seconds``, if any."""
    # Negate the timestamps so that the next success is the maximum over the preceding rows.
    fetches_df = log_df.withColumn("moment", -col("requested_micros"))
    timestamps_df = fetches_df.groupBy(*PAGE_KEYS, "moment").agg(
        F.min(when(is_successful_fetch(), col("fetch_id"))).alias("id")
    )
    success = when(isnotnull("id"), struct("moment", "id"))
    next_success_df = with_preceding_max(
        timestamps_df,
        PAGE_KEYS,
        "moment",
        success,
        "next",
        block_size=10 * MICROS_PER_SECOND,
    )

    wait_seconds = (col("moment") - col("next.moment")) / MICROS_PER_SECOND
    recoveries_df = next_success_df.filter(wait_seconds <= max_wait_seconds).select(
        *PAGE_KEYS,
        "moment",
        col("next.id").alias("recovery_fetch_id"),
        wait_seconds.alias("wait_seconds"),
    )
    failures_df = fetches_df.filter(~is_successful_fetch()).distinct()
    return join_dimension(
        failures_df, recoveries_df, [*PAGE_KEYS, "moment"], "left"
    ).select(*FETCH_RECOVERIES.columns)


def _to_fetch_log(fetches: DataFrame) -> DataFrame:
    requested_at = col("requested_at")
    time_cols = {
        "requested_micros": epoch_micros(requested_at),
        "request_month": trunc(requested_at.cast("date"), "month"),
    }
    return fetches.withColumns(time_cols).select(*FETCH_LOG.columns)


def _surrounding_month_starts(month: dt.date) -> list[dt.date]:
    """Return the first day of the previous month, of ``month`` itself and of the next month."""
    return [
        (month + dt.timedelta(offset_days)).replace(day=1)
        for offset_days in (-1, 0, 31)
    ]
