"""Track failed pages, backfills and page gaps using the catalogue fetch log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    current_timestamp,
    explode,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from cardlake.operators.joins import join_dimension
from cardlake.operators.sequences import with_preceding_max
from cardlake.sources.lake import Lake
from cardlake.tables import Table

SOURCE_NAME = "catalog_api"
CARDS_PER_PAGE = 50

_MANIFEST_DDL = """run_id string not null, source_name string not null, failed_pages array<int> not null,
    written_at timestamp not null"""

PULL_MANIFESTS = Table(
    "raw", "pull_manifests", _MANIFEST_DDL, key=("run_id",), format="json"
)
OPEN_MANIFESTS = Table(
    "raw", "open_manifests", _MANIFEST_DDL, key=("run_id",), format="json"
)


def is_successful_fetch() -> Column:
    """Check whether a request returned HTTP 200. A null status indicates a network error."""
    return col("http_status").eqNullSafe(200)


def failed_pages(fetches: DataFrame) -> DataFrame:
    """Return the pages that failed every attempt in each run's full pull. Runs with no such pages are omitted."""
    return (
        fetches.filter(col("phase") == "full")
        .groupBy("run_id", "page_no")
        .agg(bool_or(is_successful_fetch()).alias("arrived"))
        .filter(~col("arrived"))
        .groupBy("run_id")
        .agg(sort_array(collect_list("page_no")).alias("failed_pages"))
    )


def write_manifests(lake: Lake, fetches: DataFrame) -> DataFrame:
    """Overwrite the manifests with one JSON record per run that has failed pages."""
    return lake.replace(PULL_MANIFESTS, _to_manifests(failed_pages(fetches)))


def reconcile_manifests(manifests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each manifest's recovered pages, recovered card count and remaining pages after backfill."""
    recovered = (
        fetches.filter((col("phase") == "backfill") & is_successful_fetch())
        .groupBy("run_id", "page_no")
        .agg(F.max(coalesce("card_count", lit(0))).alias("cards"))
    )

    def collect_pages_where(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("page_no"))))

    return (
        manifests.select("run_id", explode("failed_pages").alias("page_no"))
        .join(recovered, ["run_id", "page_no"], "left")
        .groupBy("run_id")
        .agg(
            collect_pages_where(isnotnull("cards")).alias("recovered_pages"),
            collect_pages_where(isnull("cards")).alias("remaining_pages"),
            coalesce(F.sum("cards"), lit(0)).alias("recovered_cards"),
            bool_and(isnotnull("cards")).alias("is_complete"),
        )
    )


def reconcile_backfills(lake: Lake, fetches: DataFrame) -> DataFrame:
    """Reconcile the stored manifests and overwrite the open manifests with the remaining failed pages.

    Fully recovered runs are removed from the open manifests. The pull manifests are not modified, so
    reruns are idempotent.
    """
    reconciled = reconcile_manifests(lake.read(PULL_MANIFESTS), fetches)
    incomplete_runs = reconciled.filter(~col("is_complete")).withColumnRenamed(
        "remaining_pages", "failed_pages"
    )
    lake.replace(OPEN_MANIFESTS, _to_manifests(incomplete_runs))
    return reconciled


def find_page_gaps(fetches: DataFrame, page_size: int = CARDS_PER_PAGE) -> DataFrame:
    """Return the ranges of missing pages per run, with the number of pages never attempted in each.

    The expected page count comes from the run's largest reported catalogue size, falling back to its
    highest page number. Expected pages are never enumerated: gaps are detected between successfully
    fetched pages, with a sentinel success added just after the last expected page.
    """
    last_expected_page = coalesce(
        ceil(F.max("total_count") / page_size), F.max("page_no")
    )
    runs = fetches.groupBy("run_id").agg(last_expected_page.alias("last_expected"))
    attempted_pages = fetches.groupBy("run_id", "page_no").agg(
        bool_or(is_successful_fetch()).alias("arrived")
    )
    page_no = col("page_no")
    in_range_pages = join_dimension(
        attempted_pages,
        runs,
        ["run_id"],
        "left_semi",
        page_no.between(1, col("last_expected")),
    )
    pages = in_range_pages.union(
        runs.select("run_id", col("last_expected") + 1, lit(True))
    )

    fetched_page_no = when(col("arrived"), page_no)
    page_ranges = (
        with_preceding_max(
            pages,
            ["run_id"],
            "page_no",
            fetched_page_no,
            "last_arrival",
            block_size=65_536,
        )
        .groupBy("run_id", (coalesce("last_arrival", lit(0)) + 1).alias("first_page"))
        .agg(
            (F.max(fetched_page_no) - 1).alias("last_page"),
            count_if(~col("arrived")).alias("failed_count"),
        )
    )
    gap_length = col("last_page") - col("first_page") + 1
    return page_ranges.filter(gap_length > 0).select(
        "run_id",
        col("first_page").cast("int"),
        col("last_page").cast("int"),
        (gap_length - col("failed_count")).alias("untried_count"),
    )


def _to_manifests(runs: DataFrame) -> DataFrame:
    return runs.select(
        "run_id",
        lit(SOURCE_NAME).alias("source_name"),
        "failed_pages",
        current_timestamp().alias("written_at"),
    )
