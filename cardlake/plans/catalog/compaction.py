"""Compact staging tables that have accumulated duplicates and small files from reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from cardlake.plans.catalog.chain import IMPORTED_LOAD
from cardlake.sources.lake import LOAD, Lake
from cardlake.tables import Table


def import_and_compact(lake: Lake, table: Table, source_df: DataFrame) -> DataFrame:
    """Import an external staging table, deduplicated and compacted, and return before/after counts per date.

    ``source_df`` is only read, so an interrupted run loses no data.
    """
    lake.replace_partitions(table, source_df.distinct(), IMPORTED_LOAD)
    counts_before = source_df.groupBy("ingestion_date").agg(
        count("*").alias("rows_before")
    )
    counts_after = (
        lake.read(table, load=IMPORTED_LOAD)
        .groupBy("ingestion_date")
        .agg(
            count("*").alias("rows_after"),
            count_distinct("card_id").alias("card_count"),
        )
    )
    return counts_before.join(counts_after, "ingestion_date").select(
        lit(table.name).alias("table_name"), "*"
    )


def compact_in_place(lake: Lake, table: Table) -> None:
    """Rewrite a staging table in place, deduplicating within each load.

    Duplicates across loads are preserved so that each load can still be replaced independently.
    If interrupted, rerun this before anything else writes to the table.
    """
    with lake.saved_first(
        table, "compaction", lake.read(table, with_load=True).distinct()
    ) as deduplicated:
        lake.replace_partitions(table, deduplicated, col(LOAD))
