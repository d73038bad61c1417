"""Archive landed catalogue files, byte for byte, in the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnotnull, length, lit, sha2

from cardlake.functions.parsing import parse_iso_date
from cardlake.functions.paths import is_json_file, segment_from_end
from cardlake.sources.lake import Lake
from cardlake.tables import Table

# Pack files into Parquet to avoid the overhead of storing millions of small files.
RAW_CARD_FILES = Table(
    "raw",
    "cards",
    """file_path string not null, file_name string not null, content binary not null,
    landed_at timestamp_ntz, ingestion_date date not null""",
    key=("file_path",),
    partition_by=("ingestion_date",),
)


def archive_files(lake: Lake, files: DataFrame) -> None:
    """Archive the .json files located directly in a date directory, unparsed and partitioned by that date.

    The raw zone is append-only: files that are already archived are skipped.
    """
    path = col("file_path")
    json_files = files.filter(is_json_file(path)).select(
        path,
        segment_from_end(path, 1).alias("file_name"),
        col("payload").cast("binary").alias("content"),
        "landed_at",
        parse_iso_date(segment_from_end(path, 2)).alias("ingestion_date"),
    )
    lake.append_missing(RAW_CARD_FILES, json_files.filter(isnotnull("ingestion_date")))


def build_archive_inventory(lake: Lake) -> DataFrame:
    """Return each archived file's raw zone path, with the size and SHA-256 checksum of the stored bytes."""
    path_prefix = f"{RAW_CARD_FILES.zone}/{RAW_CARD_FILES.name}/ingestion_date="
    ingestion_date = col("ingestion_date")
    return lake.read(RAW_CARD_FILES).select(
        "file_path",
        ingestion_date,
        concat(
            lit(path_prefix), ingestion_date.cast("string"), lit("/"), "file_name"
        ).alias("target_path"),
        length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("sha256_hex"),
    )


def read_archive(lake: Lake) -> DataFrame:
    """Read the archived files in their landing schema so they can be staged again."""
    payload = col("content").cast("string").alias("payload")
    return lake.read(RAW_CARD_FILES).select("file_path", payload, "landed_at")
