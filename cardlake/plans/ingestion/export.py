"""Export each pull's cards as JSON Lines, preserving all source fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    format_string,
    from_json,
    inline,
    json_object_keys,
    left,
    length,
    posexplode,
    sort_array,
    struct,
    to_json,
    translate,
    when,
    zeroifnull,
)

from cardlake.operators.execution import cached
from cardlake.operators.sequences import with_preceding_sum
from cardlake.plans.catalog.files import (
    filter_files_by_pull,
    validate_files,
    is_backfill,
)
from cardlake.sources.lake import LOAD, Lake
from cardlake.sources.landed import STRICT_JSON
from cardlake.tables import Table

# Line format: {"seq_no": ..., "file_path": ..., "card": {...}}. The load IDs are "full" and "backfill".
CARD_LINES = Table(
    "raw",
    "card_lines",
    "value string not null, ingestion_date date not null",
    partition_by=("ingestion_date",),
    by_load=True,
    format="text",
)


def export_cards(
    lake: Lake, files: DataFrame, ingestion_date: dt.date | None = None
) -> None:
    """Write one line per card in the loadable files for one or all dates, including duplicate and invalid cards.

    Each pull's cards are numbered from 1, ordered by file path and position. A rerun overwrites only
    the full pulls and backfills present in its input files.
    """
    pull_keys = ["ingestion_date", LOAD]
    validated_files = validate_files(
        filter_files_by_pull(files, ingestion_date)
    ).filter(~col("status").isin("ignored", "no_date"))
    cards = from_json("payload", "array<string>", STRICT_JSON).alias("cards")
    pull_kind = when(is_backfill(), "backfill").otherwise("full").alias(LOAD)
    with cached(
        validated_files.select("file_path", "ingestion_date", pull_kind, cards)
    ) as parsed:
        loads = [
            ((day,), load)
            for day, load in parsed.select(*pull_keys).distinct().collect()
        ]
        card_counts = parsed.select(
            *pull_keys, "file_path", zeroifnull(array_size("cards")).alias("count")
        )
        offsets = with_preceding_sum(
            card_counts, pull_keys, "file_path", "count", "offset"
        ).select("file_path", "offset")
        exploded = parsed.join(offsets, "file_path").select(
            "*", posexplode("cards").alias("index", "card")
        )

        metadata_json = to_json(
            struct((col("offset") + col("index") + 1).alias("seq_no"), "file_path")
        )
        line = format_string(
            '%s,"card":%s}',
            left(metadata_json, length(metadata_json) - 1),
            translate("card", "\r\n", ""),
        )
        lake.replace_partitions(
            CARD_LINES,
            exploded.select(line.alias("value"), *pull_keys),
            col(LOAD),
            superseding=loads,
        )


def read_exported_cards(lake: Lake) -> DataFrame:
    """Read each exported card with its pull, sequence number, source file, ID, sorted field names and raw JSON."""
    parsed_line = from_json(
        "value", "seq_no bigint, file_path string, card string", STRICT_JSON
    )
    lines = lake.read(CARD_LINES, lake.partitions(CARD_LINES), with_load=True)
    return lines.select("*", inline(array(parsed_line))).select(
        "ingestion_date",
        col(LOAD).alias("pull_kind"),
        "seq_no",
        "file_path",
        from_json("card", "id string", STRICT_JSON)["id"].alias("card_id"),
        sort_array(json_object_keys("card")).alias("field_names"),
        col("card").alias("card_json"),
    )
