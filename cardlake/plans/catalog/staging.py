"""Stage landed catalogue files as validated tables of cards and prices."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, lit, struct, to_json

from cardlake.errors import MissingDataError
from cardlake.functions.logic import any_of, matching_labels
from cardlake.operators.execution import cached, run_concurrently
from cardlake.operators.validation import assert_empty, null_rules
from cardlake.plans.catalog.files import (
    filter_files_by_pull,
    flatten_cards,
    flatten_prices,
    load_id_from_path,
    parse_files,
)
from cardlake.sources.lake import LOAD, Lake
from cardlake.tables import (
    BACKFILL_LOAD,
    FILES_LOAD,
    STAGED_CARDS,
    STAGED_PRICES,
    Table,
)

log = logging.getLogger(__name__)

LANDED_LOADS = (FILES_LOAD, BACKFILL_LOAD)


@dataclass(frozen=True)
class Feed:
    """A target staging table and the function that extracts its rows from parsed catalogue files."""

    table: Table
    flatten: Callable[[DataFrame], DataFrame]

    @property
    def quarantine(self) -> Table:
        """The table of rejected files and rows. ``record`` is the row as JSON, or null for a rejected file."""
        ddl = "file_path string not null, reason string not null, record string, ingestion_date date"
        return Table(
            "quarantine",
            self.table.name,
            ddl,
            partition_by=("ingestion_date",),
            by_load=True,
        )

    def accepted(self, parsed: DataFrame) -> DataFrame:
        """Return the rows with no nulls in required columns, each tagged with its ``load``."""
        valid_rows = self.flatten(parsed).filter(
            ~any_of(null_rules(self.table).values())
        )
        return valid_rows.withColumn(LOAD, load_id_from_path()).drop("file_path")

    def refused(self, parsed: DataFrame) -> DataFrame:
        """Return the invalid files and the rows missing required values, each with its rejection reason."""
        rules = null_rules(self.table)
        invalid_files = parsed.filter(~col("status").isin("ok", "ignored"))
        invalid_rows = self.flatten(parsed).filter(any_of(rules.values()))
        return invalid_rows.select(
            "file_path",
            array_join(matching_labels(rules), ", ").alias("reason"),
            to_json(struct(*self.table.columns)).alias("record"),
            "ingestion_date",
        ).union(
            invalid_files.select("file_path", "status", lit(None), "ingestion_date")
        )


CARDS = Feed(STAGED_CARDS, flatten_cards)
PRICES = Feed(STAGED_PRICES, flatten_prices)


@dataclass(frozen=True)
class StagingReport:
    """The dates staged by a run and, if prices were staged, the number of distinct cards with a price."""

    dates: list[dt.date]
    priced_cards: int | None


def stage_catalog(
    lake: Lake,
    files: DataFrame,
    feeds: Sequence[Feed] = (CARDS, PRICES),
    ingestion_date: dt.date | None = None,
    strict: bool = False,
) -> StagingReport:
    """Stage the files for one or all ingestion dates; raise ``MissingDataError`` if there are none.

    Each file is parsed once for all ``feeds``. Invalid files and rows go to the feed's quarantine table;
    with ``strict`` they fail the job before any write. A rerun overwrites only the full pulls and
    backfills present in its input files.
    """
    with cached(parse_files(filter_files_by_pull(files, ingestion_date))) as parsed:
        pulls = (
            parsed.filter(col("status") != "ignored")
            .select("ingestion_date", load_id_from_path())
            .distinct()
        )
        loads = [((day,), load) for day, load in pulls.collect()]
        partitions = {partition for partition, _ in loads}
        if not partitions:
            raise MissingDataError(
                f"no catalogue files for {ingestion_date or 'any date'}"
            )

        outputs = {}
        for feed in feeds:
            outputs[feed.table] = feed.accepted(parsed)
            outputs[feed.quarantine] = feed.refused(parsed).withColumn(
                LOAD, load_id_from_path()
            )
            if strict:
                assert_empty(
                    outputs[feed.quarantine], f"{feed.table.name}: faulty files or rows"
                )
        write = partial(lake.replace_partitions, load=col(LOAD), superseding=loads)
        run_concurrently(
            lake.spark, *(partial(write, table, df) for table, df in outputs.items())
        )

    priced_card_count = None
    if PRICES in feeds:
        priced_card_count = (
            lake.read(STAGED_PRICES, partitions, LANDED_LOADS)
            .select("card_id")
            .distinct()
            .count()
        )
    report = StagingReport(
        sorted(day for (day,) in partitions if day is not None), priced_card_count
    )
    log.info("%s", report)
    return report
