"""Each stream must match the batch SQL over all rows, despite out-of-order input and a mid-batch failure."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardlake import tables
from cardlake.plans.catalog.dimensions import publish_card_master
from cardlake.plans.catalog.staging import PRICES
from cardlake.plans.listings.staging import UNREADABLE_LISTING_FILES
from cardlake.sources.inputs import read_input, stream_input
from cardlake.sources.landed import stream_landing_folder
from cardlake.streaming import catalog, fetches, lifecycle, listings, runner
from tests import awkward_rows
from tests.building import (
    make_catalog_file,
    make_date,
    make_fetch,
    create_table_df,
    make_card_json,
    write_landed_files,
    make_listing,
    make_timestamp,
    price,
    write_rows,
)
from tests.comparing import assert_matches_sql, assert_rows, connect
from tests.stopping import stopped_after_writing


class IncrementalFileSource:
    """An input folder that receives a table's rows file by file."""

    def __init__(self, lake, folder, generated_dir):
        self.lake = lake
        self.folder = str(folder)
        self.generated_dir = generated_dir
        self.files = 0

    def all_rows(self, table):
        generated_rows = pq.read_table(
            f"{self.generated_dir}/{table.name}.parquet"
        ).to_pylist()
        if table == tables.CATALOG_FETCHES:
            generated_rows = [
                {**row, "fetch_id": row["fetch_id"] + 1000} for row in generated_rows
            ]
        return generated_rows + awkward_rows.TABLES[table]

    def deliver(self, table, rows):
        self.files += 1
        write_rows(
            Path(self.folder, f"{table.name}.parquet", f"{self.files}.parquet"),
            table,
            rows,
        )

    def run(self, start_query, table, *args):
        start_query(
            self.lake, stream_input(self.lake.spark, self.folder, table, 1), *args
        ).awaitTermination()

    def run_with_a_stop(self, start_query, table, output_table, *args):
        """Run three shuffled micro-batches, failing the second after it writes ``output_table`` and replaying it."""
        rows = self.all_rows(table)
        random.Random(5).shuffle(rows)
        self.deliver(table, rows[0::3])
        self.run(start_query, table, *args)
        self.deliver(table, rows[1::3])
        with stopped_after_writing(output_table):
            self.run(start_query, table, *args)
        self.deliver(table, rows[2::3])
        self.run(start_query, table, *args)

    def count(self, condition):
        with connect(self.folder) as connection:
            return connection.execute(
                f"SELECT count(*) FROM raw_listings WHERE {condition}"
            ).fetchone()[0]


@pytest.fixture
def feeder(lake, tmp_path, tiny_tables):
    return IncrementalFileSource(lake, tmp_path / "input", tiny_tables)


@pytest.fixture
def compact_every(monkeypatch):
    return lambda num_batches: monkeypatch.setattr(runner, "COMPACT_EVERY", num_batches)


@pytest.fixture
def cards(spark, lake, feeder):
    feeder.deliver(tables.STAGED_CARDS, feeder.all_rows(tables.STAGED_CARDS))
    return publish_card_master(
        lake, read_input(spark, feeder.folder, tables.STAGED_CARDS)
    )


def test_listing_files_are_staged_exactly_once(lake, feeder, cards, compact_every):
    compact_every(2)
    feeder.run_with_a_stop(
        listings.follow_listing_files,
        tables.LISTING_FILES,
        tables.STAGED_LISTINGS,
        cards,
    )
    assert_matches_sql(
        lake.read(tables.STAGED_LISTINGS), "stream_listing_staging", feeder.folder
    )
    assert {load_id for _, load_id in lake.loads(tables.STAGED_LISTINGS)} >= {
        "stream",
        "stream-2",
    }
    quarantined_df = lake.read(UNREADABLE_LISTING_FILES)
    assert 0 < quarantined_df.count() == quarantined_df.distinct().count()


def test_price_history_is_upserted(lake, feeder):
    feeder.run_with_a_stop(
        catalog.follow_price_history, tables.CATALOG_FILES, tables.PRICE_HISTORY
    )
    assert_matches_sql(
        lake.read(tables.PRICE_HISTORY), "stream_price_history", feeder.folder
    )


def test_current_prices_match_batch_sql(lake, feeder, compact_every):
    compact_every(1)
    feeder.run_with_a_stop(
        catalog.follow_current_prices, tables.STAGED_PRICES, catalog.CURRENT_PRICES
    )
    assert_matches_sql(
        catalog.read_current_prices(lake), "stream_current_prices", feeder.folder
    )


def test_sightings_are_emitted_exactly_once(lake, feeder):
    feeder.run_with_a_stop(
        listings.follow_sightings, tables.RAW_LISTINGS, listings.SIGHTINGS
    )
    assert_matches_sql(
        lake.read(listings.SIGHTINGS), "stream_listing_dedup", feeder.folder
    )
    late_row_count = feeder.count(
        "listing_id IS NOT NULL AND landed_at::DATE > ingestion_date + 7"
    )
    assert 0 < late_row_count == lake.read(listings.LATE_SIGHTINGS).count()


def test_weekly_market_does_not_double_count_rows(lake, feeder, cards):
    feeder.run_with_a_stop(
        listings.follow_weekly_market,
        tables.RAW_LISTINGS,
        listings.WEEKLY_MARKET,
        cards,
    )
    assert_matches_sql(
        lake.read(listings.WEEKLY_MARKET), "stream_weekly_market", feeder.folder
    )
    assert (
        0
        < listings.count_late_market_rows(lake)
        <= feeder.count("landed_at::DATE > ingestion_date + 7")
    )


def test_listing_state_matches_batch_sql(lake, feeder):
    deltas_table = runner.get_deltas_table(lifecycle.LISTING_STATE)
    feeder.run_with_a_stop(
        lifecycle.follow_listing_state, tables.RAW_LISTINGS, deltas_table
    )
    assert_matches_sql(
        lifecycle.read_listing_state(lake), "listing_state_merge", feeder.folder
    )


def test_listing_spells_match_batch_sql(lake, feeder):
    feeder.run_with_a_stop(
        lifecycle.follow_spells, tables.RAW_LISTINGS, lifecycle.LISTING_SPELLS
    )
    assert_matches_sql(
        lifecycle.read_spells(lake), "stream_listing_spells", feeder.folder
    )


def test_price_drops_match_batch_sql(lake, feeder):
    feeder.run_with_a_stop(
        lifecycle.follow_price_drops, tables.RAW_LISTINGS, lifecycle.LISTING_DAY_PRICES
    )
    assert_matches_sql(
        lake.read(lifecycle.PRICE_DROPS), "stream_price_drops", feeder.folder
    )


def test_fetch_recoveries_match_batch_sql(lake, feeder):
    feeder.run_with_a_stop(
        fetches.follow_fetch_recoveries, tables.CATALOG_FETCHES, fetches.FETCH_LOG
    )
    recoveries_df = lake.read(fetches.FETCH_RECOVERIES).drop("request_month")
    assert_matches_sql(recoveries_df, "stream_fetch_recovery", feeder.folder)


def test_fetch_health_accumulates_counts_across_batches(lake, feeder):
    feeder.deliver(
        tables.CATALOG_FETCHES, [make_fetch(1, 1, 429, 10), make_fetch(2, 1, 200, 3600)]
    )
    feeder.run(fetches.follow_fetch_health, tables.CATALOG_FETCHES)
    feeder.deliver(
        tables.CATALOG_FETCHES,
        [make_fetch(1, 1, 429, 10), make_fetch(3, 2, None, 3599)],
    )
    with stopped_after_writing(fetches.FETCH_HEALTH):
        feeder.run(fetches.follow_fetch_health, tables.CATALOG_FETCHES)
    feeder.run(fetches.follow_fetch_health, tables.CATALOG_FETCHES)
    assert_rows(
        lake.read(fetches.FETCH_HEALTH).drop("request_month"),
        [(make_date(0), 0, 2, 2, 1), (make_date(0), 1, 1, 0, 0)],
    )


def test_fetch_health_counts_out_of_order_rows(lake, feeder):
    rows = feeder.all_rows(tables.CATALOG_FETCHES)
    for batch_index in range(4):
        feeder.deliver(tables.CATALOG_FETCHES, rows[batch_index::4])
    feeder.run(fetches.follow_fetch_health, tables.CATALOG_FETCHES)
    assert_matches_sql(
        lake.read(fetches.FETCH_HEALTH).drop("request_month"),
        "stream_fetch_health",
        feeder.folder,
    )


@pytest.mark.parametrize(
    ("follow", "table", "row_of_day", "history"),
    [
        (
            lifecycle.follow_listing_state,
            tables.RAW_LISTINGS,
            lambda day: make_listing("a", day),
            [lifecycle.LISTING_STATE],
        ),
        (
            catalog.follow_current_prices,
            tables.STAGED_PRICES,
            lambda day: price("a", 1, day),
            [catalog.CURRENT_PRICES],
        ),
        (
            lifecycle.follow_price_drops,
            tables.RAW_LISTINGS,
            lambda day: make_listing("a", day, str(8 - day)),
            [lifecycle.LISTING_DAY_PRICES, lifecycle.PRICE_DROPS],
        ),
    ],
)
def test_in_order_batch_does_not_read_old_partitions(
    lake, feeder, follow, table, row_of_day, history
):
    feeder.deliver(table, [row_of_day(0), row_of_day(3)])
    feeder.run(follow, table)
    for history_table in history:
        for file_uri in lake.read(history_table).inputFiles():
            Path(file_uri.removeprefix("file://")).write_text(
                "corrupted on purpose, for the test"
            )
    feeder.deliver(table, [row_of_day(7)])
    feeder.run(follow, table)


def test_compaction_merges_deltas_into_base_table(lake, feeder, compact_every):
    compact_every(2)
    for day, market_price in [(0, 1), (21, 9), (14, 3), (28, 4), (7, 2)]:
        feeder.deliver(tables.STAGED_PRICES, [price("a", market_price, day)])
        feeder.run(catalog.follow_current_prices, tables.STAGED_PRICES)
    for current_prices_df in (
        lake.read(catalog.CURRENT_PRICES),
        catalog.read_current_prices(lake),
    ):
        assert_rows(
            current_prices_df,
            [("a", "normal", make_date(28), 4.0, make_date(21), 9.0, 9.0)],
        )


def test_load_compaction_does_not_drop_or_duplicate_rows(lake, feeder, compact_every):
    compact_every(2)
    for batch_index in range(5):
        feeder.deliver(tables.CATALOG_FETCHES, [make_fetch(batch_index, 1, 200)] * 2)
        if batch_index == 4:
            with stopped_after_writing(fetches.COUNTED_FETCHES):
                feeder.run(fetches.follow_fetch_health, tables.CATALOG_FETCHES)
        feeder.run(fetches.follow_fetch_health, tables.CATALOG_FETCHES)
    load_counts_df = (
        lake.read(fetches.COUNTED_FETCHES, with_load=True).groupBy("load").count()
    )
    assert_rows(load_counts_df, [("stream", 8), ("stream-4", 2)])
    assert not list(Path(lake.root, "pending").rglob("part-*"))


def test_late_row_retracts_the_only_alert_of_a_day(lake, feeder):
    for rows, expected_alert_count in [
        ([make_listing("a", 0, "100"), make_listing("a", 7, "89")], 1),
        ([make_listing("a", 3, "95")], 0),
    ]:
        feeder.deliver(tables.RAW_LISTINGS, rows)
        feeder.run(lifecycle.follow_price_drops, tables.RAW_LISTINGS)
        assert lake.read(lifecycle.PRICE_DROPS).count() == expected_alert_count


@pytest.mark.parametrize("order", [1, -1])
def test_fetch_recovery_is_detected_across_month_boundary(lake, feeder, order):
    for row in [
        make_fetch(1, 1, 500, requested_at=make_timestamp(25, 86_399)),
        make_fetch(2, 1, 200, requested_at=make_timestamp(26)),
    ][::order]:
        feeder.deliver(tables.CATALOG_FETCHES, [row])
        feeder.run(fetches.follow_fetch_recoveries, tables.CATALOG_FETCHES)
    assert_rows(
        lake.read(fetches.FETCH_RECOVERIES).select("recovery_fetch_id", "wait_seconds"),
        [(2, 1.0)],
    )


def test_merge_recovers_partition_lost_during_overwrite(spark, lake, feeder):
    feeder.deliver(
        tables.RAW_LISTINGS,
        [make_listing("a", 0), make_listing("a", 14), make_listing("bystander", 14)],
    )
    feeder.run(lifecycle.follow_spells, tables.RAW_LISTINGS)
    feeder.deliver(tables.RAW_LISTINGS, [make_listing("a", 7)])
    with stopped_after_writing(lifecycle.LISTING_SPELLS):
        feeder.run(lifecycle.follow_spells, tables.RAW_LISTINGS)
    lake.replace_partitions(
        lifecycle.LISTING_SPELLS,
        create_table_df(spark, lifecycle.LISTING_SPELLS, []),
        covering=[(make_date(14),)],
    )

    feeder.run(lifecycle.follow_spells, tables.RAW_LISTINGS)
    assert_rows(
        lifecycle.read_spells(lake),
        [
            ("a", make_date(0), make_date(14), 3, 14),
            ("bystander", make_date(14), make_date(14), 1, 0),
        ],
    )


def test_json_files_are_streamed_from_landing_folder(lake, tmp_path):
    # The truncated payload is synthetic test data.
    files = {
        "a.json": [make_card_json("c1", 5)],
        "b.json": "[",
        "void.json": "",
        "_c.json": [make_card_json("c1", 6)],
    }
    for file_index, (name, content) in enumerate(files.items()):
        landing_root = write_landed_files(
            tmp_path / "landing", [make_catalog_file(0, content, name)]
        )
        os.utime(
            f"{landing_root}/cards/{make_date(0)}/{name}", (0, 1e9 - file_index * 1e6)
        )
        catalog.follow_price_history(
            lake, stream_landing_folder(lake, landing_root)
        ).awaitTermination()
    assert_rows(
        lake.read(tables.PRICE_HISTORY).select("card_id", "market_price"), [("c1", 6.0)]
    )
    expected_quarantine_rows = [
        (f"cards/{make_date(0)}/{name}", "bad_json") for name in ("b.json", "void.json")
    ]
    assert_rows(
        lake.read(PRICES.quarantine).select("file_path", "reason"),
        expected_quarantine_rows,
    )
