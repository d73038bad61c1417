"""Tests for single lookups and end-to-end CLI runs, from landed files to query results."""

from __future__ import annotations

import json

import pytest

from cardlake import Lake, cli, tables
from cardlake.plans.ingestion import export, pages, pulls
from cardlake.plans.serving import detail, listings, search, views
from cardlake.tables import (
    CARD_MASTER,
    MARKET_SNAPSHOT,
    MARKET_SUMMARY,
    PRICE_HISTORY,
    STAGED_LISTINGS,
)
from tests.building import (
    card,
    make_catalog_file,
    make_date,
    make_fetch,
    create_table_df,
    make_card_json,
    make_item_json,
    write_landed_files,
    make_listing,
    make_listing_file,
    make_search_page,
    write_tables,
)
from tests.comparing import assert_rows


def test_search_cards_matches_patterns_and_validates_arguments(spark):
    names = ["a\\b", "aXb", "MrXMime", "Mr_Mime", "ÉCLAIR"]
    cards_df = create_table_df(
        spark, CARD_MASTER, [card(name, card_name=name) for name in names]
    )

    def search_names(*args, **kwargs):
        return [
            row.card_name
            for row in search.search_cards(cards_df, *args, **kwargs).collect()
        ]

    assert search_names("a\\b") == ["a\\b"]
    assert search_names("r_m") == ["MrXMime", "Mr_Mime"]
    assert search_names("r_m", limit=1) == ["MrXMime"]
    assert search_names("r_m", literal=True) == ["Mr_Mime"]
    assert search_names("é%r") == ["ÉCLAIR"]
    for term, limit in [("a", 20), (None, 20), ("ab", 0), ("ab", 51)]:
        with pytest.raises(ValueError):
            search_names(term, limit)


def test_get_card_listings_sorts_latest_snapshot_and_validates_arguments(spark):
    listing_values = [
        ("a", 3, 1),
        ("a", None, 1),
        ("a", 1, 1),
        ("a", 2, 0),
        ("gone", 2, 0),
    ]
    rows = [
        {"card_id": card_id, "price_value": price, "ingestion_date": make_date(day)}
        for card_id, price, day in listing_values
    ]
    snapshots_df = create_table_df(spark, MARKET_SNAPSHOT, rows)

    def get_prices(*args):
        return [
            row.price
            for row in listings.get_card_listings(snapshots_df, *args).collect()
        ]

    assert get_prices("a") == [1, 3, None]
    assert get_prices("a", "price_desc") == [3, 1, None]
    assert get_prices("a", "price_desc", 1) == [3]
    assert get_prices("gone") == []
    for order, limit in [("PRICE_ASC", 20), ("price_asc", 51)]:
        with pytest.raises(ValueError):
            get_prices("a", order, limit)


def test_card_detail_without_prices_or_listings(spark):
    cards_df = create_table_df(
        spark, CARD_MASTER, [card("a", release_date="2020/1/5"), card("b")]
    )
    details_df = detail.build_card_details(
        cards_df,
        create_table_df(spark, PRICE_HISTORY, []),
        create_table_df(spark, MARKET_SUMMARY, []),
        ["a", "x"],
    )
    ((card_id, record_json),) = detail.to_json_records(details_df).collect()
    record = json.loads(record_json)
    assert (card_id, record.pop("card")["release_date"]) == ("a", "2020-01-05")
    assert record == {"latest_price": None, "price_history": [], "market": None}


def test_views_reflect_data_published_later_by_another_session(spark, lake):
    writer_lake = Lake(spark.newSession(), lake.root)

    def publish_price(day, market_price):
        row = {
            "card_id": "a",
            "price_date": make_date(day),
            "market_price": market_price,
        }
        writer_lake.replace_partitions(
            PRICE_HISTORY, create_table_df(writer_lake.spark, PRICE_HISTORY, [row])
        )

    lake.replace(CARD_MASTER, create_table_df(spark, CARD_MASTER, [card("a")]))
    for table in views.PUBLISHED_TABLES[1:]:
        lake.replace_partitions(table, lake.no_rows(table))
    views.register_views(lake)
    assert (
        spark.table("price_history").isEmpty()
        and lake.latest_partition(PRICE_HISTORY) is None
    )

    expected_prices = {}
    for day, market_price in [(0, 1.0), (7, 2.0), (0, 3.0)]:
        publish_price(day, market_price)
        expected_prices[make_date(day)] = market_price
        assert_rows(
            spark.sql("SELECT price_date, market_price FROM price_history"),
            expected_prices.items(),
        )
    writer_lake.replace(
        CARD_MASTER, create_table_df(writer_lake.spark, CARD_MASTER, [card("b")])
    )
    create_table_df(spark, CARD_MASTER, [card("never published")]).write.parquet(
        f"{lake.path(CARD_MASTER)}/version=00000009"
    )
    assert_rows(spark.sql("SELECT card_id FROM card_master"), [("b",)])


def test_cli_end_to_end(lake, tmp_path, capsys):
    def run_cli(*args):
        cli.main(["--lake", lake.root, *args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    catalog_files = [
        make_catalog_file(
            0, [make_card_json("c1", 5), make_card_json("c2", 7, name="Golem")]
        ),
        make_catalog_file(7, [make_card_json("c1", 6)]),
    ]
    listing_files = [
        make_listing_file("c1", 3, [make_item_json("a", value="4")]),
        make_listing_file("c1", 10, [make_item_json("b", value="8")]),
    ]
    run_cli("run-catalog", write_landed_files(tmp_path / "catalog", catalog_files[:1]))
    run_cli("run-listings", write_landed_files(tmp_path / "market", listing_files[:1]))
    assert [row["card_id"] for row in run_cli("top-cards")] == ["c2", "c1"]
    assert [row["row_count"] for row in run_cli("describe")] == [2, 2, 2, 1]

    run_cli("archive-catalog", write_landed_files(tmp_path / "catalog", catalog_files))
    run_cli(
        "stage-catalog",
        str(tmp_path / "catalog"),
        "--ingestion-date",
        str(make_date(7)),
        "--strict",
    )
    run_cli("publish-dimensions")
    run_cli("append-prices", "--price-date", str(make_date(7)), "--keep", "latest")
    run_cli("publish-leaderboard", "--price-date", str(make_date(7)), "--size", "1")
    run_cli(
        "stage-listings",
        write_landed_files(tmp_path / "market", listing_files),
        "--price-date",
        str(make_date(7)),
    )
    run_cli("publish-snapshot")
    run_cli("publish-summary")

    assert [row["row_count"] for row in run_cli("describe")] == [2, 4, 3, 2]
    assert [row["search_text"] for row in run_cli("plan-searches")] == [
        "Golem 4/102 First Light"
    ]
    assert [row["card_id"] for row in run_cli("search-cards", "EMBER")] == ["c1"]
    assert [row["listing_id"] for row in run_cli("card-listings", "c1")] == ["b"]
    with pytest.raises(SystemExit, match="at least 2"):
        run_cli("search-cards", "x")
    (record,) = run_cli("card-detail", "c1")
    assert record["latest_price"] == {
        "price_date": str(make_date(7)),
        "market_price": 6,
    }
    assert record["market"]["median_price"] == 6


def test_cli_follow_commands_ingest_landed_files_once(spark, lake, tmp_path):
    lake.replace(CARD_MASTER, create_table_df(spark, CARD_MASTER, [card("c1")]))
    landing_dirs = {
        "follow-catalog": write_landed_files(
            tmp_path / "catalog", [make_catalog_file(0, [make_card_json("c1")])]
        ),
        "follow-listings": write_landed_files(
            tmp_path / "market", [make_listing_file("c1", 0, [make_item_json("a")])]
        ),
    }
    for command, landing_dir in 2 * list(landing_dirs.items()):
        cli.main(["--lake", lake.root, command, landing_dir])
    assert [lake.read(table).count() for table in (PRICE_HISTORY, STAGED_LISTINGS)] == [
        1,
        1,
    ]


def test_cli_ingestion_and_maintenance_commands(lake, tmp_path, capsys):
    def run_cli(*args):
        cli.main(["--lake", lake.root, *args])
        return [
            tuple(json.loads(line).values())
            for line in capsys.readouterr().out.splitlines()
        ]

    rows_by_table = {
        tables.CATALOG_FETCHES: [
            make_fetch(1, 1, 500),
            make_fetch(2, 2, 500),
            make_fetch(3, 1, 200, phase="backfill"),
        ],
        tables.SEARCH_PAGES: [make_search_page(1, "c1", 0, 2)],
        tables.RAW_LISTINGS: [make_listing("restaged", 1)],
    }
    input_dir = write_tables(tmp_path / "inputs", rows_by_table)
    catalog_files = [
        make_catalog_file(0, [make_card_json("c1")] * 2),
        make_catalog_file(0, [make_card_json("c1", 8)], "a_backfill.json"),
    ]
    landing_dir = write_landed_files(
        tmp_path / "catalog",
        [*catalog_files, make_catalog_file(7, [make_card_json("c2")])],
    )

    run_cli("write-manifests", input_dir)
    run_cli("settle-manifests", input_dir)
    run_cli("export-catalog", landing_dir, "--ingestion-date", str(make_date(0)))
    run_cli("load-pull", landing_dir, "--ingestion-date", str(make_date(0)))
    assert run_cli("apply-backfill", landing_dir) == [
        (str(make_date(0)), "repriced", 1)
    ]
    run_cli("compact-staging")
    assert run_cli(
        "upsert-cards", landing_dir, "--ingestion-date", str(make_date(7))
    ) == [("inserted", 1), ("unchanged", 1)]
    run_cli("merge-pages", input_dir)
    run_cli("run-crawl", input_dir)
    output_tables = (
        pulls.OPEN_MANIFESTS,
        export.CARD_LINES,
        tables.STAGED_PRICES,
        pages.SEARCH_PAYLOADS,
        STAGED_LISTINGS,
    )
    assert [lake.read(table).count() for table in output_tables] == [1, 3, 2, 1, 2]

    run_cli("restage-listings", input_dir)
    run_cli(
        "run-refresh",
        landing_dir,
        write_landed_files(
            tmp_path / "market", [make_listing_file("c2", 7, [make_item_json("new")])]
        ),
    )
    run_cli("check-tables")
    assert_rows(
        lake.read(MARKET_SNAPSHOT).select("listing_id"), [("restaged",), ("new",)]
    )
