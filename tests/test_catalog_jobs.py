"""Tests for catalog job options, failure handling and reruns."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from cardlake.errors import DataQualityError, MissingDataError
from cardlake.functions.dates import utc_today
from cardlake.plans.catalog import (
    backfill,
    chain,
    compaction,
    dimensions,
    history,
    leaderboard,
    queries,
    staging,
)
from cardlake.tables import (
    CARD_MASTER,
    CATALOG_FILES,
    PRICE_HISTORY,
    STAGED_CARDS,
    STAGED_PRICES,
    WEEKLY_TOP_CARDS,
)
from tests.building import (
    card,
    make_catalog_file,
    make_date,
    create_table_df,
    make_card_json,
    make_landed_file,
    price,
)
from tests.comparing import assert_rows
from tests.planning import get_physical_plan, watching_writes
from tests.stopping import stopped_after_writing


@pytest.fixture
def files(spark):
    return lambda *rows: create_table_df(spark, CATALOG_FILES, rows)


@pytest.fixture
def faulty_files(files):
    # The truncated payload is synthetic test data.
    return files(
        make_catalog_file(
            0,
            [
                make_card_json("a"),
                make_card_json("b", set=None),
                make_card_json("c", None),
            ],
        ),
        make_catalog_file(0, '[{"id":', "cut.json"),
        make_catalog_file(7, [make_card_json("a")]),
        make_landed_file("undated.json", []),
    )


def test_invalid_records_are_quarantined_with_reason(lake, faulty_files):
    assert staging.stage_catalog(lake, faulty_files) == staging.StagingReport(
        [make_date(0), make_date(7)], priced_cards=2
    )
    assert_rows(lake.read(STAGED_CARDS).select("card_id"), zip("aac"))
    assert_rows(
        lake.read(staging.CARDS.quarantine).select("reason", "ingestion_date"),
        [
            ("bad_json", make_date(0)),
            ("no_date", None),
            ("set_printed_total_null, set_id_null, set_name_null", make_date(0)),
        ],
    )


def test_strict_staging_fails_before_writing(lake, faulty_files):
    with pytest.raises(DataQualityError):
        staging.stage_catalog(lake, faulty_files, strict=True)
    with pytest.raises(MissingDataError):
        staging.stage_catalog(lake, faulty_files, ingestion_date=make_date(14))
    assert not Path(lake.root).exists()
    assert staging.stage_catalog(
        lake, faulty_files, [staging.CARDS], make_date(7), strict=True
    ).dates == [make_date(7)]


def test_restaging_a_date_overwrites_staged_and_quarantined_rows(
    lake, files, faulty_files
):
    staging.stage_catalog(lake, faulty_files, [staging.CARDS])
    staging.stage_catalog(
        lake, files(make_catalog_file(0, [make_card_json("z")])), [staging.CARDS]
    )
    assert_rows(
        lake.read(STAGED_CARDS).select("card_id", "ingestion_date"),
        [("z", make_date(0)), ("a", make_date(7))],
    )
    assert_rows(lake.read(staging.CARDS.quarantine).select("reason"), [("no_date",)])


def test_upsert_is_order_independent_and_idempotent(spark, lake, files):
    def upsert(*pulls):
        return dimensions.upsert_card_master(lake, files(*pulls)).select(
            "card_id", "rarity", "change_type"
        )

    dimensions.publish_card_master(
        lake,
        create_table_df(spark, STAGED_CARDS, [card("a"), card("b", rarity="Rare")]),
    )
    older_pull = make_catalog_file(
        7, [make_card_json("b", rarity="Common"), make_card_json("c")]
    )
    newer_pull = make_catalog_file(14, [make_card_json("b")])
    assert_rows(upsert(newer_pull), [("a", None, "unchanged"), ("b", None, "updated")])
    assert_rows(
        upsert(older_pull),
        [("a", None, "unchanged"), ("b", None, "unchanged"), ("c", None, "inserted")],
    )
    assert_rows(
        upsert(older_pull, newer_pull).select("change_type"), [("unchanged",)] * 3
    )


def test_price_runs_are_append_only(spark, lake):
    prices_df = create_table_df(
        spark,
        STAGED_PRICES,
        [price("a", 1), price("a", 2, 7), price("b", 3), price("b", 4, 7)],
    )
    variants_df = dimensions.build_variant_master(prices_df)
    history.append_run(
        lake, prices_df, variants_df.filter("card_id = 'a'"), make_date(9)
    )
    result_df = history.append_run(
        lake, prices_df, variants_df, make_date(9), keep="latest"
    )
    assert_rows(result_df.select("card_id", "market_price"), [("a", 1.0), ("b", 4.0)])
    start_date = utc_today()
    assert (
        start_date
        <= history.append_run(lake, prices_df, variants_df).first().price_date
        <= utc_today()
    )


def test_leaderboard_respects_date_and_size(spark, lake):
    rows = [
        price(card_id, market, day)
        for card_id, market in zip("abcd", (5, 5, 9, float("nan")))
        for day in (0, 7)
    ]
    prices_df = create_table_df(spark, STAGED_PRICES, rows)
    cards_df = create_table_df(spark, STAGED_CARDS, map(card, "abcd"))
    history_df = history.rebuild_history(lake, prices_df)
    variants_df = dimensions.publish_variant_master(lake, prices_df)
    leaderboard.publish_leaderboard(lake, history_df, variants_df, cards_df, size=2)
    ranked_df = leaderboard.publish_leaderboard(
        lake,
        history_df,
        variants_df.filter("card_id != 'c'"),
        cards_df,
        make_date(7),
        size=1,
    )
    assert_rows(
        ranked_df.select("price_date", "card_id", "rank"),
        [(make_date(0), "c", 1), (make_date(0), "a", 2), (make_date(7), "a", 1)],
    )
    with pytest.raises(DataQualityError):
        leaderboard.publish_leaderboard(
            lake, history_df, variants_df.union(variants_df), cards_df
        )


def test_chain_resumes_after_failures_and_processes_next_week(spark, lake, files):
    chain.import_staged_pulls(
        lake,
        create_table_df(spark, STAGED_CARDS, [card("a")]),
        create_table_df(spark, STAGED_PRICES, [price("a", 1), price("a", 9, 7)]),
    )
    weekly_files_df = files(
        make_catalog_file(7, [make_card_json("a", 2), make_card_json("b", 3)])
    )
    for table in (STAGED_CARDS, PRICE_HISTORY):
        with stopped_after_writing(table):
            chain.run_catalog_chain(lake, weekly_files_df)
    columns = ("card_id", "rank", "max_market_price", "history_rows")
    assert_rows(
        chain.run_catalog_chain(lake, weekly_files_df).select(*columns),
        [("a", 1, 9.0, 2), ("b", 2, 3.0, 1)],
    )

    next_week_df = chain.run_catalog_chain(
        lake, files(make_catalog_file(14, [make_card_json("b", 4)]))
    )
    assert_rows(next_week_df.select(*columns), [("b", 1, 4.0, 2)])
    assert [
        lake.read(table).count()
        for table in (STAGED_CARDS, STAGED_PRICES, WEEKLY_TOP_CARDS)
    ] == [4, 5, 4]


def test_compaction_writes_one_file_per_small_partition(spark, lake):
    prices_df = create_table_df(
        spark,
        STAGED_PRICES,
        [price("a", 1), price("a", 1), price("a", 2), price("b", 2)],
    ).repartition(4)
    assert_rows(
        compaction.import_and_compact(lake, STAGED_PRICES, prices_df),
        [("staged_prices", make_date(0), 4, 3, 2)],
    )
    assert len(lake.read(STAGED_PRICES).inputFiles()) == 1


def test_in_place_compaction_recovers_lost_partition(spark, lake):
    for load in ("one", "two"):
        lake.replace_partitions(
            STAGED_PRICES,
            create_table_df(spark, STAGED_PRICES, [price("a", 1)] * 2),
            load,
        )
    with stopped_after_writing(STAGED_PRICES):
        compaction.compact_in_place(lake, STAGED_PRICES)
    lake.replace_partitions(
        STAGED_PRICES,
        create_table_df(spark, STAGED_PRICES, []),
        "one",
        covering=[(make_date(0),)],
    )
    compaction.compact_in_place(lake, STAGED_PRICES)
    assert_rows(
        lake.read(STAGED_PRICES, with_load=True).select("card_id", "load"),
        [("a", "one"), ("a", "two")],
    )
    assert not list(Path(lake.root, "pending").rglob("part-*"))


@pytest.mark.parametrize(
    "runs", [["pull", "pull late"], ["pull", "late"], ["late", "pull"]]
)
def test_pull_and_backfill_are_order_independent(lake, files, runs):
    files_by_name = {
        "pull": make_catalog_file(0, [make_card_json("a", 5), make_card_json("b", 7)]),
        "late": make_catalog_file(0, [make_card_json("a", 9)], "a_backfill.json"),
    }
    for run in runs:
        chain.run_catalog_chain(lake, files(*map(files_by_name.get, run.split())))
    assert_rows(
        lake.read(PRICE_HISTORY).select("card_id", "market_price"),
        [("a", 9.0), ("b", 7.0)],
    )
    assert_rows(
        lake.read(WEEKLY_TOP_CARDS).select("card_id", "rank"), [("a", 1), ("b", 2)]
    )


def test_backfill_rewrites_only_affected_partitions(spark, lake, files):
    def list_first_week_files():
        return [
            lake.read(table, [(make_date(0),)]).inputFiles()
            for table in (PRICE_HISTORY, WEEKLY_TOP_CARDS)
        ]

    prices_df = create_table_df(
        spark,
        STAGED_PRICES,
        [price("a", 1), price("a", 1, 7), price("unknown so far", 2, 7)],
    )
    chain.import_staged_pulls(
        lake, create_table_df(spark, STAGED_CARDS, [card("a")]), prices_df
    )
    pull_df = files(
        make_catalog_file(14, [make_card_json("a")]),
        make_catalog_file(14, [make_card_json("unknown so far")], "a_backfill.json"),
    )
    backfill.load_full_pulls(lake, pull_df)
    original_files = list_first_week_files()
    with stopped_after_writing(STAGED_CARDS):
        backfill.apply_backfills(lake, pull_df)
    assert_rows(
        backfill.apply_backfills(lake, pull_df).select("card_id", "new_rank"),
        [("unknown so far", 2)],
    )
    assert_rows(
        lake.read(WEEKLY_TOP_CARDS, [(make_date(7),)]).select("card_id", "rank"),
        [("unknown so far", 1), ("a", 2)],
    )
    assert (
        backfill.apply_backfills(lake, pull_df).isEmpty()
        and list_first_week_files() == original_files
    )


@pytest.mark.parametrize(
    ("keep", "rarity"), [("earliest", None), ("latest", "Rare"), ("merged", "Rare")]
)
def test_chain_selects_cards_by_keep_strategy(lake, files, keep, rarity):
    pulls_df = files(
        make_catalog_file(0, [make_card_json("a")]),
        make_catalog_file(7, [make_card_json("a", rarity="Rare")]),
    )
    chain.run_catalog_chain(lake, pulls_df, keep=keep)
    assert_rows(lake.read(CARD_MASTER).select("rarity"), [(rarity,)])


def test_leaderboard_scans_prices_twice(spark, tiny_tables):
    plans = []
    with watching_writes(lambda df: plans.append(get_physical_plan(df))):
        queries.weekly_top_cards(spark, tiny_tables)
    assert (
        len(re.findall(r"FileScan parquet \[card_id#\d+,price_type", "".join(plans)))
        == 2
    )
