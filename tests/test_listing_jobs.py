"""Tests for marketplace job options, failure handling and reruns."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cardlake.errors import DataQualityError, MissingDataError
from cardlake.operators import joins
from cardlake.plans.listings import chain, queries, snapshots, staging, summary
from cardlake.plans.quality.keys import audit_duplicate_keys
from cardlake.plans.quality.listings import enforce_listing_types
from cardlake.plans.quality.queries import listing_contract_check
from cardlake.tables import (
    CARD_MASTER,
    VALIDATED_LISTINGS,
    LISTING_FILES,
    MARKET_SNAPSHOT,
    RAW_LISTINGS,
    STAGED_CARDS,
    STAGED_LISTINGS,
    STAGED_PRICES,
    WEEKLY_TOP_CARDS,
)
from tests.building import (
    card,
    make_date,
    create_table_df,
    make_item_json,
    make_landed_file,
    make_listing,
    make_listing_file,
    write_tables,
)
from tests.comparing import assert_rows
from tests.planning import forbidden_in_plans, get_physical_plan, watching_writes
from tests.stopping import stopped_after_writing


@pytest.fixture
def cards(spark):
    return create_table_df(
        spark,
        CARD_MASTER,
        [card(card_id, card_number="4/102") for card_id in ("c1", "c2")],
    )


@pytest.fixture
def restage(spark, lake, cards):
    return lambda *rows: staging.restage_listings(
        lake, create_table_df(spark, RAW_LISTINGS, rows), cards
    )


@pytest.fixture
def much_listed_card(tmp_path, configure):
    """Write input tables with listings skewed toward one card, and disable automatic broadcast joins."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    listings = [make_listing(f"hot{n}") for n in range(200)]
    listings += [
        make_listing("unpriced", 3, None),
        make_listing("rare", 3, card_id="c2"),
        make_listing("lost", 3, card_id="ghost"),
    ]
    return write_tables(
        tmp_path / "in",
        {RAW_LISTINGS: listings, STAGED_CARDS: map(card, ["c1", "c2", "unsearched"])},
    )


def test_staging_reports_counts_quarantines_bad_files_and_overwrites_partitions(
    spark, lake, cards
):
    # The truncated payloads are synthetic test data.
    files = [
        make_listing_file(
            "c1", 0, [make_item_json("a"), make_item_json("b", "Emberwing proxy")]
        ),
        make_listing_file("c1", 3, [make_item_json("c")]),
        make_listing_file("c2", 3, "{"),
        make_listing_file("ghost", 3, "{"),
        make_landed_file("stray/c1.json", {}),
    ]
    report = staging.stage_listing_files(
        lake, create_table_df(spark, LISTING_FILES, files), cards
    )
    expected_crawls = {(make_date(0), make_date(0)), (make_date(0), make_date(3))}
    assert report == staging.StagingReport(
        expected_crawls, accepted=2, non_card=1, unreadable_files=2
    )
    assert_rows(
        lake.read(staging.UNREADABLE_LISTING_FILES).select("reason"),
        zip(["bad_json", "bad_path"]),
    )

    rerun_files_df = create_table_df(
        spark,
        LISTING_FILES,
        [make_listing_file("c1", day, [make_item_json("z")]) for day in (0, 3)],
    )
    staging.stage_listing_files(lake, rerun_files_df, cards, make_date(0), make_date(3))
    assert_rows(
        lake.read(STAGED_LISTINGS).select("listing_id", "ingestion_date"),
        [("a", make_date(0)), ("z", make_date(3))],
    )
    with pytest.raises(MissingDataError):
        staging.stage_listing_files(
            lake, rerun_files_df, cards, make_date(7), make_date(7)
        )


def test_snapshot_uses_latest_crawl_without_fallback(lake, restage):
    with pytest.raises(MissingDataError):
        snapshots.publish_snapshot(lake)
    restage(
        make_listing("older", 7),
        make_listing("current", 10),
        make_listing("late crawl", 11, price_date=make_date(0)),
    )
    for _ in range(2):
        assert_rows(
            snapshots.publish_snapshot(lake).select("listing_id"), [("current",)]
        )
    restage(make_listing("poor match", 14, title="Emberwing"))
    assert snapshots.publish_snapshot(lake).isEmpty()
    assert lake.partitions(MARKET_SNAPSHOT) == [(make_date(10),)]


def test_restaging_drops_empty_crawl_partition(restage):
    restage(make_listing("a", 0), make_listing("b", 3))
    assert_rows(
        restage(make_listing("b", 3, title="proxy")).select("listing_id"), [("a",)]
    )


def test_listings_are_not_duplicated_across_streaming_and_batch_loads(
    spark, lake, cards, restage
):
    def get_staged_ids():
        return sorted(row.listing_id for row in lake.read(STAGED_LISTINGS).collect())

    first_file, second_file = (
        make_listing_file(card_id, 0, [make_item_json(listing_id)])
        for card_id, listing_id in [("c1", "a"), ("c2", "b")]
    )
    staging.add_listing_files(
        lake, create_table_df(spark, LISTING_FILES, [first_file]), cards, "stream-0"
    )
    staging.stage_listing_files(
        lake, create_table_df(spark, LISTING_FILES, [first_file]), cards
    )
    assert get_staged_ids() == ["a"]
    staging.add_listing_files(
        lake,
        create_table_df(spark, LISTING_FILES, [first_file, second_file]),
        cards,
        "stream-1",
    )
    assert get_staged_ids() == ["a", "b"]
    restage(make_listing("a"), make_listing("b", card_id="c2"))
    assert get_staged_ids() == ["a", "b"]


def test_latest_snapshot_stages_only_latest_crawl(spark, cards):
    rows = [
        make_listing("old", 0),
        make_listing("current", 7),
        make_listing("overtaken", 9, price_date=make_date(0)),
        make_listing(None, 14),
    ]
    written_rows = []
    with watching_writes(lambda df: written_rows.extend(df.collect())):
        latest_df = snapshots.stage_latest_snapshot(
            create_table_df(spark, RAW_LISTINGS, rows), cards, ["listing_id"]
        )
    assert latest_df.collect() == written_rows == [("current",)]


def test_chain_resumes_after_interruptions_and_processes_next_week(
    spark, lake, cards, restage
):
    restage(
        make_listing("a", 0, "1"),
        make_listing("b", 7, "2"),
        make_listing("overtaken", 15, "50", price_date=make_date(7)),
    )
    lake.replace(CARD_MASTER, cards)
    lake.replace_partitions(
        WEEKLY_TOP_CARDS,
        create_table_df(spark, WEEKLY_TOP_CARDS, [{"price_date": make_date(7)}]),
    )
    files_df = create_table_df(
        spark,
        LISTING_FILES,
        [make_listing_file("c1", 7, [make_item_json("c", value="4")] * 2)],
    )
    for table in (STAGED_LISTINGS, MARKET_SNAPSHOT):
        with stopped_after_writing(table):
            chain.run_listing_chain(lake, files_df)
    assert_rows(
        chain.run_listing_chain(lake, files_df),
        [("c1", make_date(7), 5, 1.0, 4.0, 50.0, 0, 5, 2)],
    )

    files_df = create_table_df(
        spark,
        LISTING_FILES,
        [
            make_listing_file(
                "c1", 14, [make_item_json("d", "Emberwing 4/102 PSA 9", "3")]
            )
        ],
    )
    assert_rows(
        chain.run_listing_chain(lake, files_df),
        [("c1", make_date(7), 5, 1.0, 3.0, 4.0, 1, 4, 1)],
    )
    assert_rows(
        summary.publish_summary(lake, latest_only=True),
        [("c1", make_date(7), 1, 3.0, 3.0, 3.0, 1, 0)],
    )


def test_validated_listings_use_decimal_types(lake, restage):
    staged_df = restage(
        make_listing("a", value="1.005", title="psa 9"),
        make_listing(None, value="99999999.995", currency=None),
    )
    rejected_df = enforce_listing_types(lake, staged_df)
    assert_rows(
        rejected_df.select("violations"),
        [(["listing_id_null", "price_value_overflow", "currency_null"],)],
    )
    assert_rows(
        lake.read(VALIDATED_LISTINGS).select("price_value", "grade_value"),
        [(Decimal("1.01"), Decimal("9.0"))],
    )


def test_strict_key_audit_fails_on_duplicate_key(spark):
    cards_df = create_table_df(spark, STAGED_CARDS, [card("c1")])
    prices_df = create_table_df(spark, STAGED_PRICES, [])
    audit_duplicate_keys(
        cards_df,
        prices_df,
        create_table_df(spark, RAW_LISTINGS, [make_listing(None)] * 2),
        strict=True,
    )
    with pytest.raises(DataQualityError, match="raw_listings"):
        audit_duplicate_keys(
            cards_df,
            prices_df,
            create_table_df(spark, RAW_LISTINGS, [make_listing("a")] * 2),
            strict=True,
        )


def test_contract_check_avoids_sort_merge_join(spark, much_listed_card):
    with forbidden_in_plans(["SortMergeJoin"]):
        rejected_df = listing_contract_check(spark, much_listed_card)
    assert_rows(
        rejected_df.select("listing_id", "violations"),
        [("unpriced", ["price_value_null"])],
    )
    assert queries.load_listings(spark, much_listed_card).count() == 202


@pytest.mark.parametrize(("limit", "is_broadcast"), [(200, True), (100, False)])
def test_restage_broadcasts_searched_cards_within_size_limit(
    spark, much_listed_card, monkeypatch, limit, is_broadcast
):
    # Each card takes 87 bytes, so the two searched cards fit within 200 bytes but all three would not.
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    plans = []
    with watching_writes(lambda df: plans.append(get_physical_plan(df))):
        staged_df = queries.listing_restage(spark, much_listed_card)
    (plan,) = plans
    assert ("BroadcastHashJoin" in plan) == is_broadcast and "SortMergeJoin" not in plan
    assert_rows(staged_df.groupBy("card_id").count(), [("c1", 201), ("c2", 1)])


def test_large_single_partition_crawl_is_repartitioned_on_write(
    spark, lake, cards, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    monkeypatch.setattr(staging, "LISTINGS_PER_PART", 20)
    staging.restage_listings(
        lake,
        create_table_df(
            spark, RAW_LISTINGS, [make_listing(str(n)) for n in range(400)]
        ).coalesce(1),
        cards,
    )
    rows_per_file_df = (
        spark.read.parquet(lake.path(STAGED_LISTINGS))
        .groupBy("_metadata.file_path")
        .count()
    )
    assert max(row_count for _, row_count in rows_per_file_df.collect()) < 200
    assert_rows(
        snapshots.publish_snapshot(lake).select("listing_id"),
        [(str(n),) for n in range(400)],
    )
