"""Tests that the weekly refresh publishes the same rows without reprocessing history."""

from __future__ import annotations

from cardlake.plans.catalog import leaderboard
from cardlake.plans.listings import chain, snapshots, staging
from cardlake.sources.landed import with_strict_json_value
from cardlake.tables import (
    CARD_MASTER,
    LISTING_FILES,
    MARKET_SNAPSHOT,
    RAW_LISTINGS,
    WEEKLY_TOP_CARDS,
)
from tests.building import (
    card,
    make_date,
    create_table_df,
    make_item_json,
    make_listing,
    make_listing_file,
    create_df,
)
from tests.comparing import assert_rows


def test_only_quotes_that_can_change_a_leaderboard_are_ranked(spark, lake):
    def create_history_df(quotes):
        ddl = "card_id string, card_price_variant_id bigint, market_price double, price_date date, ingestion_date date"
        return create_df(
            spark,
            ddl,
            [
                (
                    card_id,
                    1,
                    float(price),
                    make_date(price_day),
                    make_date(ingestion_day),
                )
                for card_id, price, price_day, ingestion_day in quotes
            ],
        )

    variants_df = create_df(spark, "card_price_variant_id bigint", [(1,)])
    initial_history_df = create_history_df(
        (card_id, price, day, day)
        for card_id, price in (("a", 9), ("b", 8))
        for day in (7, 14, 21)
    )
    cards_df = create_table_df(spark, CARD_MASTER, map(card, "abcd"))
    published_df = leaderboard.publish_leaderboard(
        lake, initial_history_df, variants_df, cards_df, size=2
    )

    older_pull_quotes = [("a", 9, 7, 7), ("b", 8, 7, 7), ("b", 1, 7, 0)]
    price_drop_quotes = [("a", 9, 14, 14), ("b", 2, 14, 14), ("c", 3, 14, 14)]
    quotes_after_removal = [("a", 9, 21, 21), ("d", 1, 21, 21)]
    new_week_quotes = [("d", 1, 28, 28)]
    expected_quotes = [
        *older_pull_quotes,
        *price_drop_quotes,
        *quotes_after_removal,
        *new_week_quotes,
    ]
    current_history_df = create_history_df(
        [*expected_quotes, ("c", 7, 7, 7), ("d", 1, 14, 14)]
    )
    candidates_df = leaderboard.filter_candidate_quotes(
        current_history_df, variants_df, cards_df, published_df, 2
    )
    assert_rows(
        candidates_df,
        [tuple(quote) for quote in create_history_df(expected_quotes).collect()],
    )

    leaderboard.reconcile_leaderboard(
        lake, current_history_df, variants_df, cards_df, 2
    )
    expected_rankings = {(7, 0): "ab", (14, 14): "ac", (21, 21): "ad", (28, 28): "d"}
    assert_rows(
        lake.read(WEEKLY_TOP_CARDS).select(
            "price_date", "ingestion_date", "rank", "card_id"
        ),
        [
            (make_date(price_day), make_date(ingestion_day), *entry)
            for (price_day, ingestion_day), card_ids in expected_rankings.items()
            for entry in enumerate(card_ids, 1)
        ],
    )


def test_single_pass_parse_accepts_only_strictly_valid_json(spark):
    # The invalid payloads are synthetic test data.
    valid_payloads = {'{"id": "a", "more": [1]}': "a", ' {"id": "b", "n": 1}\n': "b"}
    invalid_payloads = [
        "",
        "null",
        "[]",
        "{} x",
        "{},{}",
        '{}],"sealed":[{}',
        "{}]}",
        '{"n": "x"}',
        '{"more": [01]}',
        "{'n': 1}",
    ]
    files_df = create_df(
        spark, "payload string", zip([*valid_payloads, *invalid_payloads])
    )
    parsed_df = with_strict_json_value(
        files_df, "struct<id string, n int>", '{"id":"%s"}'
    )
    assert_rows(
        parsed_df.filter("clean is not null").select("payload", "clean.id"),
        list(valid_payloads.items()),
    )


def test_up_to_date_snapshots_are_not_rewritten(spark, lake):
    cards_df = lake.replace(
        CARD_MASTER,
        create_table_df(spark, CARD_MASTER, [card("c1", card_number="4/102")]),
    )
    lake.replace_partitions(
        WEEKLY_TOP_CARDS,
        create_table_df(spark, WEEKLY_TOP_CARDS, [{"price_date": make_date(7)}]),
    )
    staged_df = staging.restage_listings(
        lake, create_table_df(spark, RAW_LISTINGS, [make_listing("old")]), cards_df
    )
    existing_snapshot_files = set(
        snapshots.publish_snapshot_history(lake, staged_df).inputFiles()
    )
    files_df = create_table_df(
        spark, LISTING_FILES, [make_listing_file("c1", 7, [make_item_json("new")])]
    )
    chain.run_listing_chain(lake, files_df, snapshots_current=True)
    assert existing_snapshot_files < set(lake.read(MARKET_SNAPSHOT).inputFiles())
    assert_rows(lake.read(MARKET_SNAPSHOT).select("listing_id"), [("old",), ("new",)])
