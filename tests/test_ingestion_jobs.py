"""Tests for manifests, the raw archive, search requests and page merging."""

from __future__ import annotations

import json
import random
from decimal import Decimal
from pathlib import Path

import pytest

from cardlake.errors import DataQualityError
from cardlake.plans.ingestion import (
    archive,
    crawl,
    export,
    pages,
    pulls,
    queries,
    requests,
)
from cardlake.tables import (
    CARD_MASTER,
    CATALOG_FETCHES,
    CATALOG_FILES,
    SEARCH_PAGES,
    STAGED_LISTINGS,
    WEEKLY_TOP_CARDS,
)
from tests.building import (
    card,
    make_catalog_file,
    make_date,
    make_fetch,
    create_table_df,
    make_search_page,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.stopping import stopped_after_writing


def test_manifests_are_written_reconciled_and_closed(spark, lake):
    pull_fetches = [
        make_fetch(1, 2, 500),
        make_fetch(2, 1, None),
        make_fetch(3, 1, 200, run_id="clean"),
        make_fetch(4, 5, 500, run_id="r2"),
    ]
    pulls.write_manifests(lake, create_table_df(spark, CATALOG_FETCHES, pull_fetches))
    files = Path(lake.path(pulls.PULL_MANIFESTS)).glob("*/part-*.json")
    manifests = {
        r["run_id"]: r
        for file in files
        for r in map(json.loads, file.read_text().splitlines())
    }
    assert manifests.keys() == {"r1", "r2"}
    assert manifests["r1"]["failed_pages"] == [1, 2] and manifests["r1"]["written_at"]

    backfill_fetches = [
        make_fetch(5, 2, 200, phase="backfill"),
        make_fetch(6, 5, 200, phase="backfill", run_id="r2"),
    ]
    for _ in range(2):
        pulls.reconcile_backfills(
            lake, create_table_df(spark, CATALOG_FETCHES, backfill_fetches)
        )
        assert_rows(
            lake.read(pulls.OPEN_MANIFESTS).select("run_id", "failed_pages"),
            [("r1", [1])],
        )


def test_archive_is_lossless_and_idempotent(spark, lake):
    # The malformed payloads are synthetic test data.
    payloads = ["", '[{"cut', "﻿[\r\n\x00é😀 ]\n"]
    files_df = create_table_df(
        spark,
        CATALOG_FILES,
        [
            make_catalog_file(0, payload, f"{n}.json")
            for n, payload in enumerate(payloads)
        ],
    )
    for _ in range(2):
        archive.archive_files(lake, files_df)
    assert_rows(archive.read_archive(lake), files_df)


def test_search_plan_uses_latest_leaderboard(spark, lake):
    ranks = [
        {"price_date": make_date(day), "card_id": c, "rank": r}
        for day, c, r in [(0, "b", 1), (7, "a", 1), (7, "b", 2)]
    ]
    lake.replace_partitions(
        WEEKLY_TOP_CARDS, create_table_df(spark, WEEKLY_TOP_CARDS, ranks)
    )
    cards_df = create_table_df(
        spark, CARD_MASTER, [card("a", card_number="4/102"), card("b")]
    )
    searches_df = requests.plan_searches(lake, cards_df, top_n=1).select(
        "card_id", "search_text"
    )
    assert_rows(searches_df, [("a", "Emberwing 4/102 First Light")])
    with pytest.raises(DataQualityError):
        requests.plan_searches(lake, cards_df.union(cards_df))


def test_paged_requests_respect_parameters(spark):
    cards_df = create_table_df(
        spark, CARD_MASTER, [card("a", set_name="", card_number="4")]
    )
    expected = [
        ("a", page_no, "Emberwing 4", 30, 30 * page_no, "7") for page_no in (0, 1)
    ]
    assert_rows(
        requests.build_paged_requests(
            cards_df, page_size=30, page_count=2, category_id="7"
        ),
        expected,
    )
    assert all(
        requests.build_paged_requests(cards_df, page_count=count).isEmpty()
        for count in (0, -2)
    )


@pytest.mark.parametrize(
    "paging",
    [
        requests.PaginationConfig(3, 10, 10),
        requests.PaginationConfig(3, 100, 2),
        requests.PaginationConfig(4, 2, 5),
    ],
)
def test_page_merge_matches_sequential_pagination(spark, paging):
    rng = random.Random(3)
    sizes = [None, 0, 1, 2, 3, 3, 3, 3, 3, 4, 5]
    statuses = [200] * 12 + [500, None]
    rows = [
        make_search_page(
            n,
            f"c{rng.randrange(200)}",
            rng.randrange(5),
            rng.choice(sizes),
            rng.choice(statuses),
        )
        for n in range(2500)
    ]
    latest_responses = {(row["card_id"], row["page_no"]): row for row in rows}

    def paginate(card_id, page_no=0, listing_ids=(), total_hits=None):
        remaining = paging.max_results - len(listing_ids)
        if remaining <= 0 or page_no == paging.max_pages:
            return card_id, True, listing_ids, total_hits
        response = latest_responses.get((card_id, page_no), {})
        if response.get("http_status") != 200:
            return card_id, False, (), None
        new_ids = [entry["listing_id"] for entry in response["summaries"] or []]
        next_page = (
            paging.max_pages
            if len(new_ids) < min(remaining, paging.page_size)
            else page_no + 1
        )
        return paginate(
            card_id,
            next_page,
            (*listing_ids, *new_ids),
            response["total_hits"] if new_ids else total_hits,
        )

    merged_df = pages.merge_pages(create_table_df(spark, SEARCH_PAGES, rows), paging)
    expected = map(paginate, {row["card_id"] for row in rows})
    assert_rows(
        merged_df.select("card_id", "passed", "items.listing_id", "total_hits"),
        expected,
    )


def test_crawl_stages_listings_from_search_pages(spark, lake):
    special_char_id = "a/b %.json"
    cards_df = create_table_df(
        spark, CARD_MASTER, map(card, [special_char_id, "b", "c"])
    )
    first_day_pages = [
        make_search_page(1, special_char_id, 0, 3),
        make_search_page(2, "b", 0, None),
        make_search_page(3, "c", 0, 1, 500),
        make_search_page(4, "unknown", 0, 2),
    ]
    first_day_pages[0]["summaries"][1:] = [{"title": "Emberwing proxy"}, None]
    responses_df = create_table_df(
        spark,
        SEARCH_PAGES,
        [
            *first_day_pages,
            {**make_search_page(5, "b", 0, 1), "ingestion_date": make_date(2)},
        ],
    )
    with stopped_after_writing(pages.SEARCH_PAYLOADS):
        crawl.run_crawl_chain(lake, responses_df, cards_df)
    assert crawl.run_crawl_chain(lake, responses_df, cards_df) == crawl.CrawlReport(
        4, 1, accepted=3, non_card=1
    )
    staged_df = lake.read(STAGED_LISTINGS).select("card_id", "listing_id")
    assert_rows(
        staged_df, [(special_char_id, "1-0"), (special_char_id, None), ("b", "5-0")]
    )

    all_failed_df = responses_df.withColumn("http_status", responses_df.http_status + 1)
    assert crawl.run_crawl_chain(
        lake, all_failed_df, cards_df, ingestion_date=make_date(1)
    ) == crawl.CrawlReport(0, 4, 0, 0)
    assert_rows(lake.read(STAGED_LISTINGS).select("listing_id"), [("5-0",)])


def test_export_preserves_all_fields_and_overwrites_only_matching_pulls(spark, lake):
    # The cards and the truncated payload are synthetic test data.
    cards = [
        '{"id": "é😀\\n\\"",\r\n "z": null, "A": {"deep": [1, 2.50, 1e2, {"gone": null}]}}',
        '{"id": null, "big": 12345678901234567890123, "small": 0.1}',
        "{}",
    ]
    files = [
        make_catalog_file(0, f"[{cards[2]}]", "b_full.json"),
        make_catalog_file(0, f"[\n{cards[0]},\n{cards[1]}]", "Z_full.json"),
        make_catalog_file(0, "[{", "a_full.json"),
        make_catalog_file(0, [{"id": "late"}], "a_backfill.json"),
    ]
    export.export_cards(lake, create_table_df(spark, CATALOG_FILES, files))
    full_pull_rows = (
        export.read_exported_cards(lake)
        .filter("pull_kind = 'full'")
        .orderBy("seq_no")
        .collect()
    )
    assert [
        json.loads(row.card_json, parse_float=Decimal) for row in full_pull_rows
    ] == [json.loads(text, parse_float=Decimal) for text in cards]
    assert [row.seq_no for row in full_pull_rows] == [1, 2, 3]
    assert [row.field_names for row in full_pull_rows] == [
        ["A", "id", "z"],
        ["big", "id", "small"],
        [],
    ]

    export.export_cards(
        lake,
        create_table_df(
            spark, CATALOG_FILES, [make_catalog_file(0, []), make_catalog_file(7, [{}])]
        ),
        make_date(0),
    )
    assert_rows(
        export.read_exported_cards(lake).select("pull_kind", "seq_no", "card_id"),
        [("backfill", 1, "late")],
    )


def test_export_assigns_sequence_numbers_to_generated_cards(spark, small_tables):
    exported_df = queries.catalog_json_export(spark, small_tables)
    assert_matches_sql(
        exported_df.drop("card_json"), "exported_card_fields", small_tables
    )


def test_search_report_lines_and_totals(spark):
    responses_df = create_table_df(
        spark,
        SEARCH_PAGES,
        [
            make_search_page(1, "a", 0, 3),
            make_search_page(2, "b", 0, None),
            make_search_page(3, "c", 0, 1, 500),
        ],
    )
    report_df = pages.report_searches(responses_df)
    expected_lines = [
        "Listings: 3 | min: $0.50 | max: $2.50",
        "Listings: 0 | no valid prices",
    ]
    assert_rows(
        pages.format_report_lines(report_df).select("line"), zip(expected_lines)
    )
    assert_rows(
        pages.aggregate_report_totals(report_df), [(make_date(0), make_date(1), 2, 1)]
    )
