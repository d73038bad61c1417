"""Edge-case data for every input table. All data, including the malformed files, is synthetic."""

from __future__ import annotations

from cardlake import tables
from tests.building import (
    card,
    make_catalog_file,
    make_date,
    make_fetch,
    make_card_json,
    make_item_json,
    make_landed_file,
    make_listing,
    make_listing_file,
    make_timestamp,
    make_search_page,
    price,
)

CARDS = [
    *(
        card("c1", day, rarity="Rare", set_release_date="2020/1/5")
        for day in (0, 0, 7, 21)
    ),
    card("c1", 0, rarity=None),
    card("c1", 14, rarity="Common"),
    card(
        "c2",
        7,
        card_name="Flâmbé-EX δ",
        set_printed_total=None,
        set_release_date="2020/02/30",
    ),
    card("c2", 7, card_name="Flâmbé-EX δ", set_printed_total=9),
    card(
        "c3",
        card_name="V",
        set_name="",
        set_id="s2",
        number_in_set="1",
        set_printed_total=1,
        rarity="unknown",
    ),
    card("c4", card_name="", number_in_set="", set_printed_total=None, set_id="s2"),
    card("c5", card_name="a\\b 100% _x_ (😀)\nnext", set_id="s3", set_name="!!!"),
    card("c6", card_name="Moss Golem gold foil", number_in_set="7"),
    card("c7", card_name="Moss Golem VMAX", number_in_set="7"),
    card("C1", card_name="Ｚ"),
    card("", card_name="😀😀"),
    *(card(f"twin{n:03}", card_name=f"Twin {n % 2}", set_id="s4") for n in range(220)),
    *(card(f"kin{n:02}", card_name=f"Kin {n}", set_id="s4") for n in range(60)),
]

PRICES = [
    *(
        price("c1", market, day)
        for market, day in [
            (20, 0),
            (20, 0),
            (19, 0),
            (20, 7),
            (0, 14),
            (25, 28),
            (12, 35),
        ]
    ),
    price("c1", 20, 0, updated="2025/1/6"),
    price("c1", 12, 35, "holofoil", "2025/03/01"),
    price("c1", 12, 35, "Normal", "unknown"),
    *(price("c2", 0.1, day, "é|x", "2024/12/23") for day in (0, 7, 14, 17)),
    *(price(card_id, 0, day) for card_id in ("c3", "c4") for day in (0, 7)),
    price("c5", 3, 0),
    price("c5", 4, 7, "holofoil"),
    price("c5", 6, 14),
    price("c6", -2, 7),
    price("", 1, 0, ""),
    price("", 2, 7, ""),
    price("ghost", 999, 42),
    *(price(f"twin{n:03}", 1 + day / 7, day) for n in range(220) for day in (0, 7)),
]

_PRICE_STRINGS = [
    "",
    " 5 ",
    "1.5e2",
    ".5",
    "5.",
    "+3",
    "-0",
    "0",
    "-4",
    "NaN",
    "1,299.00",
    "12.5d",
    "1e999",
    "５",
    None,
]
_LARGE_PRICE_STRINGS = ["99999999.994", "99999999.996", "-1e8", "1e30"]
_TITLES = [
    None,
    "",
    "EMBERWING first-light psa１０",
    "Emberwing 004/102 First Light",
    "Emberwing PSA 9.5 4/102",
    "Emberwing PSA 100 4/102 blue-foil",
    "Emberwing first printing gold foil",
    "Emberwng Embrewing 4/102",
    "Émberwing",
    "Moss Golem 7/102 First Light",
    "Moss Golems 7/102 First Light",
    "Emberwing 4/102 " + "very long " * 500 + "proxy",
]


def _make_image_fields(image_url: str | None, *thumbnail_urls: str | None) -> dict:
    return {
        "image": {"image_url": image_url},
        "thumbnails": [
            None if url is None else {"image_url": url} for url in thumbnail_urls
        ],
    }


LISTINGS = [
    *(
        make_listing(f"v{n}", 3, value)
        for n, value in enumerate(_PRICE_STRINGS + _LARGE_PRICE_STRINGS)
    ),
    *(make_listing(f"t{n}", 3, title=title) for n, title in enumerate(_TITLES)),
    *(
        make_listing(f"fx{n}", day, "10", code)
        for n, code in enumerate(["EUR", "usd", "XXX", None])
        for day in (0, 7, 14)
    ),
    *(
        make_listing("stays", day, value)
        for day, value in [(0, "100"), (7, "90"), (7, "95"), (15, "82"), (17, "50")]
    ),
    make_listing("stays", 17, "70", landed_at=make_timestamp(17, 7200), title=None),
    *(
        make_listing("back", day, item_condition=text)
        for day, text in [(0, " USED "), (0, ""), (14, "  "), (14, "New")]
    ),
    *(
        make_listing(f"code{n}", condition_id=text)
        for n, text in enumerate(["007", "1234567890", " 1", "-1", ""])
    ),
    make_listing("on time", 0, landed_at=make_timestamp(7, 86_399)),
    make_listing("late", 0, landed_at=make_timestamp(8)),
    make_listing("bare", 0, price=None, listing_url=None, thumbnails=[]),
    make_listing(None, 17, card_id="c3", title="anything 1/1"),
    *(
        make_listing("shared", 7, card_id=card_id, title="Moss Golem 7/102")
        for card_id in ("c1", "c6", "c7", "ghost")
    ),
    *(
        make_listing("low", 7, card_id=card_id, title="Moss Golem")
        for card_id in ("c3", "c7")
    ),
    *(make_listing("one best", 7, card_id=card_id) for card_id in ("c1", "c6")),
    make_listing("", 7, card_id="c3", title="psa 8 1/1"),
    make_listing("recrawl", 7, price_date=make_date(0)),
    # The day 10 crawl is superseded by one containing only a rejected title.
    make_listing("overtaken", 10),
    make_listing("overtakes", 10, price_date=make_date(9), title="something else"),
    # A crawl containing only non-card listings does not supersede other crawls.
    make_listing("fake", 17, price_date=make_date(16), title="Emberwing proxy"),
    *(
        make_listing(f"hot{n % 70}", 17, str(n % 9) if n % 11 else None)
        for n in range(150)
    ),
    make_listing("p1", 0, **_make_image_fields("a")),
    make_listing("p2", 7, **_make_image_fields(None, None, "a", "b")),
    make_listing("p3", 14, **_make_image_fields("b", "")),
    make_listing("p4", 14, **_make_image_fields("")),
    *(
        make_listing(
            f"stock{n}", 0, **_make_image_fields("stock", "almost stock" if n else None)
        )
        for n in range(21)
    ),
]

FETCHES = [
    make_fetch(1, 1, 200, total_count=401, card_count=50),
    make_fetch(2, 2, None, 1),
    make_fetch(2, 2, None, 1),
    make_fetch(3, 2, 500, 2.5),
    make_fetch(4, 2, 200, 3602.5, phase="backfill"),
    make_fetch(5, 3, 500, 9),
    make_fetch(6, 5, 429, 10),
    make_fetch(7, 5, 200, 10),
    make_fetch(9, 5, 200, 10.000001),
    make_fetch(8, 5, 200, 10.000001),
    make_fetch(10, 99, 200),
    make_fetch(11, 0, 500),
    make_fetch(12, 3, 500, run_id="no total"),
    make_fetch(13, 3, 200, 5, run_id="no total", phase="backfill", card_count=7),
    make_fetch(14, 3, 200, 6, run_id="no total", phase="backfill", card_count=9),
    make_fetch(15, 1, 500, run_id="empty", total_count=0, phase="Full"),
    make_fetch(16, 1, 500, run_id="month end", requested_at=make_timestamp(25, 86_000)),
    make_fetch(17, 1, 200, run_id="month end", requested_at=make_timestamp(26, 10)),
    *(
        make_fetch(20 + n, page_no, 200, run_id="long", total_count=10_000_000)
        for n, page_no in enumerate([5, 140_000])
    ),
]

PAGES = [
    *(make_search_page(n, "full", n, 50) for n in range(5)),
    *(make_search_page(10 + n, "oversize", n, 70) for n in range(3)),
    make_search_page(20, "refetched", 0, 50, 500),
    make_search_page(21, "refetched", 0, 2),
    make_search_page(22, "refetched", 1, None, None),
    make_search_page(30, "hole", 0, 50),
    make_search_page(31, "hole", 2, 1),
    make_search_page(40, "spoiled", 0, 1),
    make_search_page(41, "spoiled", 0, 1, None),
    make_search_page(50, "nothing", 0, None),
    make_search_page(60, "far", 77, 1),
    make_search_page(61, "far", -1, 1),
    {
        **make_search_page(70, "c1", 0, 0),
        "summaries": [
            None,
            {},
            {"price": {"value": "NaN"}},
            {"price": {"value": " 1e1"}},
        ],
    },
]

_PRICE_MAP = {
    "normal": {"market": 0},
    "a.b": {"market": 1e3},
    "é": {"é": "é", "market": 0.1},
}
_PRICE_MAP |= {
    "number": 5,
    "null": None,
    "text": '{"market": 3}',
    "hollow": {},
    "list": [{"market": 1}],
}

CATALOG_FILES = [
    make_catalog_file(
        49, [make_card_json("c1"), make_card_json("c1"), make_card_json(None)]
    ),
    make_catalog_file(
        49, [make_card_json("new", 8, extra={}, Name=None, größe=[1])], "b_full.json"
    ),
    make_catalog_file(
        49,
        [make_card_json("c1", 6, rarity="Rare"), make_card_json("c9", set=None), {}],
        "a_backfill.json",
    ),
    make_catalog_file(
        56,
        [
            make_card_json(
                "c2", tcgplayer={"updatedAt": "", "prices": _PRICE_MAP}, name='é"\\😀'
            )
        ],
    ),
    make_catalog_file(
        56,
        [
            make_card_json("c3", tcgplayer={"prices": _PRICE_MAP}),
            make_card_json("c4", tcgplayer=None),
        ],
        "x/b.json",
    ),
    make_catalog_file(35, [make_card_json("c6", 1)]),
    *(
        make_catalog_file(63, text, f"{n}.json")
        for n, text in enumerate(["", " \n[ ]\n", '[{"id":', "[] []", "{}", "null"])
    ),
    make_catalog_file(49, [make_card_json("c1")], "a.json.tmp"),
    make_catalog_file(49, [make_card_json("c1")], "a.JSON"),
    make_landed_file("ingestion_date=2025-02-24/a.json", [make_card_json("c1")]),
    make_landed_file("2025-02-30/2025-02-24/2025-03-03/a.json", [make_card_json("c7")]),
    make_landed_file("a.json", []),
]

_EMPTY_LISTING_PAYLOADS = ["", "[]", "{}", '{"itemSummaries": null}', "{} x"]

LISTING_FILES = [
    make_listing_file(
        "c1",
        21,
        [make_item_json(f"n{n}", title) for n, title in enumerate(_TITLES)]
        + [make_item_json(None), {}],
    ),
    make_listing_file(
        "c1",
        17,
        [
            make_item_json(
                "same crawl",
                thumbnailImages=[None, {"imageUrl": "u"}],
                conditionId="12",
            )
        ]
        * 2,
    ),
    make_listing_file(
        "c1",
        21,
        [make_item_json("outdated", image={"imageUrl": "u"}, price=None)],
        price_on=14,
    ),
    make_listing_file(
        "c6", 15, [make_item_json("overtakes", "Moss Golem 7/102")], price_on=14
    ),
    make_listing_file("ghost", 21, "{"),
    *(
        make_listing_file(f"kin{n:02}", 21, text)
        for n, text in enumerate(_EMPTY_LISTING_PAYLOADS)
    ),
    make_landed_file("price_date=2025-13-01/ingestion_date=2025-01-27/c1.json", {}),
    make_landed_file("xprice_date=2025-01-27/ingestion_date=2025-01-27/c1.json", {}),
    make_landed_file("price_date=2025-01-27/ingestion_date=2025-01-27/c1.json.tmp", {}),
    make_landed_file("c1.json", {}),
]

_TERMS = [None, "e", "😀", "EMBER", "flÂmbé", "flambe", "twin", "in", " kin", "a\\b"]
_TERMS += ["%%", "__", "_" * 12, "e%g", "(_)_n"]

_REQUESTS = [
    *(
        {"endpoint": "search", "term": term, "row_limit": limit}
        for term in _TERMS
        for limit in (None, 0, 1, 50, 51)
    ),
    {"endpoint": "search", "term": "moss golem gold f"},
    {"endpoint": "Search", "term": "ember"},
    *(
        {
            "endpoint": "listings",
            "card_id": card_id,
            "sort_order": order,
            "row_limit": limit,
        }
        for card_id in ("c1", "c3", "ghost", None)
        for order in (None, "price_desc", "PRICE_ASC")
        for limit in (None, 50, -1)
    ),
]

_RATES = [("EUR", 4, 1.1), ("EUR", 14, 1.2), ("GBP", 0, 1.3)]

TABLES = {
    tables.STAGED_CARDS: CARDS,
    tables.STAGED_PRICES: PRICES,
    tables.RAW_LISTINGS: LISTINGS,
    tables.CATALOG_FETCHES: FETCHES,
    tables.SEARCH_PAGES: PAGES,
    tables.CATALOG_FILES: CATALOG_FILES,
    tables.LISTING_FILES: LISTING_FILES,
    tables.LOOKUP_REQUESTS: [
        {"request_id": n, "requested_at": make_timestamp(0), **row}
        for n, row in enumerate(_REQUESTS)
    ],
    tables.FX_RATES: [
        {"currency": code, "rate_date": make_date(day), "usd_per_unit": rate}
        for code, day, rate in _RATES
    ],
    tables.MATCH_REVIEWS: [
        {
            "review_id": n,
            "listing_id": "x",
            "card_id": "c1",
            "title": title,
            "is_match": True,
            "reviewed_at": make_timestamp(0),
        }
        for n, title in enumerate(_TITLES)
    ],
}
