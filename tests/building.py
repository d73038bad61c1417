"""Test data factories. All names, titles and prices are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from cardlake.tables import Table

FIRST_MONDAY = dt.date(2025, 1, 6)


def make_date(day_offset: int) -> dt.date:
    return FIRST_MONDAY + dt.timedelta(day_offset)


def make_timestamp(day_offset: int, seconds: float = 0) -> dt.datetime:
    return dt.datetime.combine(make_date(day_offset), dt.time()) + dt.timedelta(
        seconds=seconds
    )


def _to_arrow_table(table: Table, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    schema = pa.schema(
        (field.name, to_arrow_type(field.dataType)) for field in table.schema
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the table's columns. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table, rows), table.ddl.replace(" not null", "")
    )


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    table = Table("test", "rows", ddl)
    return create_table_df(
        spark, table, (dict(zip(table.columns, row)) for row in rows)
    )


def write_rows(path: Path, table: Table, rows: Iterable[Mapping[str, Any]]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(
    data_dir: Path, tables: Mapping[Table, Iterable[Mapping[str, Any]]]
) -> str:
    """Write each input table as a Parquet file in ``data_dir`` and return the directory path."""
    for table, rows in tables.items():
        write_rows(data_dir / f"{table.name}.parquet", table, rows)
    return str(data_dir)


def write_landed_files(root: Path, files: Iterable[Mapping[str, Any]]) -> str:
    """Write each landed-file row's payload to its ``file_path`` under ``root``."""
    for file in files:
        path = root / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["payload"].encode())
    return str(root)


def card(card_id: str, on: int = 0, **values: Any) -> dict:
    defaults = {
        "card_name": "Emberwing",
        "supertype": "Creature",
        "set_printed_total": 102,
        "number_in_set": "4",
    }
    return {
        "card_id": card_id,
        **defaults,
        "set_id": "s1",
        "set_name": "First Light",
        "ingestion_date": make_date(on),
        **values,
    }


def price(
    card_id: str,
    market: float,
    on: int = 0,
    price_type: str = "normal",
    updated: str = "2025/01/05",
) -> dict:
    return {
        "card_id": card_id,
        "price_type": price_type,
        "market": market,
        "tcg_update_date": updated,
        "ingestion_date": make_date(on),
    }


def make_listing(
    listing_id: str | None,
    on: int = 0,
    value: str | None = "10",
    currency: str | None = "USD",
    **overrides: Any,
) -> dict:
    return {
        "listing_id": listing_id,
        "card_id": "c1",
        "price_date": make_date(on - on % 7),
        "ingestion_date": make_date(on),
        "title": "Emberwing 4/102",
        "price": {"value": value, "currency": currency},
        "listing_url": f"https://market.example/{listing_id}",
        "landed_at": make_timestamp(on, 3600),
        **overrides,
    }


def make_fetch(
    fetch_id: int,
    page_no: int,
    status: int | None,
    seconds: float = 0,
    **overrides: Any,
) -> dict:
    defaults = {
        "run_id": "r1",
        "phase": "full",
        "requested_at": make_timestamp(0, seconds),
    }
    return {
        "fetch_id": fetch_id,
        "page_no": page_no,
        "http_status": status,
        **defaults,
        **overrides,
    }


def make_search_page(
    response_id: int,
    card_id: str,
    page_no: int,
    size: int | None,
    status: int | None = 200,
) -> dict:
    summaries = [
        {
            "listing_id": f"{response_id}-{n}",
            "title": "Emberwing",
            "price": {"value": f"{n}.5", "currency": "USD"},
        }
        for n in range(size or 0)
    ]
    return {
        "response_id": response_id,
        "card_id": card_id,
        "price_date": make_date(0),
        "ingestion_date": make_date(1),
        "page_no": page_no,
        "http_status": status,
        "total_hits": response_id,
        "summaries": None if size is None else summaries,
        "fetched_at": make_timestamp(1),
    }


def make_card_json(
    card_id: str | None, market: float | None = 5.0, **overrides: Any
) -> dict:
    return {
        "id": card_id,
        "name": "Emberwing",
        "supertype": "Creature",
        "number": "4",
        "set": {"id": "s1", "name": "First Light", "printedTotal": 102},
        "tcgplayer": {
            "updatedAt": "2025/01/05",
            "prices": {"normal": {"market": market}},
        },
        **overrides,
    }


def make_item_json(
    item_id: str | None,
    title: str | None = "Emberwing 4/102",
    value: str = "10",
    **overrides: Any,
) -> dict:
    return {
        "itemId": item_id,
        "title": title,
        "price": {"value": value, "currency": "USD"},
        **overrides,
    }


def make_landed_file(path: str, content: Any) -> dict:
    """Build a landed-file row. Strings are used as is; other content is serialized to JSON."""
    payload = content if isinstance(content, str) else json.dumps(content)
    return {"file_path": path, "payload": payload, "landed_at": make_timestamp(0)}


def make_catalog_file(on: int, content: Any, name: str = "a_full.json") -> dict:
    return make_landed_file(f"cards/{make_date(on)}/{name}", content)


def make_listing_file(
    card_id: str, on: int, content: Any, price_on: int | None = None
) -> dict:
    price_date = make_date(on - on % 7 if price_on is None else price_on)
    content = {"itemSummaries": content} if isinstance(content, list) else content
    return make_landed_file(
        f"price_date={price_date}/ingestion_date={make_date(on)}/{card_id}.json",
        content,
    )
