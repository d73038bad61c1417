"""Compare results as bags of rows, with a tolerance for floating-point values."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from cardlake.duckdb_sql import load_sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with a view of each input table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def plain(value: Any) -> Any:
    """Rows, structs and lists from either engine as nested tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        (place, value) for place, value in enumerate(row) if isinstance(value, float)
    ]


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable) -> None:
    """Both hold the same rows equally often, in any order."""
    expected = expected.collect() if isinstance(expected, DataFrame) else expected
    found, wanted = (
        sorted(map(plain, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    for found_row, wanted_row in zip(found, wanted):
        assert _is_close(
            found_row, wanted_row
        ), f"found {found_row}, expected {wanted_row}"
    assert len(found) == len(wanted), f"found {len(found)} rows, expected {len(wanted)}"


def assert_matches_sql(actual: DataFrame, name: str, data_dir: str) -> None:
    """``actual`` has the columns and rows that the SQL statement ``name`` gives on ``data_dir``."""
    with connect(data_dir) as connection:
        result = connection.execute(load_sql(name))
        assert actual.columns == [column[0] for column in result.description]
        assert_rows(actual, result.fetchall())
