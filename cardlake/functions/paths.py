"""Extract metadata from the relative paths of landed files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    get,
    left,
    length,
    lit,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

from cardlake.functions.parsing import parse_iso_date

JSON_SUFFIX = ".json"


def is_json_file(path: Column) -> Column:
    return path.endswith(JSON_SUFFIX)


def segment_from_end(path: Column, position: int) -> Column:
    """Return a path segment counted from the end (1 is the file name, 2 its folder), or null if out of range."""
    return try_element_at(split(path, "/"), lit(-position))


def json_file_stem(path: Column) -> Column:
    """Return a JSON file's name without its extension, or null for other files."""
    name = segment_from_end(path, 1)
    return when(is_json_file(path), left(name, length(name) - len(JSON_SUFFIX)))


def first_date_segment(path: Column) -> Column:
    """Parse the first path segment that is entirely a valid date, as in cards/2025-05-26/a.json."""
    return get(array_compact(transform(split(path, "/"), parse_iso_date)), 0)


def partition_date(segment: Column, name: str) -> Column:
    """Parse the date from a Hive-style ``name=2025-05-26`` segment. Return null for any other segment."""
    prefix = f"{name}="
    return when(
        segment.startswith(prefix),
        parse_iso_date(substr(segment, lit(len(prefix) + 1))),
    )
