"""Shared column expressions for the corpus operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    from_json,
    get,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return get(transform(array(value), lambda bound_value: body(bound_value)), 0)


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Encode nested lists and dictionaries as a single JSON literal, which the optimizer parses once."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Return the composite key that identifies and sorts documents: ``doc_id`` (nulls last), then a hash of ``text``.

    Rows with the same ID but different text are distinct documents, while duplicate rows share a key.
    """
    return struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
