"""Strict parsers for numeric and date strings. Malformed input returns null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, when

# Spark's casts also accept 'NaN', '12.5d' or '2025', so each parser validates the format first.
_DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_CODE = r"\A[0-9]{1,9}\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SLASH_DATE = r"\A(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"


def parse_price(text: Column) -> Column:
    """Parse a finite decimal number, such as ' 12.99' or '1.5e2', as a double."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER), when(F.abs(number) < math.inf, number))


def parse_code(text: Column) -> Column:
    """Parse one to nine ASCII digits as an int."""
    return when(text.rlike(_CODE), text.try_cast("int"))


def parse_iso_date(text: Column) -> Column:
    """Parse an ISO date such as 2025-01-05."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_slash_date(text: Column) -> Column:
    """Parse a slash-separated date such as 2025/01/05 or 2025/1/5."""
    return when(
        text.rlike(_SLASH_DATE), replace(text, lit("/"), lit("-")).try_cast("date")
    )
