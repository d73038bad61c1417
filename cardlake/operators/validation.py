"""Validate DataFrames against their table definitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import DoubleType

from cardlake.errors import DataQualityError, SchemaError
from cardlake.tables import Table


def check_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return ``df`` in declared column order, raising on missing, unexpected or wrongly typed columns.

    Only inspects the schema, so it does not trigger a Spark job.
    """
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in table.schema
    }
    mismatches = {
        "missing": [name for name in expected_types if name not in actual_types],
        "unexpected": [name for name in actual_types if name not in expected_types],
        "wrongly typed": [
            name
            for name, dtype in actual_types.items()
            if expected_types.get(name, dtype) != dtype
        ],
    }
    errors = [
        f"{category} columns {names}" for category, names in mismatches.items() if names
    ]
    if errors:
        raise SchemaError(f"{table.name}: {'; '.join(errors)}")
    return df.select(*expected_types)


def cast_to(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns from ``df`` and cast them to their declared types."""
    return df.select(*(col(field.name).cast(field.dataType) for field in table.schema))


def is_missing(table: Table, name: str) -> Column:
    """Return a predicate that is true when the column is null or, for doubles, NaN."""
    is_double = isinstance(table.schema[name].dataType, DoubleType)
    return isnull(name) | isnan(name) if is_double else isnull(name)


def null_rules(table: Table) -> dict[str, Column]:
    """Map each required column's ``<column>_null`` rule to its violation predicate."""
    return {f"{name}_null": is_missing(table, name) for name in table.required}


def null_report(
    df: DataFrame, table: Table, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Count nulls per group and column and check them against the declared nullability, in one pass."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(is_missing(table, name)).alias("null_count"),
            lit(name in table.required).alias("is_required"),
        )
        for name in table.columns
        if name not in group_keys
    ]
    return (
        df.groupBy(*group_keys)
        .agg(array(*column_stats).alias("entries"))
        .select(*group_keys, inline("entries"))
        .withColumn("passed", ~col("is_required") | (col("null_count") == 0))
    )


def validate(df: DataFrame, table: Table) -> None:
    """Raise if ``df`` does not match the table schema or has missing values in a required column."""
    failed_checks = (
        null_report(check_columns(df, table), table).filter(~col("passed")).collect()
    )
    if failed_checks:
        null_counts = {row.column_name: row.null_count for row in failed_checks}
        raise DataQualityError(f"{table.name}: nulls in required columns {null_counts}")


def assert_empty(violations: DataFrame, message: str) -> None:
    """Raise with an example row if ``violations`` is not empty."""
    example = violations.first()
    if example is not None:
        raise DataQualityError(f"{message}, for example {example.asDict()}")


def assert_unique(df: DataFrame, keys: Sequence[str], name: str) -> None:
    """Raise on duplicate keys, which would cause join fan-out."""
    duplicates = df.groupBy(*keys).count().filter(col("count") > 1)
    assert_empty(duplicates, f"{name}: {', '.join(keys)} is not unique")
