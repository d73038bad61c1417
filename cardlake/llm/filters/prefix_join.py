"""Join each key to all of its matching prefixes using a sort-merge range join.

Keys that share a prefix form an interval in sort order, and any two such intervals are either
nested or disjoint. Keys and interval endpoints are sorted together, and a sweep line tracks a stack
of open intervals: a running sum gives its depth, and each level holds the interval most recently
opened at that depth. When the sweep reaches a key, the stack contains that key's matches.

The key space is range-partitioned into blocks that are swept in parallel, with each interval replicated
to every block it overlaps. Neither side is broadcast, and skewed keys are spread across several blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    isnull,
    last,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cardlake.llm.support.sampling import KeyRanges

# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def join_prefixes(df: DataFrame, key: Column, prefixes_df: DataFrame) -> DataFrame:
    """Add a ``stack`` column with the ``value`` of every ``prefix`` that ``key`` starts with, shortest first.

    Keys and prefixes must be non-null strings, and prefixes must be unique. Both DataFrames are
    scanned several times, so they should be materialized first.
    """
    points_df = df.select(
        _sweep_sort_key(key, xxhash64("*")).alias("place"), struct("*").alias("row")
    )
    prefix = col("prefix").cast("binary")
    low = _sweep_sort_key(prefix).alias("low")
    high = _sweep_sort_key(concat(prefix, lit(_UPPER_BOUND_SENTINEL))).alias("high")
    intervals_df = prefixes_df.select(low, high, "value")
    key_ranges = KeyRanges.balancing(
        points_df.select("place").union(intervals_df.select("low"))
    )

    overlapping_blocks = sequence(
        key_ranges.block_of(col("low")), key_ranges.block_of(col("high"))
    )
    endpoints = (
        struct(col(bound).alias("place"), lit(delta).alias("step"))
        for bound, delta in (("low", 1), ("high", -1))
    )
    endpoints_df = intervals_df.withColumn("block", explode(overlapping_blocks)).select(
        "block", "value", inline(array(*endpoints))
    )
    sweep_window = (
        Window.partitionBy("block")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = zeroifnull(F.sum("step").over(sweep_window)).cast("int")
    max_depth = (
        endpoints_df.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )

    def get_stack_entry(level: int) -> Column:
        pushed_value = when((col("step") == 1) & (col("depth") == level), col("value"))
        return last(pushed_value, ignorenulls=True).over(sweep_window)

    stack = F.slice(
        array(*map(get_stack_entry, range(1, max_depth + 1))), 1, col("depth")
    )
    events_df = points_df.withColumn(
        "block", key_ranges.block_of(col("place"))
    ).unionByName(endpoints_df, allowMissingColumns=True)
    with_stack_df = events_df.withColumn("depth", depth).withColumn("stack", stack)
    return with_stack_df.filter(isnull("step")).select("row.*", "stack")


def _sweep_sort_key(key: Column, tie_breaker: Column | None = None) -> Column:
    """Build the sweep's sort key. Interval endpoints have a null tie breaker, so they sort before equal keys."""
    tie_breaker = lit(None).cast("bigint") if tie_breaker is None else tie_breaker
    return struct(key.cast("binary").alias("key"), tie_breaker.alias("tie_breaker"))
