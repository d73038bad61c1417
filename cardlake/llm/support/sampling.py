"""Deterministic, size-bounded sampling for model fitting and range partitioning."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    get,
    lit,
    pmod,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from cardlake.llm.support.columns import nested_literal
from cardlake.llm.support.steps import shuffle_partitions

_HASH_BUCKETS = 2**52
_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 8


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hash. Only about twice that many rows are shuffled."""
    hash_bucket = pmod(xxhash64(*df.columns), lit(_HASH_BUCKETS))
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    return (
        df.filter(hash_bucket < int(fraction * _HASH_BUCKETS))
        .distinct()
        .orderBy(hash_bucket)
        .limit(max_rows)
    )


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous key ranges (blocks). Block ``n`` starts at the ``n``-th split point; block 0 precedes the first."""

    cuts: Column
    count: int

    @classmethod
    def balancing(cls, keys_df: DataFrame) -> KeyRanges:
        """Split a single-column DataFrame into key ranges of similar row count, a few per shuffle partition.

        Each split point is an existing key. Sampling affects only the partitioning, never the result.
        """
        sample_size = (
            shuffle_partitions(keys_df.sparkSession)
            * _BLOCKS_PER_PARTITION
            * _SAMPLES_PER_BLOCK
        )
        sample = bounded_sample(keys_df.toDF("key"), sample_size).agg(
            sort_array(collect_list("key")).alias("keys")
        )
        split_points = json.loads(sample.select(to_json("keys")).first()[0])[
            _SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK
        ]
        return cls(
            nested_literal(split_points, sample.schema["keys"].dataType),
            len(split_points),
        )

    def block_of(self, key: Column) -> Column:
        """Return the block index of ``key`` (the number of split points at or below it), using binary search."""
        strides = lit([1 << bit for bit in range(self.count.bit_length(), -1, -1)])

        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(self.cuts, index + stride - 1) <= key, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)
