"""Count each set's private shingles: those that occur in no other set in the corpus.

Private shingles cannot contribute to an intersection, so a set with too many of them has no near
duplicate and can be pruned before the join. In most corpora this prunes nearly all documents.

Hashes and counts are shuffled in packed blocks. A shingle shared by several sets in a batch is emitted
once, without an owner, so even one that occurs in every document costs a single entry per batch.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from cardlake.llm.dedup.shingles import is_run_start, shingle_sets
from cardlake.llm.support.batches import (
    BATCH_SIZE,
    Batches,
    to_list_array,
    map_batches,
    slice_batches,
)
from cardlake.llm.support.steps import shuffle_partitions

_SHINGLES_PER_BUCKET = 2**22
_BLOCK_DDL = "bucket int, keys array<bigint>, values array<bigint>"
_SHARED_OWNER = 0


def owner_tag(shingles: np.ndarray) -> int:
    """Return a short hash of a set that never equals ``_SHARED_OWNER``. Collisions are possible but rare."""
    return (xxhash.xxh3_64_intdigest(shingles) >> 2) + 1


def count_private_shingles(
    docs: DataFrame, width: int, sample_fraction: float, n_shingles: int
) -> DataFrame:
    """Return ``n_private`` per ``owner`` tag: a lower bound on the number of shingles unique to that tag.

    All occurrences of shingles in a fixed ``sample_fraction`` of the hash range are counted; the rest
    are assumed to be shared. A smaller fraction shuffles less data and gives a looser but still valid
    bound. ``n_shingles``, the total set size over all rows, determines the number of buckets.
    """
    buckets = max(
        shuffle_partitions(docs.sparkSession),
        int(sample_fraction * n_shingles / _SHINGLES_PER_BUCKET),
    )
    emit_blocks = partial(
        _emit_shingle_blocks, width, int(sample_fraction * 2**64) - 2**63 - 1, buckets
    )
    shingles = map_batches(
        docs.select("text"), emit_blocks, _BLOCK_DDL
    ).repartitionById(buckets, "bucket")
    counts = map_batches(
        shingles, partial(_count_private, buckets), _BLOCK_DDL
    ).repartitionById(buckets, "bucket")
    return map_batches(counts, _sum_counts, "owner bigint, n_private bigint")


def _emit_shingle_blocks(
    width: int, highest: int, buckets: int, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "text", BATCH_SIZE):
        tags, samples = [], []
        for chunk in slice_batches([batch], "text"):
            for shingles in shingle_sets(chunk["text"], width):
                tags.append(owner_tag(shingles))
                samples.append(shingles[shingles <= highest])
        yield _pack_blocks(
            *_resolve_owners(
                np.concatenate(samples), np.repeat(tags, list(map(len, samples)))
            ),
            buckets,
        )


def _count_private(buckets: int, blocks: Batches) -> Batches:
    _, owners = _resolve_owners(*_unpack_blocks(blocks))
    yield _pack_blocks(
        *np.unique(owners[owners != _SHARED_OWNER], return_counts=True), buckets
    )


def _sum_counts(blocks: Batches) -> Batches:
    owners, counts = _unpack_blocks(blocks)
    unique_owners, inverse = np.unique(owners, return_inverse=True)
    yield pa.record_batch(
        [unique_owners, np.bincount(inverse, counts).astype(np.int64)],
        ["owner", "n_private"],
    )


def _resolve_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct shingle with its owner, or with ``_SHARED_OWNER`` if it has multiple owners."""
    order = shingles.argsort()
    shingles, owners = shingles[order], owners[order]
    is_first = is_run_start(shingles)
    resolved_owners = owners[is_first]
    resolved_owners[np.cumsum(is_first)[is_run_start(owners) & ~is_first] - 1] = (
        _SHARED_OWNER
    )
    return shingles[is_first], resolved_owners


def _pack_blocks(keys: np.ndarray, values: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack keys and values into one row per non-empty bucket, sorted by value for better compression."""
    bucket_ids = (keys % buckets).astype(np.int32)
    order = np.lexsort((values, bucket_ids))
    bucket_starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    packed = (
        to_list_array(column[order], np.append(bucket_starts, len(order)))
        for column in (keys, values)
    )
    return pa.record_batch(
        [bucket_ids[order[bucket_starts]], *packed], ["bucket", "keys", "values"]
    )


def _unpack_blocks(blocks: Batches) -> np.ndarray:
    """Concatenate a bucket's blocks into a two-row array of keys and values."""
    chunks = [
        [batch[name].flatten().to_numpy() for name in ("keys", "values")]
        for batch in blocks
    ]
    return np.concatenate([np.empty((2, 0), np.int64), *chunks], axis=1)
