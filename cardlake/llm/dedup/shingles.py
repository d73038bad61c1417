"""Convert texts to sets of word shingles, represented as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cardlake.llm.support.batches import lengths_to_offsets, split_words

# 2**64 divided by the golden ratio: the standard odd multiplier for bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words
    has a single shingle containing all its words. A null or blank text has no shingles.
    """
    words, text_indices = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad after each text so that short texts still fill one shingle.
    n_words = np.bincount(text_indices, minlength=len(texts))
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words)) + width * text_indices] = word_hashes[
        words.indices.to_numpy()
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    counts = np.maximum(n_words - width + 1, n_words > 0)
    signed = hashes.view(np.int64)
    return [
        sorted_distinct(signed[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct values. ``np.unique`` hashes first and is much slower on random integers."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def is_run_start(values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask
