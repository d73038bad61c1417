"""Deduplicate and cache words so that repeated occurrences are not tokenized again."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardlake.llm.support.batches import to_binary_array, to_utf8_buffer, to_list_array

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

# Brackets, pipes and similar characters are excluded because they appear in special tokens.
_IS_COMMON_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?()"#$%&*+='))


class PiecewiseEncoder:
    """Splits text into pieces, tokenizes them with ``encode`` and concatenates the token ids.

    Text is split before a space or newline that follows a non-whitespace character, and before
    common punctuation that follows an ASCII letter. The result is exact for any tokenizer that also
    splits at these boundaries. Up to ``remembered_bytes`` of pieces and ids are cached between calls.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], remembered_bytes: int
    ) -> None:
        self._encode = encode
        self._remembered_bytes = remembered_bytes
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as empty."""
        data, offsets = to_utf8_buffer(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[_spaces_after_words(data)] = is_split[
            _punctuation_after_letters(data)
        ] = is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        return encode_distinct(
            to_list_array(
                to_binary_array(data, splits), np.searchsorted(splits, offsets)
            ),
            self._ids_of,
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the ids of distinct pieces, encoding and caching any misses. A full cache is reset to ``pieces``."""
        piece_indices = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        new_ids = self._encode(
            [
                piece.decode(errors="replace")
                for piece in misses.to_numpy(zero_copy_only=False)
            ]
        )
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        ids = self._known_ids.take(cache_indices)
        if self._known.nbytes + self._known_ids.nbytes > self._remembered_bytes:
            self._known, self._known_ids = pieces, ids
        return ids


def encode_distinct(
    parts: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token ids for each list of parts, encoding each distinct part only once."""
    dict_array = parts.values.dictionary_encode()
    ids = encode(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


def _spaces_after_words(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[positions - 1]
    may_be_space = (prev_bytes <= ord(" ")) | (prev_bytes >= 0x80) & np.isin(
        data[positions - 2], _WIDE_SPACE_BYTES
    )
    return positions[~may_be_space]


def _punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(_IS_COMMON_PUNCTUATION[data[1:]]) + 1
    prev_lowercase = data[positions - 1] | 0x20
    return positions[(prev_lowercase >= ord("a")) & (prev_lowercase <= ord("z"))]
