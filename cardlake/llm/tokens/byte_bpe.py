"""Byte-level BPE encoding and decoding using a merge ranks file.

The bytes of all uncached pre-tokens in a batch form a single linked list. Each mergeable pair of
adjacent tokens is queued in the bucket for its merge rank. Buckets are processed lowest rank
first, each in one vectorized step. Pre-tokens are never rescanned, so a million-byte pre-token
costs no more than a million bytes of short words.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from cardlake.llm.support.batches import (
    SLICE_SIZE,
    with_derived_columns,
    to_binary_array,
    to_utf8_buffer,
    to_list_array,
)
from cardlake.llm.tokens.pieces import PiecewiseEncoder, encode_distinct
from cardlake.llm.tokens.rank_queue import RankQueue

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is broadcast to every executor. This limit caps its size at about 100 MB.
MAX_RANK = 2**21

_TOMBSTONE = -1


class Vocabulary:
    """Maps byte strings to merge ranks, which are also their token ids. All 256 single bytes must be present."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens = {rank: token for token, rank in ranks.items()}
        if len(tokens) < len(ranks) or min(tokens) < 0 or max(tokens) > MAX_RANK:
            raise ValueError(f"ranks must be distinct and lie between 0 and {MAX_RANK}")
        self.no_token = max(tokens) + 1
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(self.no_token + 1)], pa.binary()
        )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (2**62, self.no_token)], np.int64
        ).T.copy()
        self.may_open_lower_rank = {
            part for pair, rank in pairs for part in divmod(pair, 2**32) if part > rank
        }

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each token pair, or ``no_token`` if the pair cannot be merged."""
        pair_keys = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], self.no_token
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._piecewise(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(self.no_token).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.no_token), flat_ids, self.no_token
        )
        data, token_offsets = to_utf8_buffer(
            self._tokens.fill_null("\ufffd".encode()).take(lookup_ids)
        )
        ends = np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        return to_binary_array(data, token_offsets[np.append(0, ends)])

    @cached_property
    def _piecewise(self) -> PiecewiseEncoder:
        return PiecewiseEncoder(self._encode_pieces, remembered_bytes=8 * 2**20)

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall
        pre_tokens = pa.array(
            map(pre_tokenize, pieces), pa.list_(pa.string()), size=len(pieces)
        )
        return encode_distinct(pre_tokens, self._encode_pre_tokens)

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode pre-tokens. An exact vocabulary match gets that token's id, even if merging would not produce it."""
        matched_ids = pc.index_in(pre_tokens.cast(pa.binary()), self._tokens)
        exact_matches = to_list_array(matched_ids, np.arange(len(pre_tokens) + 1))
        indices = np.arange(len(pre_tokens)) + len(
            pre_tokens
        ) * matched_ids.is_null().to_numpy(zero_copy_only=False)
        return pa.concat_arrays(
            [exact_matches, _TokenLinkedList(self, pre_tokens).merged()]
        ).take(indices)


class _TokenLinkedList:
    """A doubly linked list of tokens, with an unmergeable separator on either side of each pre-token."""

    def __init__(self, vocabulary: Vocabulary, pre_tokens: pa.Array) -> None:
        data, offsets = to_utf8_buffer(pre_tokens)
        self.vocabulary = vocabulary
        self.token = np.insert(vocabulary.byte_ids[data], offsets, vocabulary.no_token)
        self.separators = offsets + np.arange(len(offsets))
        positions = np.arange(len(self.token))
        self.previous = positions - 1
        self.next = positions + 1
        # Merge rank of each token with its successor. A queue entry with a different rank is stale.
        self.rank = np.full_like(self.token, vocabulary.no_token)
        self.queue = RankQueue(vocabulary.no_token)
        self._offer(positions[:-1], vocabulary.rank_of(self.token[:-1], self.token[1:]))

    def merged(self) -> pa.ListArray:
        """Apply all merges, lowest rank first with ties broken left to right, and return each pre-token's ids."""
        while self.queue:
            rank, candidates = self.queue.pop()
            starts = candidates[self.rank[candidates] == rank]
            if len(starts):
                starts.sort()
                self._merge(rank, self._without_overlaps(self._due_now(rank, starts)))
        tokens = self.token[self.token != _TOMBSTONE]
        is_separator = tokens == self.vocabulary.no_token
        separators = np.flatnonzero(is_separator)
        return to_list_array(
            tokens[~is_separator], separators - np.arange(len(separators))
        )

    def _due_now(self, rank: int, starts: np.ndarray) -> np.ndarray:
        """Return the bucket's pairs that can be merged now: all of them, unless a merge creates a lower-rank pair.

        Such a pair takes priority over the rest of the bucket, so only the first pair of each pre-token
        is returned and the others are requeued. This never happens with BPE-trained vocabularies.
        """
        if rank not in self.vocabulary.may_open_lower_rank:
            return starts
        left = self.previous[starts]
        right = self.next[self.next[starts]]
        new_ranks = [
            self.vocabulary.rank_of(self.token[left], rank),
            self.vocabulary.rank_of(rank, self.token[right]),
        ]
        if (self.rank[right] == rank).any():
            new_ranks.append(self.vocabulary.rank_of(rank, rank))
        if min(ranks.min() for ranks in new_ranks) > rank:
            return starts
        is_first = np.diff(self.separators.searchsorted(starts), prepend=-1) > 0
        self.queue.push(self.rank[starts[~is_first]], starts[~is_first])
        return starts[is_first]

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Keep every other pair, starting from the left, in each run of overlapping pairs such as 'aaaa'."""
        overlaps = self.next[starts[:-1]] == starts[1:]
        if not overlaps.any():
            return starts
        indices = np.arange(len(starts))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return starts[(indices - run_starts) % 2 == 0]

    def _merge(self, rank: int, starts: np.ndarray) -> None:
        removed = self.next[starts]
        right = self.next[removed]
        self.token[starts], self.token[removed] = rank, _TOMBSTONE
        self.rank[removed] = self.vocabulary.no_token
        self.next[starts], self.previous[right] = right, starts
        left = self.previous[starts]
        # When two merges are adjacent, the left one is already in starts, so avoid queuing it twice.
        changed = np.concatenate([left[:1], left[1:][left[1:] != starts[:-1]], starts])
        self._offer(
            changed,
            self.vocabulary.rank_of(
                self.token[changed], self.token[self.next[changed]]
            ),
        )

    def _offer(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.rank[positions] = ranks
        self.queue.push(ranks, positions)


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Replace the ``text`` column with its token ``ids``, matching tiktoken's output without special tokens.

    If ``decode_again`` is set, the round-tripped bytes are added as ``decoded`` in the same pass.
    Null or empty text produces no ids. Every row, including duplicates, is encoded independently and in full.
    Other columns pass through unless their names collide with an output column.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_vocab.value.encode(texts)
        return [ids, broadcast_vocab.value.decode(ids)] if decode_again else [ids]

    derived_ddl = "ids array<int>, decoded binary" if decode_again else "ids array<int>"
    return with_derived_columns(
        docs, "text", encode, derived_ddl, keep_source=False, slice_size=2 * SLICE_SIZE
    )


def decode_documents(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``ids`` column with the ``decoded`` bytes, which may contain incomplete UTF-8 sequences.

    A null list decodes to empty bytes, and a null or unknown id to the replacement character U+FFFD.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_derived_columns(
        df,
        "ids",
        lambda ids: [broadcast_vocab.value.decode(ids)],
        "decoded binary",
        keep_source=False,
    )
