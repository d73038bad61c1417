"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Documents and the automaton's patterns (benchmark word windows, or n-grams) are both normalized to
space-padded words. A single scan of a document matches all items in the automaton, and matches are
mapped back to word indices and offsets in the original text. The scan requires no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from cardlake.llm.support.batches import with_derived_columns, lengths_to_offsets
from cardlake.llm.support.columns import ascii_lower, document_key, index_range, let
from cardlake.llm.support.steps import apply_preserving_columns, store
from cardlake.operators.joins import join_dimension
from cardlake.sources.scratch import working_folder

# Words consist of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_BYTE_NORMALIZATION_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPAN_FIELDS = ("first_word", "stop_word", "start", "stop")
_SPANS_TYPE = pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64())))
_SPANS_DDL = (
    f"spans array<struct<{', '.join(f'{name} bigint' for name in _SPAN_FIELDS)}>>"
)
_ARRAY_COLUMNS = ("spans", "item_ids")

Span = tuple[int, ...]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Annotate each row of ``docs`` with its matches in the ``fields`` (e.g. question and answer) of ``benchmark``.

    A window is ``window`` consecutive words of a field, or the whole field if it is shorter. Matching
    ignores ASCII case, punctuation and whitespace. These columns are added, or replaced if present:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``spans``: the merged matches, as zero-based word and code point ranges in ``text``;
    - ``item_ids``: the distinct ``item_id`` values of the matched items, as sorted strings;
    - ``contaminated``: whether the document has any match.

    Null text in either input has no words. Items with a null ID still match but are not listed.

    An automaton uses about 50 bytes of worker memory per byte of windows. If the windows exceed
    ``automaton_bytes``, they are sharded across several automata, with one scan per shard.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    windows = _extract_benchmark_windows(benchmark, fields, window)
    total_bytes = (
        windows.agg(F.sum(octet_length(concat_ws("", "window", "item_id")))).first()[0]
        or 0
    )
    if total_bytes <= automaton_bytes:
        scanned_docs = _scan(docs, _broadcast_scanner(windows))
    else:
        scanned_docs = _scan_in_passes(
            docs, windows, math.ceil(total_bytes / automaton_bytes)
        )
    zero = lit(0).cast("bigint")
    n_hit = aggregate(
        "spans", zero, lambda acc, span: acc + span["stop_word"] - span["first_word"]
    )
    return scanned_docs.withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` that match any benchmark window, leaving the rest unchanged."""
    return apply_preserving_columns(
        docs,
        lambda texts: find_contamination(texts, benchmark, window).filter(
            ~col("contaminated")
        ),
    )


def _extract_benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> DataFrame:
    """Return the distinct pairs of ``item_id`` and normalized ``window``."""

    def build_windows(words: Column) -> Column:
        count = greatest(size(words) - window + 1, least(size(words), lit(1)))
        return transform(
            index_range(count),
            lambda i: concat_ws(" ", *(get(words, i + j) for j in range(window))),
        )

    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    words = regexp_extract_all(ascii_lower(col("text")), lit(WORD_PATTERN), 0)
    return texts.select(
        "item_id", explode(let(words, build_windows)).alias("window")
    ).distinct()


@dataclass(frozen=True)
class _Scanner:
    """Matches text against benchmark windows and reports their item IDs. Each worker builds the automaton lazily."""

    windows: list[tuple[bytes, list[str]]]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, (window, _) in enumerate(self.windows):
            automaton.add_word(_join_padded_words([window]), index)
        automaton.make_automaton()
        return automaton

    def scan(self, text: bytes) -> tuple[int, list[Span], list[str]]:
        words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
        matches = (
            list(self._automaton.iter(_join_padded_words(words)))
            if self.windows
            else []
        )
        if not matches:
            return len(words), [], []
        # A match runs from the space before its first word to the space after its last.
        space_offsets = lengths_to_offsets([len(word) + 1 for word in words])
        byte_spans = _merge_spans(
            (end - len(self.windows[index][0]) - 1, end) for end, index in matches
        )
        char_spans = [
            word.span()
            for word in re.finditer(WORD_PATTERN, text.decode(errors="replace"))
        ]
        word_spans = np.searchsorted(space_offsets, byte_spans).tolist()
        item_ids = {
            item_id
            for index in {index for _, index in matches}
            for item_id in self.windows[index][1]
        }
        return (
            len(words),
            [
                (start, stop, char_spans[start][0], char_spans[stop - 1][1])
                for start, stop in word_spans
            ],
            sorted(item_ids),
        )


def _join_padded_words(words: list[bytes]) -> str:
    """Join words with spaces, pad both ends with a space, and decode as one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge adjacent or overlapping spans. Each has one (start, stop) pair per unit, such as words or code points."""
    merged: list[Span] = []
    for span in sorted(spans):
        if not merged or span[0] > merged[-1][1]:
            merged.append(span)
        elif span[1] > merged[-1][1]:
            merged[-1] = tuple(
                bound for bounds in zip(merged[-1][::2], span[1::2]) for bound in bounds
            )
    return merged


def _broadcast_scanner(windows: DataFrame) -> Broadcast:
    """Collect ``windows`` and broadcast them as a scanner. The caller must check their size first."""
    rows = windows.groupBy("window").agg(collect_list("item_id")).collect()
    return windows.sparkSession.sparkContext.broadcast(
        _Scanner([(window.encode(), item_ids) for window, item_ids in rows])
    )


def _scan(docs: DataFrame, scanner: Broadcast) -> DataFrame:
    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        n_words, spans, item_ids = zip(
            *map(scanner.value.scan, texts.cast(pa.binary()).fill_null(b"").to_pylist())
        )
        return [
            pa.array(n_words, pa.int64()),
            pa.array(spans, _SPANS_TYPE),
            pa.array(item_ids, pa.list_(pa.string())),
        ]

    return with_derived_columns(
        docs,
        "text",
        scan_batch,
        f"n_words bigint, {_SPANS_DDL}, item_ids array<string>",
    )


def _scan_in_passes(docs: DataFrame, windows: DataFrame, n_shards: int) -> DataFrame:
    """Scan with one shard of ``windows`` in memory at a time, giving the same result as a single full scan."""

    def merge_batch_spans(spans: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    _merge_spans(tuple(span.values()) for span in row)
                    for row in spans.to_pylist()
                ],
                _SPANS_TYPE,
            )
        ]

    keyed_docs = docs.select(document_key().alias("key"), "text")
    shard_matches = []
    with working_folder(docs.sparkSession) as folder:
        windows = store(windows, folder)
        for shard in range(n_shards):
            scanner = _broadcast_scanner(
                windows.filter(
                    pmod(xxhash64("window", "item_id"), lit(n_shards)) == shard
                )
            )
            shard_matches.append(
                store(
                    _scan(keyed_docs, scanner).filter(size("spans") > 0).drop("text"),
                    folder,
                )
            )
            scanner.destroy()
        agg_exprs = (
            array_sort(array_distinct(flatten(collect_set(name)))).alias(name)
            for name in _ARRAY_COLUMNS
        )
        matches = reduce(DataFrame.union, shard_matches).groupBy("key").agg(*agg_exprs)
        matches = store(
            with_derived_columns(matches, "spans", merge_batch_spans, _SPANS_DDL)
        )
    rows = docs.drop("n_words", *_ARRAY_COLUMNS).select(
        document_key().alias("key"), struct("*").alias("row")
    )
    return join_dimension(rows, matches, ["key"], "left").select(
        "row.*",
        zeroifnull(regexp_count("row.text", lit(WORD_PATTERN)))
        .cast("bigint")
        .alias("n_words"),
        *(coalesce(name, array()).alias(name) for name in _ARRAY_COLUMNS),
    )
