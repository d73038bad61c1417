"""Deduplicate sequences of lines across a corpus, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    get,
    inline,
    lit,
    md5,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from cardlake.llm.support.columns import document_key, index_range, let
from cardlake.llm.support.steps import (
    broadcast_if_small,
    apply_preserving_columns,
    store,
)
from cardlake.operators.execution import with_columns_once
from cardlake.operators.joins import join_dimension
from cardlake.sources.scratch import working_folder

_TRIM_CHARS = " \t\r\f\v"


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove all but the first occurrence of each window of ``width`` consecutive lines from ``docs``.

    Windows overlap, skip blank lines, and ignore each line's leading and trailing whitespace.
    Occurrences are ordered by ``doc_id`` (nulls last) and then by line number, so duplicates
    within a document are also removed. Every line covered by a duplicate window is removed.
    ``removed_lines`` lists the merged, zero-based ``[start, stop)`` ranges, and ``n_removed``
    counts their lines. Existing columns with these two names are replaced; others pass through.

    Every row is returned, with empty text if all its lines are removed. Null texts and texts with
    fewer than ``width`` lines are unchanged. Rows with the same ID and text count as one document.
    Rows with the same ID but different text are ordered by a hash of the text.
    """
    if width < 1:
        raise ValueError(f"width must be at least 1, not {width}")
    with working_folder(docs.sparkSession) as folder:
        # Compute the key before exploding, or Spark would rehash the text for every window.
        windows = docs.select(document_key().alias("key"), "text").select(
            "key", inline(_line_windows(width))
        )
        duplicates = broadcast_if_small(
            store(_find_duplicate_windows(store(windows, folder))),
            128 + 32 * size("later"),
        )

    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    ranges = coalesce(_merge_windows(col("later")), array())
    docs_with_ranges = join_dimension(keyed_docs, duplicates, ["key"], "left").select(
        "row", ranges.alias("ranges")
    )
    text, ranges = col("row.text"), col("ranges")
    updates = {
        "text": when(size(ranges) > 0, _remove_line_ranges(text, ranges)).otherwise(
            text
        ),
        "removed_lines": ranges,
        "n_removed": aggregate(
            ranges,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["stop"] - span["start"],
        ),
    }
    columns = {
        name: col("row")[name]
        for name in docs.drop("removed_lines", "n_removed").columns
    } | updates
    return docs_with_ranges.select(
        *(column.alias(name) for name, column in columns.items())
    )


def strip_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Apply ``remove_repeated_lines`` without adding columns, and drop rows that become blank."""
    should_keep = (col("n_removed") == 0) | col("text").rlike(r"\S")

    def deduplicate_lines(texts: DataFrame) -> DataFrame:
        deduped = remove_repeated_lines(texts, width)
        return (
            with_columns_once(deduped, kept=struct("*"))
            .select("kept.*")
            .filter(should_keep)
        )

    return apply_preserving_columns(docs, deduplicate_lines)


def _line_windows(width: int) -> Column:
    """Return the 128-bit digest and line range of each sliding window of lines in ``text``."""

    def build_windows(lines: Column) -> Column:
        def build_window(start: Column) -> Column:
            line_digests = [lines[start + offset]["digest"] for offset in range(width)]
            return struct(
                unhex(md5(concat(*line_digests))).alias("digest"),
                lines[start]["number"].alias("start"),
                (lines[start + width - 1]["number"] + 1).alias("stop"),
            )

        return transform(index_range(size(lines) - width + 1), build_window)

    def hash_line(line: Column, line_number: Column) -> Column:
        return when(
            line != "", struct(line_number.alias("number"), md5(line).alias("digest"))
        )

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_TRIM_CHARS))
    )
    return let(array_compact(transform(trimmed_lines, hash_line)), build_windows)


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return, per document ``key``, the sorted line ranges of windows that have an earlier occurrence.

    The first occurrence is found with ``min``, which is partially aggregated before the shuffle, and
    the join back can split a skewed digest. No task has to collect all occurrences of a window.
    """
    position = struct("key", "start")
    repeated_digests = (
        windows.groupBy("digest")
        .agg(F.min(position).alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = join_dimension(
        windows, repeated_digests, ["digest"], where=position != col("first")
    )
    return duplicates.groupBy("key").agg(
        sort_array(collect_set(struct("start", "stop"))).alias("later")
    )


def _merge_windows(windows: Column) -> Column:
    """Merge adjacent or overlapping windows. Both their starts and their stops must be in ascending order."""

    def is_gap_before(index: Column) -> Column:
        return coalesce(
            get(windows, index - 1)["stop"] < get(windows, index)["start"], lit(True)
        )

    first_windows = F.filter(windows, lambda _, index: is_gap_before(index))
    last_windows = F.filter(windows, lambda _, index: is_gap_before(index + 1))
    return zip_with(
        first_windows,
        last_windows,
        lambda first, last: first.withField("stop", last["stop"]),
    )


def _remove_line_ranges(text: Column, ranges: Column) -> Column:
    """Remove the lines covered by ``ranges`` from ``text``."""

    def get_remaining_lines(lines: Column) -> Column:
        def get_gap_lines(index: Column) -> Column:
            start = zeroifnull(get(ranges, index - 1)["stop"])
            stop = coalesce(get(ranges, index)["start"], size(lines))
            return transform(
                index_range(stop - start), lambda offset: lines[start + offset]
            )

        return flatten(transform(index_range(size(ranges) + 1), get_gap_lines))

    return array_join(let(split(text, "\n"), get_remaining_lines), "\n")
