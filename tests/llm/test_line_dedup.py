"""Test line deduplication against a sequential reference implementation."""

from __future__ import annotations

import pytest

from cardlake.llm.dedup.lines import remove_repeated_lines, strip_repeated_lines
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_documents_df_with_ids,
    with_conflicting_columns,
)


def reference_deduplicate_lines(texts, window_size):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (i, line.strip(" \t\r\f\v"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r\f\v")
        ]
        for start in range(len(non_blank) - window_size + 1):
            line_numbers, window = zip(*non_blank[start : start + window_size])
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        yield doc_id, text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


@pytest.mark.parametrize("width", [1, 3])
def test_removes_duplicates_after_first_occurrence(spark, chance, width):
    lines = ["a", " a\r", "A", "b", "c", "d é", "😀", "e", "ab", "", "  "]
    texts = [
        "\n".join(chance.choices(lines, k=chance.randrange(14))) for _ in range(200)
    ]
    long_text = "\n".join(f"line {i % 15_000}" for i in range(40_000))
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text]
    result_df = remove_repeated_lines(create_documents_df(spark, texts), width)
    assert_rows(
        result_df.select("doc_id", "text", "n_removed"),
        reference_deduplicate_lines(texts, width),
    )


def test_overlapping_windows_merge_into_ranges(spark):
    docs_df = create_documents_df(
        spark, ["a\nb\nc\nd", "x\na\nb\nc\nd\ny\nb\n\nc\nd\na\nb"]
    )
    result_df = (
        remove_repeated_lines(docs_df)
        .filter("doc_id = 1")
        .select("text", "removed_lines")
    )
    assert_rows(result_df, [("x\ny\na\nb", [(1, 5), (6, 10)])])


def test_duplicate_rows_null_ids_and_extra_columns(spark):
    passage = "a\nb\nc"
    rows = [
        (3, passage),
        (3, passage),
        (None, passage + "\nown"),
        (4, passage + "\n"),
        (5, None),
        (6, ""),
    ]
    docs_df = create_documents_df_with_ids(spark, rows)
    expected_df = create_documents_df_with_ids(
        spark, [(3, passage), (3, passage), (None, "own"), (5, None), (6, "")]
    )
    assert_rows(
        strip_repeated_lines(with_conflicting_columns(docs_df)),
        with_conflicting_columns(expected_df),
    )
    counts_df = remove_repeated_lines(with_conflicting_columns(docs_df)).select(
        "n_removed", "key"
    )
    assert_rows(counts_df, [(count, "mine") for count in (0, 0, 3, 3, 0, 0)])


def test_deduplicates_passage_across_texts_with_same_id(spark):
    result_df = remove_repeated_lines(
        create_documents_df_with_ids(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert_rows(result_df.select("n_removed"), [(0,), (3,)])


def test_empty_table(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).isEmpty()
