"""Test decontamination against a brute-force n-gram search."""

from __future__ import annotations

import itertools
import re

import pytest

from cardlake.llm.filters.decontamination import drop_contaminated, find_contamination
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_documents_df_with_ids,
    with_conflicting_columns,
    words,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated")


def items(spark, rows):
    return create_df(spark, "item_id bigint, text string", rows)


def find_words(text):
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def compute_expected_contamination(texts, benchmark, ngram_size):
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        item_words = [word[0] for word in find_words(text)]
        for start in range(
            max(len(item_words) - ngram_size + 1, min(len(item_words), 1))
        ):
            item_ids_by_ngram.setdefault(
                tuple(item_words[start : start + ngram_size]), set()
            ).add(item_id)
    for doc_id, text in enumerate(texts):
        doc_words, hits, matched_item_ids = find_words(text), set(), set()
        for start, length in itertools.product(
            range(len(doc_words)), range(1, ngram_size + 1)
        ):
            if (
                ngram := tuple(word[0] for word in doc_words[start : start + length])
            ) in item_ids_by_ngram:
                hits.update(range(start, start + len(ngram)))
                matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        bounds = zip(
            sorted(pos for pos in hits if pos - 1 not in hits),
            sorted(pos for pos in hits if pos + 1 not in hits),
        )
        spans = [
            (first, last + 1, doc_words[first].start(), doc_words[last].end())
            for first, last in bounds
        ]
        yield doc_id, len(doc_words), len(hits), sorted(
            map(str, matched_item_ids)
        ), spans, bool(hits)


@pytest.mark.parametrize("automaton_bytes", [2**20, 500])
def test_hits_item_ids_and_spans_match_brute_force(spark, chance, automaton_bytes):
    def generate_text(num_words):
        variants = (
            chance.choice([word, word.upper()]).replace("3", "é😀")
            for word in words(chance, num_words, 7)
        )
        return "".join(
            word + chance.choice([" ", ", ", "\n", "_", " -- "]) for word in variants
        )

    benchmark = [(i % 15, generate_text(chance.randrange(2, 11))) for i in range(20)]
    benchmark += [(20, None), (21, "?!"), (22, "x"), (22, "x"), (None, "two words")]
    texts = [
        *(generate_text(chance.randrange(40)) for _ in range(200)),
        *EDGE_CASE_TEXTS,
        generate_text(30_000),
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        items(spark, benchmark),
        4,
        automaton_bytes=automaton_bytes,
    )
    assert_rows(
        result_df.select(*RESULT_COLUMNS),
        compute_expected_contamination(texts, benchmark, 4),
    )


def test_matches_respect_column_and_word_boundaries(spark):
    item = "q1", "Is it blue or not?", "A cat"
    benchmark_df = create_df(
        spark, "item_id string, question string, answer string", [item]
    )
    texts = ["😀 so: IS-IT   blue! Yes.", "or not a", "a cats", "sofa cat", "(a cat)"]
    contaminated_df = find_contamination(
        create_documents_df(spark, texts), benchmark_df, 3, ["question", "answer"]
    ).filter("contaminated")
    matches = {
        row.doc_id: [row.text[span.start : span.stop] for span in row.spans]
        for row in contaminated_df.collect()
    }
    assert matches == {0: ["IS-IT   blue"], 4: ["a cat"]}


def test_preserves_uncontaminated_rows(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, None)]
    docs_df = with_conflicting_columns(
        create_documents_df_with_ids(
            spark, [*clean_rows, (1, "a leak here"), (None, "LEAK")]
        )
    )
    assert_rows(
        drop_contaminated(docs_df, items(spark, [(1, "leak")])),
        with_conflicting_columns(create_documents_df_with_ids(spark, clean_rows)),
    )
    assert_rows(
        find_contamination(docs_df, items(spark, [])).select("n_hit", "key"),
        [(0, "mine")] * 5,
    )


def test_empty_table(spark):
    assert find_contamination(
        create_documents_df(spark, []), items(spark, [(1, "leak")])
    ).isEmpty()
