"""Test the corpus pipeline stages individually and end to end. All texts are synthetic."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from cardlake.llm import tables
from tests.building import create_table_df, write_tables
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.test_quality import generate_line

_rng = random.Random(9)


def generate_prose(num_lines, separator="\n"):
    return separator.join(generate_line(_rng, True) for _ in range(num_lines))


LEAK = generate_prose(3, " ")
PASSAGE = generate_prose(4)
ESSAY = generate_prose(20, " ")
OWN = generate_prose(2)
CASES = {
    1000: f"{generate_prose(1)}\n{PASSAGE}",
    1001: f"{PASSAGE}\n{OWN}",
    1002: PASSAGE,
    1003: ESSAY,
    1004: ESSAY + " Tail.",
    1005: ESSAY,
    1006: f"{generate_prose(1)} {LEAK}",
    1007: generate_line(_rng, False),
    1008: None,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labeled_texts = {
        i: "\n".join(generate_line(_rng, i % 2) for _ in range(1 + i % 3))
        for i in range(200)
    }
    labeled_texts |= {i: generate_prose(i - 190, " ") for i in range(201, 220, 2)}
    rows_by_table = {
        tables.DOCUMENTS: [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in (labeled_texts | CASES).items()
        ],
        tables.LABELS: [
            {"doc_id": doc_id, "quality": doc_id % 2} for doc_id in labeled_texts
        ],
        tables.BENCHMARK: [{"item_id": 1, "text": LEAK}],
    }
    return write_tables(tmp_path_factory.mktemp("corpus"), rows_by_table)


def test_only_clean_first_occurrences_are_tokenized(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    retained_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in {1000: CASES[1000], 1001: OWN, 1003: ESSAY}.items()
    ]
    expected_df = corpus_pipeline.tokenize(
        spark, create_table_df(spark, tables.DOCUMENTS, retained_rows), folder
    )
    assert_rows(result_df.filter("doc_id >= 1000"), expected_df)
    assert_rows(
        result_df.filter("doc_id < 1000 AND round_trips").select("doc_id"),
        zip(range(1, 220, 2)),
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    def filter_test_cases(spark, docs_df, sf_dir):
        return docs_df.filter("doc_id >= 1000")

    def fail_during_write(spark, docs_df, sf_dir):
        return docs_df.filter("assert_true(doc_id < 1008) IS NULL")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("chosen", filter_test_cases), ("ids", fail_during_write)],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run_resumable(spark, folder, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("chosen", fail_during_write), ("ids", corpus_pipeline.tokenize)],
    )
    results = corpus_pipeline.run_resumable(spark, folder, str(tmp_path))
    assert_rows(results["ids"].select("doc_id"), zip(CASES))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(spark, folder, name, stage):
    rows = [
        {"doc_id": doc_id, "text": text}
        for text in [*EDGE_CASE_TEXTS, generate_prose(5000)]
        for doc_id in (None, 2000, 2000)
    ]
    docs_df = with_conflicting_columns(create_table_df(spark, tables.DOCUMENTS, rows))
    result_df = stage(spark, docs_df, folder)
    assert 0 < len(result_df.collect()) <= len(rows)
    assert name == "byte_bpe" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, create_table_df(spark, tables.DOCUMENTS, []), folder).isEmpty()
