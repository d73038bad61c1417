"""Test the CRF against enumeration of all label sequences, and the quality model on held-out documents."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from cardlake.llm.filters.crf import BinaryCrf, SequenceLayout
from cardlake.llm.filters.quality import QualityModel
from cardlake.llm.support.lbfgs import minimize
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_documents_df_with_ids,
    with_conflicting_columns,
)


def generate_line(rng, is_good):
    """Generate a synthetic sentence if ``is_good``, otherwise a low-quality line."""
    words = [
        "".join(rng.choices("aeiounrstl", k=rng.randrange(2, 9)))
        for _ in range(rng.randrange(6, 30))
    ]
    low_quality_lines = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join([words[0]] * len(words)),
    ]
    return (
        " ".join(words).capitalize() + "." if is_good else rng.choice(low_quality_lines)
    )


def text(rng, is_good):
    return "\n".join(
        rng.choice([generate_line(rng, is_good)] * 5 + ["Contents"])
        for _ in range(rng.randrange(3, 9))
    )


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, quality int", rows)


def scores(model, spark, texts):
    return sorted(model.score(create_documents_df(spark, texts)).drop("text").collect())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    edge_case_labels = [(None, 1), (0, None), (1, 7), (2, 1), (900, 0)]
    docs_df = create_documents_df(
        spark, [text(rng, i % 2) for i in range(300)] + [None, ""]
    )
    return QualityModel.fit(
        docs_df,
        create_labels_df(spark, [(i, i % 2) for i in range(302)] + edge_case_labels),
    )


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    lengths = [3, 0, 1, 4]
    crf = BinaryCrf(rng.normal(size=2), rng.normal(size=(2, 2)))
    features = rng.normal(size=(8, 2))
    label_sequences = np.array(list(itertools.product((0, 1), repeat=8)))
    transition_ids = (
        2 * label_sequences[:, [0, 1, 4, 5, 6]] + label_sequences[:, [1, 2, 5, 6, 7]]
    )
    weights = np.exp(
        label_sequences @ features @ crf.weights
        + crf.transitions.ravel()[transition_ids].sum(axis=1)
    )

    log_partition, marginals, transition_counts = crf.infer(
        features, SequenceLayout(np.array(lengths))
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert marginals == pytest.approx(weights @ label_sequences / weights.sum())
    assert transition_counts.ravel() == pytest.approx(
        [weights @ (transition_ids == i).sum(axis=1) / weights.sum() for i in range(4)]
    )


def test_minimizer_converges_or_warns():
    scales = np.array([1.0, 30.0, 900.0])

    def quadratic_objective(point):
        return scales @ (point - 2) ** 2, 2 * scales * (point - 2)

    assert minimize(quadratic_objective, np.zeros(3), tolerance=1e-12) == pytest.approx(
        [2, 2, 2], abs=1e-4
    )
    with pytest.warns(RuntimeWarning):
        minimize(quadratic_objective, np.zeros(3), max_steps=1)


def test_classifies_unseen_documents(spark, chance, model):
    scored_rows = scores(model, spark, [text(chance, i % 2) for i in range(200)])
    assert sum((row.score >= 0.5) == row.doc_id % 2 for row in scored_rows) >= 197


def test_lines_are_scored_and_weighted_by_length(spark, chance, model):
    lines = [generate_line(chance, is_good) for is_good in (1, 1, 1, 0, 0, 0)]
    (row,) = scores(model, spark, ["\n".join([*lines, "  "])])
    assert [round(score) for score in row.line_scores[:6]] == [
        1,
        1,
        1,
        0,
        0,
        0,
    ] and row.line_scores[6] is None
    assert row.score == pytest.approx(
        np.average(row.line_scores[:6], weights=list(map(len, lines)))
    )


def test_ambiguous_line_takes_label_of_adjacent_lines(spark, chance, model):
    texts = [
        f"{generate_line(chance, is_good)}\nContents\n{generate_line(chance, is_good)}"
        for is_good in (0, 1)
    ]
    assert [round(row.line_scores[1]) for row in scores(model, spark, texts)] == [0, 1]


def test_edge_case_and_long_texts(spark, chance, model):
    long_text = "\n".join(
        [generate_line(chance, False)] * 100 + [generate_line(chance, True)] * 20_000
    )
    doc_scores = [
        row.score for row in scores(model, spark, [*EDGE_CASE_TEXTS, long_text])
    ]
    assert (
        doc_scores[:4] == [0] * 4
        and all(0 <= score <= 1 for score in doc_scores)
        and doc_scores[-1] > 0.9
    )


def test_preserves_high_quality_rows(spark, chance, model):
    good_rows = [(1, text(chance, True))] * 2 + [(None, text(chance, True))]
    docs_df = with_conflicting_columns(
        create_documents_df_with_ids(
            spark, [*good_rows, (1, text(chance, False)), (2, None)]
        )
    )
    assert_rows(
        model.keep_good(docs_df),
        with_conflicting_columns(create_documents_df_with_ids(spark, good_rows)),
    )
    assert model.score(docs_df).filter("score < 0.5 AND key = 'mine'").count() == 2


def test_fit_without_labels_gives_neutral_scores(spark):
    docs_df = create_documents_df(spark, ["a | b", "Some words.\nMore of them."])
    assert_rows(
        QualityModel.fit(docs_df, create_labels_df(spark, []))
        .score(docs_df)
        .select("score"),
        [(0.5,)] * 2,
    )
    assert (
        QualityModel.fit(docs_df.limit(0), create_labels_df(spark, [(0, 1)]))
        .score(docs_df.limit(0))
        .isEmpty()
    )
