"""Score document quality by classifying each line as good or bad.

A conditional random field (CRF) uses the features of each line and its neighbors, and models the
tendency of adjacent lines to share a label. A short heading is therefore good within prose but bad
within a menu. A document's score is the expected fraction of its text that is in good lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, isnotnull, xxhash64

from cardlake.llm.filters.crf import BinaryCrf, SequenceLayout
from cardlake.llm.filters.line_features import N_FEATURES, Lines
from cardlake.llm.support.batches import (
    with_derived_columns,
    to_list_array,
    lengths_to_offsets,
)
from cardlake.llm.support.sampling import bounded_sample
from cardlake.llm.support.steps import apply_preserving_columns

# Clip features to this many standard deviations so that an outlier line can't dominate.
_FEATURE_CLIP = 8.0
_MIN_FEATURE_SCALE = 0.02


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic one-third evaluation split. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


@dataclass(frozen=True)
class QualityModel:
    """A fitted line classifier with a few dozen parameters. Scores depend only on the document's text."""

    mean: np.ndarray
    spread: np.ndarray
    crf: BinaryCrf

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_documents: int = 10_000,
        max_lines: int = 64,
        reg_param: float = 1e-4,
    ) -> QualityModel:
        """Train on ``labels_df``, which maps ``doc_id`` to a ``quality`` of 1 (good) or 0 (bad).

        Training samples up to ``max_documents`` documents and uses up to ``max_lines`` lines of each.
        Lines inherit their document's label. Two of every three documents are concatenated into one
        sequence, so that the training data also includes quality transitions within a text.

        Null, out-of-range and unmatched labels are ignored, and conflicting labels are both used.
        With no labels, every line gets a probability of 0.5.
        """
        examples = _sample_labelled_lines(docs_df, labels_df, max_documents, max_lines)
        features = np.concatenate(
            [
                np.empty((0, N_FEATURES)),
                *(line_features for line_features, _ in examples),
            ]
        )
        line_counts = [len(line_features) for line_features, _ in examples]
        line_labels = np.repeat(
            np.array([label for _, label in examples], int), line_counts
        )
        layout = SequenceLayout(
            np.diff(np.delete(lengths_to_offsets(line_counts), slice(1, -1, 3)))
        )

        mean = features.sum(axis=0) / max(len(features), 1)
        std = np.sqrt(
            np.square(features - mean).sum(axis=0) / max(len(features), 1)
        ).clip(_MIN_FEATURE_SCALE)
        return cls(
            mean,
            std,
            BinaryCrf.fit(
                _build_design_matrix(features, mean, std, layout),
                line_labels,
                layout,
                reg_param,
            ),
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add ``line_scores`` and ``score`` to ``docs_df``, both ranging from 0 (bad) to 1 (good).

        ``line_scores`` holds the probability that each line of the full text is good, or null if blank.
        ``score`` is their length-weighted mean. Null, empty or blank text scores 0. Existing columns
        with these names are replaced; others pass through. No shuffle is required.
        """
        return with_derived_columns(
            docs_df, "text", self._scores, "line_scores array<double>, score double"
        )

    def keep_good(self, docs_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs_df`` to rows that score at least ``threshold``, leaving their columns unchanged."""
        return apply_preserving_columns(
            docs_df, lambda df: self.score(df).filter(col("score") >= threshold)
        )

    def _scores(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        lines = Lines.of(texts)
        layout = SequenceLayout(lines.per_text())
        _, good_probs, _ = self.crf.infer(
            _build_design_matrix(lines.features, self.mean, self.spread, layout), layout
        )
        doc_scores = lines.per_text(good_probs * lines.lengths) / np.maximum(
            lines.per_text(lines.lengths), 1
        )
        line_scores = np.zeros(len(lines.is_blank))
        line_scores[~lines.is_blank] = good_probs
        return [
            to_list_array(pa.array(line_scores, mask=lines.is_blank), lines.offsets),
            doc_scores,
        ]


def _build_design_matrix(
    features: np.ndarray, mean: np.ndarray, std: np.ndarray, layout: SequenceLayout
) -> np.ndarray:
    return layout.with_neighbours(
        ((features - mean) / std).clip(-_FEATURE_CLIP, _FEATURE_CLIP)
    )


def _sample_labelled_lines(
    docs_df: DataFrame, labels_df: DataFrame, max_documents: int, max_lines: int
) -> list[tuple[np.ndarray, int]]:
    """Collect the line features and label of each sampled document, ordered deterministically by content hash."""

    def extract_packed_features(texts: pa.Array) -> list[pa.Array]:
        lines = Lines.of(texts)
        features_per_doc = np.split(lines.features, np.cumsum(lines.per_text())[:-1])
        return [
            pa.array(
                [features[:max_lines].tobytes() for features in features_per_doc],
                pa.binary(),
            )
        ]

    valid_labels_df = labels_df.filter(
        col("quality").isin(0, 1) & isnotnull("doc_id")
    ).select("doc_id", "quality")
    sample_df = docs_df.select("doc_id", "text").join(
        broadcast(bounded_sample(valid_labels_df, max_documents)), "doc_id"
    )
    features_df = with_derived_columns(
        sample_df, "text", extract_packed_features, "features binary", keep_source=False
    )
    rows = (
        features_df.distinct()
        .orderBy(xxhash64("features", "quality", "doc_id"))
        .limit(max_documents)
        .collect()
    )
    return [
        (np.frombuffer(row.features).reshape(-1, N_FEATURES), row.quality)
        for row in rows
    ]
