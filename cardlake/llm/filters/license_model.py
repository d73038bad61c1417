"""Train the license classifier: multinomial logistic regression over sparse word n-grams.

Training examples are generated from template excerpts, augmented with common prefixes, suffixes,
background text and word dropout. Hard negatives, random template words and background text make up
the ``unknown`` class.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np

from cardlake.llm.filters.license_notices import (
    NOTICE_SUFFIXES,
    HARD_NEGATIVES,
    NOTICE_PREFIXES,
)
from cardlake.llm.support.lbfgs import minimize

UNKNOWN = "unknown"

# Tokens are runs of digits and Latin letters. The pattern behaves the same in Python and Java.
WORD_SEPARATOR_PATTERN = r"[^a-z0-9ß-ɏ]+"

_EXAMPLES_PER_WORD = 2
_UNKNOWN_EXAMPLES = 1200
_WORD_DROPOUT_RATE = 0.04
_MIN_EXCERPT_LENGTH = 11
_REG_PARAM = 3e-5


def tokenize(text: str) -> list[str]:
    return [word for word in re.split(WORD_SEPARATOR_PATTERN, text.lower()) if word]


def extract_bigrams(words: Sequence[str]) -> set[str]:
    return {" ".join(pair) for pair in pairwise(words)}


def extract_ngrams(words: Sequence[str]) -> set[str]:
    return {*words, *extract_bigrams(words)}


def build_vocabulary(templates: Mapping[str, Sequence[str]]) -> list[str]:
    """Return the sorted unigrams and bigrams used as features. The model ignores all other n-grams."""
    texts = chain(*templates.values(), NOTICE_PREFIXES, NOTICE_SUFFIXES, HARD_NEGATIVES)
    return sorted({ngram for text in texts for ngram in extract_ngrams(tokenize(text))})


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated linear model. A paragraph's logits are ``bias`` plus the ``weights`` of each of its n-grams."""

    classes: list[str]
    bias: list[float]
    weights: dict[str, list[float]]

    @classmethod
    def fit(
        cls,
        templates: Mapping[str, Sequence[str]],
        background: Sequence[set[str]],
        seed: int = 0,
    ) -> LicenseModel:
        """Train and calibrate on separate samples. ``background`` holds the n-grams of non-license paragraphs."""
        classes = [UNKNOWN, *templates]
        vocabulary = build_vocabulary(templates)
        rng = random.Random(seed)
        train_set, calibration_set = (
            _Examples(
                _generate_examples(templates, background[split::2], rng),
                classes,
                vocabulary,
            )
            for split in (0, 1)
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, grad = train_set.cross_entropy(
                train_set.scores(params.reshape(len(classes), -1))
            )
            return (
                loss + _REG_PARAM / 2 * params @ params,
                train_set.per_feature(grad).ravel() + _REG_PARAM * params,
            )

        initial_params = np.zeros(len(classes) * (len(vocabulary) + 1))
        weights = _calibrate_weights(
            minimize(objective, initial_params, tolerance=1e-5).reshape(
                len(classes), -1
            ),
            calibration_set,
        )
        bias, *ngram_weights = weights.T.round(3).tolist()
        return cls(classes, bias, dict(zip(vocabulary, ngram_weights)))


class _Examples:
    """Labeled n-gram sets as a sparse matrix. Feature 0 is the intercept; scores have one row per class."""

    def __init__(
        self,
        examples: Iterable[tuple[str, set[str]]],
        classes: list[str],
        vocabulary: list[str],
    ) -> None:
        feature_index = {ngram: index for index, ngram in enumerate(vocabulary, 1)}
        labels, ngram_sets = zip(*examples)
        rows = [
            [
                0,
                *sorted(
                    feature_index[ngram] for ngram in ngrams if ngram in feature_index
                ),
            ]
            for ngrams in ngram_sets
        ]
        self.n_features = len(vocabulary) + 1
        self.features = np.concatenate(rows)
        self.example_of = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
        self.truth = np.array(classes)[:, None] == np.array(labels)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(self.example_of, row[self.features]) for row in weights]
        )

    def per_feature(self, grad: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(self.features, row[self.example_of], self.n_features)
                for row in grad
            ]
        )

    def cross_entropy(self, logits: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean cross-entropy loss and its gradient with respect to the logits."""
        shifted = logits - logits.max(axis=0)
        log_probs = shifted - np.log(np.exp(shifted).sum(axis=0))
        return (
            -log_probs[self.truth].mean(),
            (np.exp(log_probs) - self.truth) / logits.shape[1],
        )


def _calibrate_weights(weights: np.ndarray, calibration_set: _Examples) -> np.ndarray:
    """Apply temperature scaling and shift the unknown class's bias to minimize loss on held-out examples."""
    logits = calibration_set.scores(weights)
    is_unknown = (np.arange(len(weights)) == 0)[:, None]

    def objective(scale_and_shift: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grad = calibration_set.cross_entropy(
            scale_and_shift[0] * logits + scale_and_shift[1] * is_unknown
        )
        return loss, np.array([(grad * logits).sum(), grad[0].sum()])

    scale, shift = minimize(objective, np.array([1.0, 0.0]))
    calibrated = scale * weights
    calibrated[0, 0] += shift
    return calibrated


def _generate_examples(
    templates: Mapping[str, Sequence[str]],
    background: Sequence[set[str]],
    rng: random.Random,
) -> Iterable[tuple[str, set[str]]]:
    def extract_noisy_ngrams(words: Sequence[str]) -> set[str]:
        background_ngrams = (
            rng.choice(background) if background and rng.random() < 0.5 else set()
        )
        return (
            extract_ngrams(
                [word for word in words if rng.random() > _WORD_DROPOUT_RATE]
            )
            | background_ngrams
        )

    def tokenize_with_boilerplate(text: str) -> list[str]:
        prefix, suffix = (
            rng.choice(choices) if rng.random() < 0.6 else ""
            for choices in (NOTICE_PREFIXES, NOTICE_SUFFIXES)
        )
        return tokenize(f"{prefix} {text} {suffix}")

    def sample_excerpt(template: str) -> str:
        words = tokenize(template)
        length = rng.randint(min(len(words), _MIN_EXCERPT_LENGTH), len(words))
        return " ".join(words[rng.randint(0, len(words) - length) :][:length])

    for family, family_templates in templates.items():
        for template in family_templates:
            for _ in range(
                _EXAMPLES_PER_WORD * max(len(tokenize(template)), _MIN_EXCERPT_LENGTH)
            ):
                yield family, extract_noisy_ngrams(
                    tokenize_with_boilerplate(sample_excerpt(template))
                )
    all_templates = list(chain(*templates.values()))
    for _ in range(_UNKNOWN_EXAMPLES // 3):
        yield UNKNOWN, extract_noisy_ngrams(tokenize(rng.choice(HARD_NEGATIVES)))
        yield UNKNOWN, extract_noisy_ngrams(
            tokenize_with_boilerplate(
                rng.choice(["", "under the", "under the terms of the"])
            )
        )
        yield UNKNOWN, extract_noisy_ngrams([]) | set(
            rng.choices(tokenize(rng.choice(all_templates)), k=rng.randrange(8))
        )
    yield from ((UNKNOWN, ngrams) for ngrams in background)
