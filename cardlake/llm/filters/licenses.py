"""Detect license notices in documents using only built-in Spark functions.

A classifier predicts the most likely license family for each paragraph, or ``unknown``. A prediction
is confirmed only if the paragraph also closely matches one of that family's templates. The model is
embedded in the query plan as a literal, so a scan is a single projection with no shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    concat,
    crc32,
    element_at,
    exp,
    get,
    lit,
    lower,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cardlake.llm.filters import license_notices
from cardlake.llm.filters.license_model import (
    UNKNOWN,
    WORD_SEPARATOR_PATTERN,
    LicenseModel,
    extract_bigrams,
    build_vocabulary,
    tokenize,
)
from cardlake.llm.support.columns import nested_literal, let
from cardlake.llm.support.sampling import bounded_sample

# Matches a newline that follows a sentence end or precedes a blank line, so wrapped lines aren't split.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)\s*"

_NGRAMS_PER_BUCKET = 4


@dataclass(frozen=True)
class LicenseScanner:
    """A fitted license classifier and the bigrams of each family's templates.

    A prediction is confirmed if the paragraph contains at least a ``min_match`` fraction of one template's bigrams.
    """

    model: LicenseModel
    templates: dict[str, list[list[str]]]
    min_match: float

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        templates: Mapping[str, Sequence[str]] | None = None,
        max_paragraphs: int = 2000,
        min_match: float = 0.8,
    ) -> LicenseScanner:
        """Train on ``templates`` (common public licenses by default), using ``docs_df`` as background text.

        Up to ``max_paragraphs`` paragraphs are sampled from ``docs_df`` as examples of the unknown
        class. Any that match a template are excluded.
        """
        templates = templates or license_notices.templates()
        bigrams_by_family = {
            family: [sorted(extract_bigrams(tokenize(text))) for text in texts]
            for family, texts in templates.items()
        }
        if UNKNOWN in bigrams_by_family or not all(
            family_bigrams and all(family_bigrams)
            for family_bigrams in bigrams_by_family.values()
        ):
            raise ValueError(
                f"each family needs templates of two or more words, and none may be named {UNKNOWN}"
            )
        template_bigrams = [
            bigrams
            for family_bigrams in bigrams_by_family.values()
            for bigrams in family_bigrams
        ]
        background = [
            ngrams
            for ngrams in _sample_paragraphs(
                docs_df, build_vocabulary(templates), max_paragraphs
            )
            if all(
                len(ngrams.intersection(bigrams)) < min_match * len(bigrams)
                for bigrams in template_bigrams
            )
        ]
        return cls(
            LicenseModel.fit(templates, background), bigrams_by_family, min_match
        )

    def scan(self, docs_df: DataFrame) -> DataFrame:
        """Classify every paragraph of ``text`` and add the detected licenses to ``docs_df``.

        - ``findings``: one entry per paragraph (zero-indexed) not classified as unknown, with its
          ``family``, calibrated ``probability``, ``template_match`` and ``confirmed`` flag;
        - ``licenses``: the confirmed families, sorted;
        - ``license``: the most probable confirmed family (ties go to the last alphabetically), or ``unknown``.

        Null or empty text has no findings. Existing columns with these names are replaced; others pass through.
        """
        confirmed = F.filter("findings", lambda finding: finding["confirmed"])
        candidates = transform(
            confirmed,
            lambda finding: struct(
                finding["probability"], finding["family"].alias("name")
            ),
        )
        best_candidate = array_max(candidates)
        findings_df = docs_df.withColumn(
            "findings", array_compact(transform(_split_paragraphs(), self._finding))
        )
        return findings_df.withColumns(
            {
                "licenses": sort_array(array_distinct(confirmed["family"])),
                "license": coalesce(best_candidate["name"], lit(UNKNOWN)),
            }
        )

    def _finding(self, paragraph: Column, index: Column) -> Column:
        def build_finding(ngrams: Column, logits: Column) -> Column:
            max_logit = array_max(logits)
            family = element_at(
                lit(self.model.classes), array_position(logits, max_logit).cast("int")
            )
            softmax_denominator = aggregate(
                logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
            )
            match_ratio = self._template_match(ngrams, family)
            finding = struct(
                index.alias("paragraph"),
                family.alias("family"),
                (1 / softmax_denominator).alias("probability"),
                match_ratio.alias("template_match"),
                (match_ratio >= self.min_match).alias("confirmed"),
            )
            return when(max_logit > logits[0], finding)

        def classify(ngrams: Column) -> Column:
            return let(
                self._scores(ngrams), lambda logits: build_finding(ngrams, logits)
            )

        return let(_in_vocabulary_ngrams(paragraph, self.model.weights), classify)

    def _scores(self, ngrams: Column) -> Column:
        # Spark map lookups are linear scans, so hash the weights into many small buckets.
        buckets: list[dict[str, list[float]]] = [
            {} for _ in range(len(self.model.weights) // _NGRAMS_PER_BUCKET + 1)
        ]
        for ngram, weights in self.model.weights.items():
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
        weight_table = nested_literal(buckets, "array<map<string, array<double>>>")

        def add_weights(logits: Column, ngram: Column) -> Column:
            weights = weight_table[(crc32(ngram) % len(buckets)).cast("int")][ngram]
            return zip_with(logits, weights, lambda logit, weight: logit + weight)

        return aggregate(
            ngrams, nested_literal(self.model.bias, "array<double>"), add_weights
        )

    def _template_match(self, ngrams: Column, family: Column) -> Column:
        """Return the fraction of the family's best-matching template's bigrams found in ``ngrams``."""
        family_bigrams = nested_literal(
            self.templates, "map<string, array<array<string>>>"
        )[family]
        return array_max(
            transform(
                family_bigrams,
                lambda bigrams: size(array_intersect(bigrams, ngrams)) / size(bigrams),
            )
        )


def _split_paragraphs() -> Column:
    return split(coalesce("text", lit("")), _PARAGRAPH_BREAK)


def _in_vocabulary_ngrams(paragraph: Column, vocabulary: Collection[str]) -> Column:
    """Return the paragraph's distinct unigrams and bigrams that are in the vocabulary."""
    vocab_unigrams, vocab_bigrams = (
        [ngram for ngram in vocabulary if (" " in ngram) == is_bigram]
        for is_bigram in (False, True)
    )

    def build_ngrams(words: Column) -> Column:
        def get_ngrams_at(indices: Column) -> Column:
            bigrams = transform(
                indices, lambda i: concat(words[i], lit(" "), get(words, i + 1))
            )
            unigrams = transform(indices, lambda i: words[i])
            return concat(
                unigrams, F.filter(bigrams, lambda bigram: bigram.isin(vocab_bigrams))
            )

        indices = sequence(lit(0), size(words) - 1)
        return let(
            F.filter(indices, lambda i: words[i].isin(vocab_unigrams)), get_ngrams_at
        )

    return array_distinct(
        let(split(lower(paragraph), WORD_SEPARATOR_PATTERN), build_ngrams)
    )


def _sample_paragraphs(
    docs_df: DataFrame, vocabulary: Collection[str], max_documents: int
) -> list[set[str]]:
    """Sample up to ``max_documents`` documents and collect the in-vocabulary n-grams of one paragraph from each."""
    paragraph = let(
        _split_paragraphs(),
        lambda paragraphs: paragraphs[pmod(F.hash("text"), size(paragraphs))],
    )
    sample_df = bounded_sample(docs_df.select("text"), max_documents).select(
        _in_vocabulary_ngrams(paragraph, vocabulary)
    )
    return [set(ngrams) for (ngrams,) in sample_df.collect()]
