"""Train a classifier on manual reviews to predict whether a title matches the searched card.

Rule-based matching misses bulk lots, novelty items and misspellings. A logistic regression on the
rule outputs, a few finer-grained features and the title's remaining words handles those cases.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    concat,
    concat_ws,
    count,
    exists,
    isnotnull,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    substring_index,
    when,
)

from cardlake.errors import MissingDataError
from cardlake.functions.text import contains_phrase, word_ngrams_like, words
from cardlake.operators.execution import run_concurrently
from cardlake.operators.joins import join_dimension
from cardlake.plans.listings.titles import distinct_titles, rate_titles
from cardlake.sources import folders
from cardlake.sources.lake import Lake
from cardlake.sources.scratch import materialize

MODEL_FOLDER = "models/match_classifier"

# Reviews whose id is a multiple of this are held out for evaluation.
HOLD_OUT_EVERY = 5
HASHED_FEATURES = 2**14


@dataclass(frozen=True)
class EvaluationMetrics:
    """Model metrics on the held-out reviews. Scores are None if the holdout set is empty."""

    reviews: int
    area_under_roc: float | None
    accuracy: float | None


def train_classifier(
    lake: Lake,
    reviews: DataFrame,
    listings: DataFrame,
    cards: DataFrame,
    max_iterations: int = 200,
) -> tuple[PipelineModel, EvaluationMetrics]:
    """Fit, evaluate and save the model, using only labeled reviews of titles found in ``listings``.

    Warns if training reaches ``max_iterations`` before converging.
    """
    is_held_out = col("review_id") % HOLD_OUT_EVERY == 0
    labels = (
        reviews.filter(isnotnull("is_match"))
        .fillna({"title": ""})
        .groupBy(
            "card_id",
            "title",
            col("is_match").cast("double").alias("label"),
            is_held_out.alias("held_out"),
        )
        .agg(count("*").alias("weight"))
    )
    labeled_titles = join_dimension(
        labels, distinct_titles(listings), ["card_id", "title"], "left_semi"
    )
    features = rate_titles(labeled_titles, cards).select(
        _feature_tokens().alias("clues"), "label", "weight", "held_out"
    )

    # Add one featureless example per class so that training succeeds with any number of reviews.
    prior = lake.spark.range(0, 2, 1, 1).select(
        array(), col("id").cast("double"), lit(1), lit(False)
    )
    # Sort for a deterministic summation order, so the same reviews produce the same model.
    examples = materialize(
        features.union(prior).hint("rebalance").sortWithinPartitions(*features.columns)
    )

    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=HASHED_FEATURES, binary=True
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=0.0005,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    model = Pipeline(stages=[hashing_tf, regression]).fit(
        examples.filter(~col("held_out"))
    )
    if model.stages[-1].summary.totalIterations >= max_iterations:
        warnings.warn(
            f"the classifier has not converged in {max_iterations} iterations",
            RuntimeWarning,
            stacklevel=2,
        )
    metrics, _ = run_concurrently(
        lake.spark,
        lambda: _evaluate_classifier(model, examples.filter("held_out")),
        lambda: _save_classifier(lake, model),
    )
    return model, metrics


def load_classifier(lake: Lake) -> PipelineModel:
    """Load the latest published model, or raise ``MissingDataError`` if there is none."""
    folder = folders.current_version(lake.spark, f"{lake.root}/{MODEL_FOLDER}")
    if folder is None:
        raise MissingDataError(f"no match classifier is stored under {lake.root}")
    return PipelineModel.load(folder)


def score_titles(model: PipelineModel, rated_titles: DataFrame) -> DataFrame:
    """Return each rated title's match probability and its predicted label at a 0.5 threshold."""
    probability = vector_to_array("probability")[1]
    return model.transform(rated_titles.withColumn("clues", _feature_tokens())).select(
        "card_id",
        "title",
        "title_match_confidence",
        probability.alias("match_probability"),
        (probability >= 0.5).alias("predicted_match"),
    )


def _feature_tokens() -> Column:
    """Build an array of feature tokens from a rated title's rule outputs and remaining words."""
    normalized = col("title_normalized")
    name = col("base_name")
    is_fuzzy_match = exists(
        word_ngrams_like(normalized, name), lambda ngram: levenshtein(ngram, name) <= 2
    )
    name_token = (
        when(contains_phrase(normalized, name), "name:whole")
        .when(col("name_match"), "name:inside")
        .when(is_fuzzy_match, "name:near")
        .otherwise("name:absent")
    )
    unpadded_number = regexp_replace("title_number", r"(?<![0-9])0+", "")
    number_token = (
        when(col("number_match"), "number:same")
        .when(unpadded_number == col("card_number"), "number:padded")
        .when(~col("number_match"), "number:other")
        .when(
            contains_phrase(normalized, lower(substring_index("card_number", "/", 1))),
            "number:short",
        )
        .otherwise("number:absent")
    )
    set_token = when(col("set_match"), "set:named").otherwise("set:absent")
    rule_tokens = array(name_token, number_token, set_token)
    other_words = array_except(
        words(normalized), words(concat_ws(" ", name, "set_key"))
    )
    return concat(
        rule_tokens,
        array(
            array_join(rule_tokens, "+"),
            when(col("is_non_card"), "screen:caught").otherwise("screen:passed"),
        ),
        F.filter(other_words, lambda word: ~word.rlike("^[0-9]+$")),
    )


def _save_classifier(lake: Lake, model: PipelineModel) -> None:
    folder = folders.next_version(lake.spark, f"{lake.root}/{MODEL_FOLDER}")
    model.save(folder)
    folders.publish_version(lake.spark, folder)


def _evaluate_classifier(
    model: PipelineModel, held_out: DataFrame
) -> EvaluationMetrics:
    scored = model.transform(held_out)
    is_correct = col("prediction") == col("label")
    total, correct = scored.select(
        F.sum("weight"), F.sum(col("weight") * is_correct.cast("int"))
    ).first()
    if not total:
        return EvaluationMetrics(0, None, None)
    return EvaluationMetrics(
        total,
        BinaryClassificationEvaluator(weightCol="weight").evaluate(scored),
        correct / total,
    )
