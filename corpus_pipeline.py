"""Filter, deduplicate and tokenize raw documents into a training corpus.

Each stage takes a SparkSession, the previous stage's output, and the directory of input tables.
Every stage except the last preserves its input columns.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size

from cardlake.llm import tables
from cardlake.llm.dedup.jaccard_join import JaccardJoin
from cardlake.llm.dedup.lines import strip_repeated_lines
from cardlake.llm.filters.decontamination import drop_contaminated
from cardlake.llm.filters.quality import QualityModel, is_held_out
from cardlake.llm.support.steps import store, load_or_materialize
from cardlake.llm.tokens.byte_bpe import Vocabulary, encode_documents
from cardlake.llm.tokens.files import BYTE_RANKS_FILE, tokenizer_path
from cardlake.session import build_session
from cardlake.sources.inputs import read_input
from cardlake.sources.scratch import working_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on ``labels`` and drop documents scoring below 0.5, including null and blank texts."""
    train_labels = read_input(spark, sf_dir, tables.LABELS).filter(~is_held_out())
    return QualityModel.fit(docs, train_labels).keep_good(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans, drop documents left empty, and recompute ``n_chars``."""
    return strip_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the first document of each connected component (5-word shingle Jaccard >= 0.8)."""
    return JaccardJoin(words=5, percent=80).keep_one_per_component(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item. Null texts are kept."""
    return drop_contaminated(docs, read_input(spark, sf_dir, tables.BENCHMARK))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as byte-level BPE ``ids`` (no tokens for null text) and flag whether they round-trip."""
    texts = docs.select(
        "doc_id", "text", sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    )
    encoded = encode_documents(
        texts, Vocabulary.load(tokenizer_path(BYTE_RANKS_FILE)), decode_again=True
    )
    round_trips = (sha2("decoded", 256) == col("text_sha256")).alias("round_trips")
    return encoded.select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids", round_trips
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_input(spark, sf_dir, tables.DOCUMENTS)
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with working_folder(spark) as work_dir:
        for stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir), work_dir)
        return store(final_stage(spark, docs, sf_dir))


def run_resumable(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage under ``output`` and return the results by stage name.

    Stages completed by an earlier run are skipped, so an interrupted job resumes where it left
    off. Use a new ``output`` directory if the inputs change.
    """
    docs = read_input(spark, sf_dir, tables.DOCUMENTS)
    results = {}
    for name, stage in STAGES:
        docs = results[name] = load_or_materialize(
            spark, f"{output}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return results


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and tokenize a corpus; resume if stopped."
    )
    parser.add_argument(
        "tables", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for each stage's result")
    args = parser.parse_args()
    for name, df in run_resumable(build_session(), args.tables, args.output).items():
        print(f"{name}: {df.count()} documents")


if __name__ == "__main__":
    main()
