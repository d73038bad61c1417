"""Run the corpus operators with production settings on a directory of the tables in ``cardlake.llm.tables``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from cardlake.llm import tables
from cardlake.llm.dedup.jaccard_join import JaccardJoin
from cardlake.llm.dedup.lines import remove_repeated_lines
from cardlake.llm.filters.decontamination import find_contamination
from cardlake.llm.filters.licenses import LicenseScanner
from cardlake.llm.filters.quality import QualityModel, is_held_out
from cardlake.llm.filters.urls import ALLOW, BLOCK, apply_url_rules, create_url_rules
from cardlake.llm.support.steps import ensure_parallelism
from cardlake.llm.tokens.byte_bpe import Vocabulary, encode_documents
from cardlake.llm.tokens.files import (
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    tokenizer_path,
)
from cardlake.llm.tokens.shards import (
    DocumentEncoder,
    read_token_shards,
    write_token_shards,
)
from cardlake.sources.inputs import read_input
from cardlake.sources.scratch import new_scratch_folder

EOS_TOKEN_ID = 1

URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 85% Jaccard similarity on 4-word shingles."""
    return JaccardJoin(words=4, percent=85).components(_read_texts(spark, data_dir))


def token_shard_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write binary token shards, read them back and return each document's offset, token count and checksum."""
    encoder = DocumentEncoder.load(
        tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
        splits_words=True,
    )
    shard_dir = new_scratch_folder(spark)
    write_token_shards(_read_texts(spark, data_dir), shard_dir, encoder)
    shards_df = read_token_shards(spark, shard_dir, packed=True)
    return shards_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    pages_df = read_input(spark, data_dir, tables.PAGES).select("page_id", "url")
    return apply_url_rules(pages_df, create_url_rules(spark, URL_RULES)).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the benchmark items matched in each document."""
    contamination_df = find_contamination(
        _read_texts(spark, data_dir), read_input(spark, data_dir, tables.BENCHMARK)
    )
    n_items = size("item_ids").cast("bigint").alias("n_items")
    items_sha256 = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", n_items, items_sha256, "contaminated"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out split's labels."""
    docs_df = _read_texts(spark, data_dir)
    labels_df = read_input(spark, data_dir, tables.LABELS)
    scored_df = QualityModel.fit(docs_df, labels_df.filter(~is_held_out())).score(
        docs_df
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families detected in each document, with paragraph-level findings."""
    docs_df = _read_texts(spark, data_dir)
    return (
        LicenseScanner.fit(docs_df)
        .scan(ensure_parallelism(docs_df))
        .select("doc_id", "license", "licenses", "findings")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line spans that already occur earlier in the corpus from each document."""
    return remove_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "text", "n_removed"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of the token IDs and the decoded text."""
    vocabulary = Vocabulary.load(tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    encoded_df = encode_documents(
        ensure_parallelism(_read_texts(spark, data_dir)), vocabulary, decode_again=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, tables.DOCUMENTS).select("doc_id", "text")
