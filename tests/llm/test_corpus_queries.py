"""Test the corpus queries on generated tables against DuckDB, reference tokenizers and held-out labels."""

from __future__ import annotations

import struct
import zlib
from hashlib import sha256
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

from cardlake.llm import queries, tables
from cardlake.llm.tokens.files import WORD_TOKENIZER_FILE, tokenizer_path
from cardlake.sources.inputs import read_input
from tests.building import write_tables
from tests.comparing import assert_matches_sql, assert_rows
from tests.planning import forbidden_in_plans

PYTHON_OPERATORS = ("Python", "Pandas", "Arrow", "ExistingRDD")


@pytest.fixture(scope="module")
def texts(tiny_tables):
    return {
        row["doc_id"]: row["text"]
        for row in read_table_rows(tiny_tables, tables.DOCUMENTS)
    }


def read_table_rows(data_dir, table):
    return (
        pq.read_table(f"{data_dir}/{table.name}.parquet").sort_by("doc_id").to_pylist()
    )


def get_reference_token_ids(filename, texts):
    encodings = Tokenizer.from_file(tokenizer_path(filename)).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_components",
        "url_verdicts",
        "benchmark_contamination",
        "deduplicated_lines",
    ],
)
def test_query_matches_reference_sql(spark, small_tables, name):
    assert_matches_sql(getattr(queries, name)(spark, small_tables), name, small_tables)


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.license_findings, queries.deduplicated_lines],
)
def test_query_runs_no_python_on_executors(spark, tiny_tables, monkeypatch, query):
    monkeypatch.setattr(
        type(spark.range(0)),
        "rdd",
        property(lambda _: pytest.fail("the query asks for an RDD")),
    )
    with forbidden_in_plans(PYTHON_OPERATORS) as check_plan:
        check_plan(query(spark, tiny_tables))


def test_token_shard_checksums(spark, tiny_tables, texts):
    ids_per_doc = [
        [*ids, queries.EOS_TOKEN_ID]
        for ids in get_reference_token_ids(WORD_TOKENIZER_FILE, texts)
    ]
    checksums = (zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in ids_per_doc)
    expected = zip(
        texts,
        accumulate(map(len, ids_per_doc), initial=0),
        map(len, ids_per_doc),
        checksums,
    )
    assert_rows(queries.token_shard_checksums(spark, tiny_tables), expected)


def test_byte_bpe_round_trip(spark, tiny_tables, texts):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(
            texts.items(), get_reference_token_ids("byte_bpe_50k.json", texts)
        )
    ]
    assert_rows(queries.byte_bpe_round_trip(spark, tiny_tables), expected)


def test_quality_recall_on_held_out_documents(spark, small_tables):
    scored_df = queries.quality_scores(spark, small_tables).join(
        read_input(spark, small_tables, tables.LABELS), "doc_id"
    )
    is_correct = (col("predicted") == col("quality")).cast("int")
    recalls = dict(
        scored_df.where("held_out").groupBy("quality").agg(avg(is_correct)).collect()
    )
    assert recalls[0] >= 0.9 and recalls[1] >= 0.98


def test_held_out_labels_do_not_affect_scores(spark, tiny_tables, tmp_path):
    labels = [
        {
            **row,
            "quality": row["quality"]
            ^ (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1),
        }
        for row in read_table_rows(tiny_tables, tables.LABELS)
    ]
    flipped_dir = write_tables(
        tmp_path,
        {
            tables.DOCUMENTS: read_table_rows(tiny_tables, tables.DOCUMENTS),
            tables.LABELS: labels,
        },
    )
    assert_rows(
        queries.quality_scores(spark, flipped_dir),
        queries.quality_scores(spark, tiny_tables),
    )


def test_detects_licenses_without_false_positives(spark, small_tables):
    markers = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU General Public License",
        "mit": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = [
        (
            row["doc_id"],
            [family for family, marker in markers.items() if marker in row["text"]],
        )
        for row in read_table_rows(small_tables, tables.DOCUMENTS)
    ]
    assert_rows(
        queries.license_findings(spark, small_tables).select("doc_id", "licenses"),
        expected,
    )
