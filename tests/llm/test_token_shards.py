"""Tests for Elias-Fano encoding and token shards, using exact round trips and the tokenizers library as a reference."""

from __future__ import annotations

import itertools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from cardlake.llm.tokens.elias_fano import EliasFano
from cardlake.llm.tokens.files import WORD_TOKENIZER_FILE, tokenizer_path
from cardlake.llm.tokens.shard_file import ShardReader
from cardlake.llm.tokens.shards import (
    DocumentEncoder,
    read_token_shards,
    write_token_shards,
)
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_documents_df_with_ids,
    with_conflicting_columns,
    words,
)

deterministic_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def both(request):
    path = tokenizer_path(request.param)
    return DocumentEncoder.load(path, 1, splits_words=True), Tokenizer.from_file(path)


@pytest.fixture
def encoder():
    return DocumentEncoder.load(
        tokenizer_path(WORD_TOKENIZER_FILE), 1, splits_words=True
    )


@deterministic_settings
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40)).map(sorted))
def test_elias_fano_round_trips_sorted_values(values):
    encoded = EliasFano.from_bytes(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    assert encoded.between(0, len(values)).tolist() == list(encoded) == values


def test_elias_fano_selects_across_blocks_and_meets_size_bound(chance):
    values = np.cumsum([chance.choice([0, 1, 500, 3000]) for _ in range(20_000)])
    encoded = EliasFano.of(values)
    for start, stop in [
        (0, 1),
        (255, 257),
        (256, 512),
        (19_999, 20_000),
        (700, 9000),
        (5, 5),
    ]:
        assert encoded.between(start, stop).tolist() == values[start:stop].tolist()
    assert 8 * len(encoded.to_bytes()) / len(values) < 2.2 + np.log2(
        values[-1] / len(values)
    )
    with pytest.raises(ValueError):
        EliasFano.of(values[::-1])


@deterministic_settings
@given(
    texts=st.lists(
        st.text(" \n\t\xa0\u3000\u0301'sΣİe1.😀")
        | st.text()
        | st.sampled_from(EDGE_CASE_TEXTS),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(both, texts):
    encoder, tokenizer = both
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize(("end_id", "by_words"), [(1, True), (70_000, False)])
def test_shards_round_trip_documents_in_id_order(
    spark, configure, tmp_path, chance, end_id, by_words
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    texts = [
        *EDGE_CASE_TEXTS,
        "long text " * 60_000,
        *(" ".join(words(chance, chance.randrange(30))) for _ in range(400)),
    ]
    doc_ids = [
        -(2**63),
        *sorted(chance.sample(range(-1000, 10**12), len(texts) - 2)),
        2**63 - 1,
    ]
    rows = [
        *zip(doc_ids, texts),
        (doc_ids[-1], texts[-1]),
        (None, "no id"),
        (None, "no id"),
    ]
    path = tokenizer_path(WORD_TOKENIZER_FILE)
    docs_df = with_conflicting_columns(
        create_documents_df_with_ids(spark, chance.sample(rows, len(rows)))
    )
    manifest_df = write_token_shards(
        docs_df,
        f"{tmp_path}/token ids",
        DocumentEncoder.load(path, end_id, by_words),
        3000,
    )

    tokenizer = Tokenizer.from_file(path)
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = itertools.accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, offset, len(tokens), tokens)
        for (doc_id, _), offset, tokens in zip(rows, offsets, token_ids)
    ]
    assert_rows(read_token_shards(spark, f"{tmp_path}/token ids"), expected)
    assert manifest_df.count() > 6


def test_shard_supports_document_lookup_and_memory_mapping(
    spark, configure, tmp_path, encoder
):
    configure({"spark.sql.shuffle.partitions": "1"})
    texts = ["one", "", "three more words"]
    (entry,) = write_token_shards(
        create_documents_df_with_ids(spark, zip([10, 20, 35], texts)),
        str(tmp_path),
        encoder,
    ).collect()
    token_ids = encoder.encode(pa.array(texts)).to_pylist()
    shard_path = Path(tmp_path, "shards", entry.file)
    reader = ShardReader(pa.BufferReader(shard_path.read_bytes()))
    assert [reader.find(doc_id).tolist() for doc_id in (10, 20, 35)] == token_ids
    assert [reader.find(doc_id) for doc_id in (9, 21, 36)] == [None] * 3
    assert np.memmap(shard_path, "<u2", "r", shape=entry.n_tokens).tolist() == sum(
        token_ids, []
    )
    with pytest.raises(ValueError):
        ShardReader(pa.BufferReader(shard_path.read_bytes()[:-1]))


def test_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path, encoder):
    write_token_shards(create_documents_df(spark, [None]), str(tmp_path), encoder)
    Path(tmp_path, "shards", "000000-0000-lost.bin").write_text(
        "left by a failed task; made up for the test"
    )
    with pytest.raises(AnalysisException):
        write_token_shards(
            create_documents_df(spark, ["other"]), str(tmp_path), encoder
        )
    assert_rows(
        read_token_shards(spark, str(tmp_path), packed=True), [(0, 0, 1, b"\x01\0\0\0")]
    )


def test_empty_table(spark, tmp_path, encoder):
    assert write_token_shards(
        create_documents_df(spark, []), str(tmp_path), encoder
    ).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).isEmpty()
