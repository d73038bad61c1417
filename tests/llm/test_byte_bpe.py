"""Test byte-level BPE against tiktoken, and the rank queue against a sorted list."""

from __future__ import annotations

import base64
import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.llm.tokens.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from cardlake.llm.tokens.files import BYTE_RANKS_FILE, tokenizer_path
from cardlake.llm.tokens.pieces import PiecewiseEncoder
from cardlake.llm.tokens.rank_queue import RankQueue
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_documents_df_with_ids,
    with_conflicting_columns,
)

BYTES = [bytes([byte]) for byte in range(256)]


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module", params=[BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def both(request):
    path = tokenizer_path(request.param)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return Vocabulary.load(path), build_tiktoken_encoder(ranks)


@pytest.mark.parametrize("size", [1, 64, 4096, 300_000])
def test_queue_pops_lowest_rank_first(chance, size):
    queue, pending = RankQueue(size), []
    for step in range(200):
        ranks = [chance.randrange(size + 1) for _ in range(chance.randrange(4))]
        queue.push(np.array(ranks, int), np.full(len(ranks), step))
        pending = sorted(pending + [(rank, step) for rank in ranks if rank < size])
        assert bool(queue) == bool(pending)
        if pending:
            rank, positions = queue.pop()
            assert [(rank, pos) for pos in sorted(positions)] == [
                item for item in pending if item[0] == pending[0][0]
            ]
            pending = pending[len(positions) :]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.text(" \n\t\xa0\u3000\x1c'sltehé1.!😀") | st.text(), max_size=5)
)
def test_encoding_matches_tiktoken_for_arbitrary_text(both, texts):
    vocabulary, tiktoken_encode = both
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(tiktoken_encode, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_very_long_pre_tokens(both, chance):
    vocabulary, tiktoken_encode = both
    texts = [
        "a" * 20_001,
        "=" * 9_999,
        " " * 5000 + "x",
        "".join(chance.choices("etaoinshr", k=30_000)),
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(tiktoken_encode, texts)
    )
    genome = "".join(chance.choices("acgt", k=1_000_000))
    assert vocabulary.decode(vocabulary.encode(pa.array([genome]))).to_pylist() == [
        genome.encode()
    ]


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in itertools.product(b"ab", repeat=length)
    ]
    ranks = {token: rank for rank, token in enumerate(BYTES + rng.sample(tokens, 40))}
    texts = ["".join(rng.choices("aaabb ", k=rng.randrange(60))) for _ in range(100)]
    assert Vocabulary(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(build_tiktoken_encoder(ranks), texts)
    )


def test_cache_eviction_does_not_change_encoding(both, chance):
    _, tiktoken_encode = both
    encode = PiecewiseEncoder(
        lambda pieces: pa.array(map(tiktoken_encode, pieces), pa.list_(pa.int32())),
        remembered_bytes=1500,
    )
    for _ in range(20):
        text = "".join(chance.choices("abc  ", k=100))
        assert encode(pa.array([text])).to_pylist() == [tiktoken_encode(text)]


def test_documents_round_trip(spark, both):
    vocabulary, tiktoken_encode = both
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "again"),
        (None, "again"),
        (99, "a long text, " * 100_000),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(create_documents_df_with_ids(spark, rows)), vocabulary
    )
    assert_rows(
        encoded_df.select("doc_id", "ids", "key"),
        [(doc_id, tiktoken_encode(text or ""), "mine") for doc_id, text in rows],
    )
    decoded_df = decode_documents(encoded_df, vocabulary).select("doc_id", "decoded")
    assert_rows(decoded_df, [(doc_id, (text or "").encode()) for doc_id, text in rows])


def test_invalid_ids_empty_table_and_incomplete_vocabulary(spark):
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(BYTES)})
    decoded_df = decode_documents(
        create_df(spark, "ids array<int>", [(None,), ([97, None, -1, 999, 200],)]),
        vocabulary,
    )
    assert_rows(decoded_df, [(b"",), (b"a" + "\ufffd".encode() * 3 + b"\xc8",)])
    assert decode_documents(
        encode_documents(create_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})
