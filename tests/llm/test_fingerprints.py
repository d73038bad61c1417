"""Test Order MinHash against a reference per-slot k-mer selection, and check its similarity estimates."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardlake.llm.dedup.fingerprints import OrderMinHash
from tests.building import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    with_conflicting_columns,
    words,
)
from tests.planning import get_physical_plan


def estimate_similarities(spark, minhash, pairs):
    pairs_df = create_df(spark, "one string, other string", pairs)
    fingerprints_df = pairs_df.select(
        *(minhash.fingerprint(col(name)).alias(name) for name in pairs_df.columns)
    )
    return [
        similarity
        for (similarity,) in fingerprints_df.select(
            minhash.likeness(col("one"), col("other"))
        ).collect()
    ]


def iter_kmer_occurrences(tokens):
    counts = Counter()
    for kmer in itertools.pairwise(tokens):
        yield *kmer, counts[kmer]
        counts[kmer] += 1


def test_slots_match_when_selected_kmers_and_order_match(spark, chance):
    minhash = OrderMinHash(k=2, picks=3, slots=16)
    original = words(chance, 60, vocabulary=5)
    texts = [
        apply_random_edits(chance, original, num_edits) for num_edits in range(12)
    ] + [original[30:] + original[:30]]
    kmers_df = create_df(
        spark,
        "a string, b string, n int",
        {kmer for text in texts for kmer in iter_kmer_occurrences(text)},
    )
    hashes = {
        row[:3]: row[3]
        for row in kmers_df.select(
            "*", F.hash(F.hash("a", "b").cast("bigint"), "n")
        ).collect()
    }

    def select_kmers(text, slot):
        kmers = list(iter_kmer_occurrences(text))
        slot_offset = slot * 2**32 // minhash.slots - 2**31
        smallest = sorted(
            kmers, key=lambda kmer: (hashes[kmer] - slot_offset) % 2**32
        )[: minhash.picks]
        return [kmer for kmer in kmers if kmer in smallest]

    pairs = list(itertools.combinations(texts, 2))
    match_counts = [
        sum(
            select_kmers(a, slot) == select_kmers(b, slot)
            for slot in range(minhash.slots)
        )
        for a, b in pairs
    ]
    similarities = estimate_similarities(
        spark, minhash, [(" ".join(a), " ".join(b)) for a, b in pairs]
    )
    assert similarities == pytest.approx(
        [(count / minhash.slots) ** (1 / minhash.picks) for count in match_counts]
    )


def test_similarity_decreases_with_edits(spark, chance):
    original = words(chance, 2000)
    others = [
        *(
            apply_random_edits(chance, original, num_edits)
            for num_edits in (0, 100, 400, 1200)
        ),
        words(chance, 2000),
    ]
    similarities = estimate_similarities(
        spark,
        OrderMinHash(slots=256),
        [(" ".join(original), " ".join(other)) for other in others],
    )
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)


def test_reordering_and_repetition_reduce_similarity(spark, chance):
    first, second = (" ".join(words(chance, 1000)) for _ in range(2))
    pairs = [(f"{first} {second}", f"{second} {first}"), (first, " ".join([first] * 4))]
    swapped_similarity, repeated_similarity = estimate_similarities(
        spark, OrderMinHash(slots=256), pairs
    )
    assert 0.6 < swapped_similarity < 0.8 and repeated_similarity < 0.4
    assert (
        estimate_similarities(spark, OrderMinHash(picks=1, slots=256), pairs)[0] > 0.98
    )


def test_character_level_kmers(spark):
    pairs = [("春眠不覺曉處處聞啼鳥夜來風雨聲", "春眠不覺曉處處聞啼雞夜來風雨聲")]
    assert (
        estimate_similarities(spark, OrderMinHash(), pairs)
        == [0]
        < estimate_similarities(spark, OrderMinHash(separator=""), pairs)
    )


def test_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "again " * 200_000]
    result_df = OrderMinHash().with_fingerprints(
        with_conflicting_columns(create_documents_df(spark, texts + texts))
    )
    fingerprints = [
        row.fingerprint
        for row in sorted(result_df.select("doc_id", "fingerprint").collect())
    ]
    assert fingerprints[: len(texts)] == fingerprints[len(texts) :] and set(
        map(len, fingerprints)
    ) == {512}
    assert len(set(fingerprints[:4])) == 1 and len(set(fingerprints)) == len(texts) - 3
    assert OrderMinHash().with_fingerprints(create_documents_df(spark, [])).isEmpty()


def test_plan_is_single_projection(spark):
    plan = get_physical_plan(
        OrderMinHash().with_fingerprints(
            spark.range(3).select(col("id").cast("string").alias("text"))
        )
    )
    assert "Exchange" not in plan and "Python" not in plan and plan.count("split(") == 1
