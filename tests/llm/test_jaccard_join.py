"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat

from cardlake.llm.dedup.cliques import find_cliques, empty_cliques
from cardlake.llm.dedup.jaccard_join import JaccardJoin
from cardlake.llm.dedup.private_shingles import count_private_shingles, owner_tag
from cardlake.llm.dedup.shingles import shingle_sets
from cardlake.llm.dedup.token_groups import (
    build_groups,
    candidate_group_pairs,
    build_set_queries,
)
from cardlake.llm.support.steps import store
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    create_documents_df_with_ids,
    with_conflicting_columns,
    words,
)


def get_shingles(text, shingle_size):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
    }


def brute_force_similar_pairs(texts, join):
    sets = [get_shingles(text, join.words) for text in texts]
    pairs = (
        (a, b, len(sets[a] & sets[b]))
        for a, b in itertools.combinations(range(len(sets)), 2)
    )
    pair_sizes = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in pairs
        if overlap
    )
    return sets, {
        (a, b): overlap / union
        for a, b, overlap, union in pair_sizes
        if 100 * overlap >= join.percent * union
    }


def compute_expected_components(texts, join):
    sets, edges = brute_force_similar_pairs(texts, join)
    component_ids = list(range(len(texts)))
    for a, b in edges:
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_id if component_id == max_id else component_id
            for component_id in component_ids
        ]
    return [
        (i, len(sets[i]), component_ids[i], sum(i in edge for edge in edges))
        for i in range(len(texts))
    ]


def create_token_sets_df(spark, token_sets):
    rows = [(node, 1, list(tokens)) for node, tokens in enumerate(token_sets)]
    return create_df(spark, "node bigint, copies bigint, tokens array<bigint>", rows)


@pytest.fixture(scope="module")
def texts():
    """Generate near-threshold clusters, an edit chain, shared boilerplate, duplicates, edge cases and two long texts."""
    rng = random.Random(3)
    corpus = []
    for size in (6, 12, 25, 40, 60, 90, 200):
        original = words(rng, size)
        corpus += [
            apply_random_edits(rng, original, rng.randrange(5)) for _ in range(25)
        ]
        corpus += [
            original[: size - num_dropped]
            for num_dropped in range(0, size // 3, size // 25 + 1)
        ]
    edit_chain = [words(rng, 150)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    boilerplate = words(rng, 50)
    long_doc = words(rng, 150_000)
    corpus += [
        *edit_chain,
        *(boilerplate + words(rng, rng.randrange(12)) for _ in range(60)),
    ]
    corpus += [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        *(words(rng, rng.randrange(1, 14), 2) for _ in range(60)),
    ]
    corpus = [*map(" ".join, corpus), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(4, 85),
        JaccardJoin(5, 80, group_size=3),
        JaccardJoin(1, 50, 20),
        JaccardJoin(2, 100),
    ],
    ids=str,
)
def test_components_and_degrees_match_brute_force(spark, texts, join):
    assert_rows(
        join.components(create_documents_df(spark, texts)),
        compute_expected_components(texts, join),
    )


def test_pairs_returns_edges_between_representatives(spark, texts):
    join = JaccardJoin(group_size=4)
    sets, edges = brute_force_similar_pairs(texts, join)
    representatives = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    edges_df, membership_df = join.pairs(create_documents_df(spark, texts))
    assert_rows(
        edges_df,
        [
            (a, b, similarity)
            for (a, b), similarity in edges.items()
            if (representatives[a], representatives[b]) == (a, b)
        ],
    )
    assert_rows(membership_df, enumerate(representatives))


def test_threshold_is_inclusive(spark):
    tokens = [f"w{i}" for i in range(100)]
    texts = [" ".join(subset) for subset in (tokens, tokens[:85], tokens[16:])]
    assert_rows(
        JaccardJoin(1, 85).components(create_documents_df(spark, texts)),
        [(0, 100, 0, 1), (1, 85, 0, 1), (2, 84, 2, 0)],
    )


def test_duplicate_and_null_ids(spark, chance):
    text = " ".join(words(chance, 90))
    rows = [
        (5, text),
        (5, text),
        (None, text + " more"),
        (5, "other"),
        (None, "alone"),
        (7, None),
        (7, None),
    ]
    docs_df = with_conflicting_columns(create_documents_df_with_ids(spark, rows))
    expected = [
        (5, 86, 5, 2),
        (5, 86, 5, 2),
        (None, 87, 5, 2),
        (5, 1, 5, 0),
        (None, 1, None, 0),
        *[(7, 0, 7, 0)] * 2,
    ]
    assert_rows(JaccardJoin().components(docs_df), expected)
    expected_deduped_df = with_conflicting_columns(
        create_documents_df_with_ids(
            spark, [(5, text), (5, "other"), (None, "alone"), (7, None)]
        )
    )
    assert_rows(JaccardJoin().keep_one_per_component(docs_df), expected_deduped_df)


def test_empty_table(spark):
    assert JaccardJoin().components(create_documents_df(spark, [])).isEmpty()


def test_private_shingle_counts_are_never_overestimated(spark):
    texts = ["a b c d", "d c b a", "d e f", "f g"]
    tags = list(map(owner_tag, shingle_sets(pa.array(texts), 1)))
    exact_counts = {tags[0]: 3, tags[2]: 1, tags[3]: 1}
    assert_rows(
        count_private_shingles(create_documents_df(spark, texts), 1, 1.0, 13),
        exact_counts.items(),
    )
    sampled_counts_df = count_private_shingles(
        create_documents_df(spark, texts), 1, 0.5, 13
    )
    assert all(count <= exact_counts[tag] for tag, count in sampled_counts_df.collect())


def test_large_cluster_is_split_and_boilerplate_adds_no_candidates(spark, tmp_path):
    boilerplate = list(range(60))
    large_cluster = [[*range(1000, 1100), 5000 + i] for i in range(200)]
    paired_sets = [
        [*boilerplate, *range(10_000 + i // 2 * 40, 10_040 + i // 2 * 40), -i - 1]
        for i in range(100)
    ]
    sets_df = create_token_sets_df(spark, large_cluster + paired_sets)
    groups_df = build_groups(
        sets_df,
        build_set_queries(sets_df, percent=80),
        empty_cliques(sets_df),
        group_size=50,
        folder=str(tmp_path),
    )
    assert groups_df.agg(F.max(F.size("nodes")) < 75, F.count("*")).first() == (
        True,
        4 + 50,
    )
    assert candidate_group_pairs(groups_df).count() == 10 + 50


def test_clique_groups_are_paired_only_with_non_member(spark, tmp_path):
    """At 80%, a 90-token core allows five substitutions. Members, anchor included, have five; the non-member has six."""

    def substitute_tokens(node, count):
        return [
            -100 * node - token - 1 if (token - node) % 90 < count else token
            for token in range(90)
        ]

    sets_df = create_token_sets_df(
        spark,
        [
            *(substitute_tokens(node, 5) for node in range(900)),
            substitute_tokens(900, 6),
        ],
    )
    scratch_dir = str(tmp_path)
    queries_df = store(build_set_queries(sets_df, percent=80), scratch_dir)
    cliques_df = find_cliques(
        sets_df, queries_df, percent=80, group_size=20, folder=scratch_dir
    )
    assert_rows(cliques_df, [(node, 1, 0) for node in range(900)])
    groups_df = build_groups(
        sets_df, queries_df, cliques_df, group_size=20, folder=scratch_dir
    )
    pairs = (
        candidate_group_pairs(groups_df)
        .select(concat("left.nodes", "right.nodes"))
        .collect()
    )
    assert pairs and all(900 in nodes for (nodes,) in pairs)


def test_edges_within_and_between_cliques_are_counted_once(spark, chance):
    original = words(chance, 200)
    variant = original[:186] + words(chance, 14)
    near_duplicates = [
        apply_random_edits(chance, base, num_edits)
        for base in (original, variant)
        for num_edits in (0, 1, 1, 2, 4) * 20
    ]
    texts = [" ".join(tokens) for tokens in near_duplicates + near_duplicates[::7]]
    join = JaccardJoin(group_size=8)
    assert_rows(
        join.components(create_documents_df(spark, texts)),
        compute_expected_components(texts, join),
    )


@pytest.mark.parametrize("settings", [(0, 80), (5, 0), (5, 101), (5, 80, 0)])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        JaccardJoin(*settings)
