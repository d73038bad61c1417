"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, keeping a copy count for each.
2. Prune sets with too many shingles that occur in no other set (``private_shingles``).
3. Join the remaining sets through a token-group matrix (``token_groups``). Pairwise comparison is skipped
   when a group's union rules out any link, or a common core proves that all members link (``cliques``).
4. Reduce each compared group pair to link counts and a spanning forest instead of emitting every
   link, then merge the forests into connected components.

There are no false negatives, barring 64-bit shingle hash collisions. Each task compares two groups at
a time. A large family of near-identical documents takes linear work, and its less similar members are
compared in many small matrix products distributed across the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from cardlake.llm.dedup.cliques import clique_forests, find_cliques, empty_cliques
from cardlake.llm.dedup.private_shingles import count_private_shingles, owner_tag
from cardlake.llm.dedup.shingles import shingle_sets
from cardlake.llm.dedup.token_groups import (
    GroupComparison,
    build_groups,
    candidate_group_pairs,
    compare_group_pairs,
    build_set_queries,
)
from cardlake.llm.support.batches import (
    Batches,
    with_derived_columns,
    numpy_to_list_array,
    map_batches,
)
from cardlake.llm.support.columns import document_key
from cardlake.llm.support.steps import broadcast_if_small, store
from cardlake.operators.components import connected_components
from cardlake.operators.joins import join_dimension
from cardlake.operators.ranking import first_per_key
from cardlake.sources.scratch import working_folder

# The prefilter samples this multiple of the number of private shingles needed to prune a set. This
# prunes sets in which about 40% or more of the shingles are private.
_PREFILTER_MARGIN = 2.5
_FORESTS_PER_BATCH = 1000
_KEYED_ROW_BYTES = 128


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``words``-word shingles satisfy ``100 * intersection >= percent * union``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``words`` words has one
    shingle. A null or blank text has no shingles and no links. Each row is treated as a separate
    document, so duplicate rows link to each other. Only ``doc_id`` and ``text`` are read.
    ``group_size`` is the target number of sets per group in the matrix; it does not affect results.
    """

    words: int = 5
    percent: int = 80
    group_size: int = 256

    def __post_init__(self) -> None:
        if self.words < 1 or self.group_size < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "words and group_size must be positive, and percent between 1 and 100"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

        The component ID is the smallest ``doc_id`` in the connected component, including the document's own.
        It is null only if all IDs in the component are null. ``n_links`` counts the other directly linked rows.
        """
        component_id = col("first.doc_id").alias("component_id")
        return self._classified(docs).select(
            "key.doc_id", "n_shingles", component_id, "n_links"
        )

    def keep_one_per_component(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to a single row of the first document in each component, preserving all columns."""
        key_counts = (
            self._classified(docs)
            .groupBy("key", (col("key") == col("first")).alias("stays"))
            .count()
        )
        duplicate_keys = store(key_counts.filter("NOT stays OR count > 1"))
        keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
        deduped = join_dimension(
            keyed_docs,
            broadcast_if_small(duplicate_keys, _KEYED_ROW_BYTES),
            ["key"],
            "left_anti",
        )
        if not duplicate_keys.filter("stays").isEmpty():
            tied_rows = join_dimension(
                keyed_docs, duplicate_keys.filter("stays"), ["key"], "left_semi"
            )
            deduped = deduped.union(
                first_per_key(
                    tied_rows, ["key"], [col("row").dropFields("text").cast("string")]
                )
            )
        return deduped.select("row.*")

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the links between distinct sets and a mapping from each row to its set's representative.

        A set's representative is its smallest ``doc_id``. The first DataFrame has ``left_id``,
        ``right_id`` and ``similarity``; the second has ``doc_id`` and ``representative_id``. The number
        of links can be quadratic in the size of a near-duplicate family, which ``components`` avoids.
        """
        members, sets = self._sets(docs)
        with working_folder(docs.sparkSession) as folder:
            nodes = self._linkable(docs, sets, folder)
            tokens, queries = self._tokens_and_queries(docs, nodes, folder)
            groups = build_groups(
                tokens, queries, empty_cliques(tokens), self.group_size, folder
            )
            schema = "a bigint, b bigint, similarity double"
            links = map_batches(
                candidate_group_pairs(groups),
                partial(_compute_links, self.percent),
                schema,
            )
            for side in "ab":
                links = join_dimension(
                    links,
                    nodes.select("node", "first.doc_id").toDF(side, f"{side}_id"),
                    [side],
                )
            sorted_ids = sort_array(array("a_id", "b_id"))
            links = store(
                links.select(
                    sorted_ids[0].alias("left_id"),
                    sorted_ids[1].alias("right_id"),
                    "similarity",
                )
            )
        representative = coalesce("first", "key")["doc_id"].alias("representative_id")
        return links, join_dimension(members, sets, ["set_id"], "left").select(
            "key.doc_id", representative
        )

    def _classified(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``n_shingles`` and ``n_links``, and the ``first`` key of its component."""
        members, sets = self._sets(docs)
        with working_folder(docs.sparkSession) as folder:
            nodes = self._linkable(docs, sets, folder)
            tokens, queries = self._tokens_and_queries(docs, nodes, folder)
            cliques = find_cliques(
                tokens, queries, self.percent, self.group_size, folder
            )
            groups = build_groups(tokens, queries, cliques, self.group_size, folder)
            schema = "node bigint, root bigint, n_links bigint"
            pair_forests = map_batches(
                candidate_group_pairs(groups),
                partial(_compute_forests, self.percent),
                schema,
            )
            forests = store(pair_forests.union(clique_forests(cliques)), folder)
            linked = (
                connected_components(forests.select("node", "root").toDF("a", "b"))
                .join(
                    forests.groupBy("node").agg(F.sum("n_links").alias("far_links")),
                    "node",
                )
                .join(nodes, "node")
            )
            min_keys = linked.groupBy("component").agg(F.min("first").alias("leader"))
            linked = store(
                join_dimension(linked, min_keys, ["component"]).select(
                    "set_id", "leader", "far_links"
                )
            )
        labeled_sets = sets.select("set_id", "first", "copies").join(
            linked, "set_id", "left"
        )
        return join_dimension(members, labeled_sets, ["set_id"], "left").select(
            "key",
            "n_shingles",
            coalesce("leader", "first", "key").alias("first"),
            (zeroifnull(col("copies") - 1) + zeroifnull("far_links")).alias("n_links"),
        )

    def _sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row with its set digest, and each distinct non-empty set with its ``first`` key."""

        def summarize_sets(texts: pa.Array) -> list[pa.Array]:
            sets = shingle_sets(texts, self.words)
            return [
                pa.array(map(func, sets))
                for func in (xxhash.xxh3_128_digest, owner_tag, len)
            ]

        schema = "set_id binary, owner bigint, n_shingles bigint"
        members = store(
            with_derived_columns(
                _keyed_texts(docs), "text", summarize_sets, schema, keep_source=False
            )
        )
        non_empty_sets = members.filter("n_shingles > 0").groupBy(
            "set_id", "owner", "n_shingles"
        )
        return members, non_empty_sets.agg(
            count("*").alias("copies"), F.min("key").alias("first")
        )

    def _linkable(self, docs: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
        """Return the candidate sets that pass the prefilter, each with a compact ``node`` ID."""
        total_shingles = (
            sets.agg(F.sum(col("n_shingles") * col("copies"))).first()[0] or 0
        )
        sample_fraction = min(1.0, _PREFILTER_MARGIN * (101 - self.percent) / 100)
        counts = sets.join(
            count_private_shingles(docs, self.words, sample_fraction, total_shingles),
            "owner",
            "left",
        )
        # Sum per owner tag so that the upper bound holds even if the tags of two sets collide.
        max_overlap = F.sum("n_shingles").over(
            Window.partitionBy("owner")
        ) - zeroifnull("n_private")
        flagged_sets = counts.withColumn(
            "possible", 100 * max_overlap >= self.percent * col("n_shingles")
        )
        candidates = flagged_sets.filter("possible").withColumn(
            "node", monotonically_increasing_id()
        )
        return store(candidates.select("node", "set_id", "copies", "first"), folder)

    def _tokens_and_queries(
        self, docs: DataFrame, nodes: DataFrame, folder: str
    ) -> tuple[DataFrame, DataFrame]:
        """Materialize each node's set of ``tokens`` and its query against the token-group matrix."""

        def tokenize(texts: pa.Array) -> list[pa.Array]:
            return [numpy_to_list_array(shingle_sets(texts, self.words))]

        node_lookup = broadcast_if_small(
            nodes.select(col("first").alias("key"), "node", "copies"), _KEYED_ROW_BYTES
        )
        texts = (
            join_dimension(_keyed_texts(docs), node_lookup, ["key"])
            .drop("key")
            .dropDuplicates(["node"])
        )
        sets = store(
            with_derived_columns(
                texts, "text", tokenize, "tokens array<bigint>", keep_source=False
            ),
            folder,
        )
        return sets, store(build_set_queries(sets, self.percent), folder)


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("key"), "text")


def _compute_links(percent: int, group_pairs: Batches) -> Batches:
    for pair in compare_group_pairs(group_pairs, percent):
        rows, columns = np.nonzero(
            np.triu(pair.linked, 1) if pair.is_one_group else pair.linked
        )
        links = [
            pair.left.nodes[rows],
            pair.right.nodes[columns],
            pair.similarity[rows, columns],
        ]
        yield pa.record_batch(links, ["a", "b", "similarity"])


def _compute_forests(percent: int, group_pairs: Batches) -> Batches:
    forests = map(_build_forest, compare_group_pairs(group_pairs, percent))
    while batch := list(islice(forests, _FORESTS_PER_BATCH)):
        yield pa.record_batch(
            list(np.concatenate(batch, axis=1)), ["node", "root", "n_links"]
        )


def _build_forest(pair: GroupComparison) -> np.ndarray:
    """Return three rows for this pair: linked nodes, their roots (smallest reachable node) and their link counts."""
    left = pair.left
    right = pair.right
    linked = pair.linked
    left_roots, prev_roots = left.nodes, None
    while not np.array_equal(left_roots, prev_roots):
        prev_roots = left_roots
        right_roots = np.where(
            linked, np.minimum(prev_roots[:, None], right.nodes), right.nodes
        ).min(axis=0)
        left_roots = np.where(linked, right_roots, prev_roots[:, None]).min(axis=1)
    if pair.is_one_group:
        forest = np.stack([left.nodes, left_roots, linked @ left.copies - left.copies])
    else:
        sides = [left.nodes, left_roots, linked @ right.copies], [
            right.nodes,
            right_roots,
            left.copies @ linked,
        ]
        forest = np.concatenate(sides, axis=1)
    return forest[:, forest[2] > 0]
