"""The token-group matrix: an index for exact set similarity joins.

Similar sets are partitioned into groups of bounded size, and the matrix records the tokens in each
group's union. A set's overlap with the union is an upper bound on its overlap with any member, so whole
groups can be pruned. Grouping affects only performance: any partitioning gives the same links. See
Li, Yu and Koudas, "LES3: learning-based exact set similarity search" (VLDB 2021).

Two sets link if ``100 * intersection >= percent * union``. Each must then share at least ``percent``% of
its tokens with the other, and the smaller set a fraction of at least ``2 * percent / (100 + percent)``.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cardlake.llm.dedup.shingles import sorted_distinct
from cardlake.llm.support.batches import (
    Batches,
    with_derived_columns,
    list_array_to_numpy,
    numpy_to_list_array,
    to_list_array,
)
from cardlake.llm.support.steps import broadcast_if_small, store
from cardlake.operators.joins import join_dimension

# Token budget per group, in addition to the limit on members. A single large set may exceed it.
_TOKENS_PER_GROUP = 2**17
_COLUMNS_PER_PRODUCT = 2**13


def required_group_count(group_size: int) -> Column:
    """Return an aggregate expression for the number of groups needed, given each set's ``size``."""
    return ceil(greatest(count("*") / group_size, F.sum("size") / _TOKENS_PER_GROUP))


def build_groups(
    sets: DataFrame,
    queries: DataFrame,
    cliques: DataFrame,
    group_size: int,
    folder: str,
) -> DataFrame:
    """Group the materialized ``sets`` (``node``, ``copies``, ``tokens``) and write one row per group to ``folder``.

    Each row has the ``union`` of the members' tokens, a compressed member-by-token bit matrix,
    and the ``probes`` that the members use to query the token-group matrix.
    All members belong to the group's ``clique``; if it is null, none belongs to any clique.
    """
    family_keys = ["band", "anchor", "clique"]
    queries = queries.join(cliques.select("node", "clique"), "node", "left")
    group_counts = queries.groupBy(*family_keys).agg(
        required_group_count(group_size).alias("parts")
    )
    salt = pmod(xxhash64("node"), "parts").alias("part")
    assignments = join_dimension(queries, group_counts, family_keys).select(
        "node", *family_keys, "probes", salt
    )
    groups = (
        sets.join(
            broadcast_if_small(store(assignments, folder), 96 + 8 * F.size("probes")),
            "node",
        )
        .groupBy(*family_keys, "part")
        .agg(
            F.min("node").alias("group"),
            array_distinct(flatten(collect_list("probes"))).alias("probes"),
            collect_list(struct("node", "copies", "tokens")).alias("members"),
        )
    )
    schema = "nodes array<bigint>, copies array<bigint>, sizes array<int>, union array<bigint>, bits binary"
    return store(
        with_derived_columns(
            groups.drop("anchor", "part"),
            "members",
            _pack_groups,
            schema,
            keep_source=False,
        ),
        folder,
    )


def build_set_queries(sets: DataFrame, percent: int) -> DataFrame:
    """Return the probes and family (blocking) key of each set with enough shared tokens to have a link.

    The probes are the set's rarest shared tokens, enough that any match of equal or greater size must
    contain one (prefix filtering). Near duplicates usually have the same ``anchor``, a min-hash over tokens
    with a frequency near the lower quartile, which excludes both per-document edits and boilerplate.
    Matching sets are at most one size ``band`` apart.
    """
    postings = sets.select(
        "node", F.size("tokens").alias("size"), explode("tokens").alias("token")
    )
    frequencies = (
        postings.groupBy("token")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    ranked = (
        join_dimension(postings, frequencies, ["token"])
        .groupBy("node", "size")
        .agg(sort_array(collect_list(struct("frequency", "token"))).alias("shared"))
    )
    shared = col("shared")
    size = col("size").cast("bigint")
    n_shared = F.size(shared).cast("bigint")
    max_missing = floor(
        (n_shared * (100 + percent) - 2 * percent * size) / (100 + percent)
    )
    lower_quartile = shared[(n_shared / 4).cast("int")]["frequency"]
    anchor_candidates = F.filter(
        shared, lambda x: x["frequency"].between(lower_quartile / 2, lower_quartile * 2)
    )
    return ranked.filter(100 * n_shared >= percent * size).select(
        "node",
        "size",
        floor(ln(size) / math.log(101 / percent)).alias("band"),
        array_min(anchor_candidates["token"]).alias("anchor"),
        F.slice(
            shared["token"], 1, greatest(max_missing + 1, lit(0)).cast("int")
        ).alias("probes"),
    )


def _pack_groups(members: pa.ListArray) -> list[pa.Array]:
    flat_members = members.flatten()
    offsets = members.offsets.to_numpy() - members.offsets[0].as_py()
    tokens = list_array_to_numpy(flat_members.field("tokens"))
    unions = []
    matrices = []
    for start, stop in zip(offsets, offsets[1:]):
        union = sorted_distinct(np.concatenate(tokens[start:stop]))
        bit_matrix = np.zeros((stop - start, len(union)), bool)
        for row, member_tokens in zip(bit_matrix, tokens[start:stop]):
            row[union.searchsorted(member_tokens)] = True
        unions.append(union)
        matrices.append(zlib.compress(np.packbits(bit_matrix, axis=1), 1))
    columns = (
        flat_members.field("node"),
        flat_members.field("copies"),
        flat_members.field("tokens").value_lengths(),
    )
    return [
        *(to_list_array(column, offsets) for column in columns),
        numpy_to_list_array(unions),
        pa.array(matrices, pa.binary()),
    ]


def candidate_group_pairs(groups: DataFrame) -> DataFrame:
    """Return the group pairs (``left``, ``right``) where a probe of one occurs in the union of the other.

    Pairs are distinct and may include self-pairs. Frequent tokens are rarely probes, so a widely
    quoted passage does not generate candidates by itself. Each probe is matched against groups
    without a clique and against every other clique that contains its token. Groups in the same
    clique are never paired, since their links are already known.
    """
    matrix = groups.select(
        col("group").alias("target"), "clique", "band", explode("union").alias("token")
    )
    probes = groups.select(
        "group", col("clique").alias("own"), "band", explode("probes").alias("token")
    )
    probes = probes.withColumn("band", explode(array("band", col("band") + 1)))
    clique_tokens = matrix.filter(isnotnull("clique")).drop("target").distinct()
    clique_probes = join_dimension(
        probes,
        clique_tokens,
        ["token", "band"],
        where=~col("clique").eqNullSafe(col("own")),
    )
    all_probes = clique_probes.unionByName(probes, allowMissingColumns=True)
    pair_ids = least("group", "target").alias("left_id"), greatest(
        "group", "target"
    ).alias("right_id")
    pairs = (
        join_dimension(matrix, all_probes, ["token", "band", "clique"])
        .select(*pair_ids)
        .distinct()
    )
    payload = struct("nodes", "copies", "sizes", "union", "bits")
    for side in ("left", "right"):
        pairs = join_dimension(
            pairs,
            groups.select("group", payload).toDF(f"{side}_id", side),
            [f"{side}_id"],
        )
    return pairs.select("left", "right")


@dataclass(frozen=True)
class GroupMembers:
    """The sets in a group: node IDs, copy counts, sizes and a member-by-token bit matrix (``holds``)."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    holds: np.ndarray

    def qualifying(self, common_indices: np.ndarray, percent: int) -> GroupMembers:
        """Return the members with enough tokens at ``common_indices`` (those in both groups' unions) to link."""
        bit_matrix = self.holds[:, common_indices]
        mask = 100 * bit_matrix.sum(axis=1, dtype=np.int64) >= percent * self.sizes
        return GroupMembers(
            self.nodes[mask], self.copies[mask], self.sizes[mask], bit_matrix[mask]
        )


@dataclass(frozen=True)
class GroupComparison:
    """Exact pairwise similarities and links between the qualifying members of two groups."""

    left: GroupMembers
    right: GroupMembers
    similarity: np.ndarray
    linked: np.ndarray

    @property
    def is_one_group(self) -> bool:
        return self.left.nodes[0] == self.right.nodes[0]


def compare_group_pairs(pairs: Batches, percent: int) -> Iterator[GroupComparison]:
    """Prune members by their overlap with the other group's union, then compare the rest exactly."""
    for batch in pairs:
        for (left_union, left), (right_union, right) in zip(
            _unpack_groups(batch["left"]), _unpack_groups(batch["right"])
        ):
            _, left_idx, right_idx = np.intersect1d(
                left_union, right_union, assume_unique=True, return_indices=True
            )
            left = left.qualifying(left_idx, percent)
            right = right.qualifying(right_idx, percent)
            if len(left.nodes) and len(right.nodes):
                overlaps = _intersection_counts(left.holds, right.holds)
                union_sizes = left.sizes[:, None] + right.sizes - overlaps
                yield GroupComparison(
                    left,
                    right,
                    overlaps / union_sizes,
                    100 * overlaps >= percent * union_sizes,
                )


def _unpack_groups(groups: pa.StructArray) -> Iterator[tuple[np.ndarray, GroupMembers]]:
    columns = (
        list_array_to_numpy(groups.field(name))
        for name in ("nodes", "copies", "sizes", "union")
    )
    for nodes, copies, sizes, union, bits in zip(
        *columns, groups.field("bits").to_pylist()
    ):
        packed_rows = np.frombuffer(zlib.decompress(bits), np.uint8).reshape(
            len(nodes), -1
        )
        yield union, GroupMembers(
            nodes, copies, sizes.astype(np.int64), np.unpackbits(packed_rows, axis=1)
        )


def _intersection_counts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` for two bit matrices, in column chunks small enough to be exact in float32."""
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, left.shape[1], _COLUMNS_PER_PRODUCT):
        chunk = slice(start, start + _COLUMNS_PER_PRODUCT)
        counts += (
            left[:, chunk].astype(np.float32) @ right[:, chunk].astype(np.float32).T
        ).astype(np.int64)
    return counts
