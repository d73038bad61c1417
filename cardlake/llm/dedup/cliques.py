"""Find cliques in large families of near-duplicates without pairwise comparison.

Take any set of tokens as a core. If two sets are missing ``m1`` and ``m2`` core tokens and have ``e1``
and ``e2`` extra tokens, their intersection is at least ``core - m1 - m2`` and their union at most
``core + e1 + e2``. They meet the Jaccard threshold if ``100 * m + percent * e``, summed over both, is at
most ``(100 - percent) * core``, so all sets that use at most half of that budget form a clique.

A family is the sets that share an anchor token, and its core is the tokens found in a majority of them.
Each set is compared with one core, so the cost is linear. The choice of cores does not affect the
result: all remaining pairs go through the matrix comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    struct,
    when,
)

from cardlake.llm.dedup.token_groups import required_group_count
from cardlake.llm.support.steps import broadcast_if_small, store
from cardlake.operators.joins import join_dimension

_NODE_ROW_BYTES = 64


def find_cliques(
    sets: DataFrame, queries: DataFrame, percent: int, group_size: int, folder: str
) -> DataFrame:
    """Return ``node``, ``copies`` and ``clique`` for each clique member, given the stored sets and their queries.

    Cores are computed only for families that span multiple groups, since a single group is cheap to scan.
    """
    families = queries.groupBy("anchor").agg(
        count("*").alias("members"), required_group_count(group_size).alias("parts")
    )
    large_families = families.filter("parts > 1").drop("parts")
    if large_families.isEmpty():
        return empty_cliques(sets)
    anchors = queries.select("node", "anchor")

    def with_tokens(nodes: DataFrame) -> DataFrame:
        return sets.join(
            broadcast_if_small(store(nodes, folder), _NODE_ROW_BYTES), "node"
        )

    cores = store(
        _compute_cores(
            with_tokens(join_dimension(anchors, large_families, ["anchor"]))
        ),
        folder,
    )
    candidates = with_tokens(
        join_dimension(anchors, _map_anchors_to_cliques(cores), ["anchor"]).drop(
            "anchor"
        )
    )
    joined = join_dimension(
        candidates,
        broadcast_if_small(cores, _NODE_ROW_BYTES + 8 * F.size("core")),
        ["clique"],
    )
    return store(
        _filter_near_core(joined, percent).select("node", "copies", "clique"), folder
    )


def empty_cliques(sets: DataFrame) -> DataFrame:
    return sets.select(
        "node", "copies", lit(None).cast("bigint").alias("clique")
    ).limit(0)


def clique_forests(cliques: DataFrame) -> DataFrame:
    """Return each ``node``, its clique's minimum node as ``root``, and the other members' row count as ``n_links``."""
    totals = cliques.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    n_links = (col("rows") - col("copies")).alias("n_links")
    return join_dimension(cliques, totals, ["clique"]).select("node", "root", n_links)


def _compute_cores(members: DataFrame) -> DataFrame:
    """Compute each family's ``core``, always under twice its mean set size. The anchor is the ``clique`` id."""
    tokens = members.select(
        col("anchor").alias("clique"), "members", explode("tokens").alias("token")
    )
    majority_tokens = (
        tokens.groupBy("clique", "members", "token")
        .count()
        .filter("2 * count > members")
    )
    return majority_tokens.groupBy("clique", "members").agg(
        collect_list("token").alias("core")
    )


def _map_anchors_to_cliques(cores: DataFrame) -> DataFrame:
    """Map each token to the largest family whose core contains it.

    This lets a near-duplicate join its clique even if an edit changed its anchor.
    """
    tokens = cores.select("clique", "members", explode("core").alias("anchor"))
    return tokens.groupBy("anchor").agg(
        F.max(struct("members", "clique"))["clique"].alias("clique")
    )


def _filter_near_core(candidates: DataFrame, percent: int) -> DataFrame:
    """Keep rows whose ``tokens`` use at most half the budget of their ``core``. The cheaper size check runs first."""
    size = F.size("tokens").cast("bigint")
    core_size = F.size("core").cast("bigint")
    overlap = F.size(array_intersect("tokens", "core")).cast("bigint")
    budget_used = 100 * core_size + percent * size - (100 + percent) * overlap
    return candidates.filter(
        when(
            100 * size >= percent * core_size,
            2 * budget_used <= (100 - percent) * core_size,
        )
    )
