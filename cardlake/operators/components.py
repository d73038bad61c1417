"""Connected components by randomized contraction.

Each iteration maps every node to the member of its neighbourhood with the smallest hash and
relabels the edges accordingly. The graph shrinks by a constant fraction on average, so the number
of iterations is logarithmic in its size, even for long chains. See Bögeholz,
Brand and Todor, "In-database connected component analysis" (ICDE 2020).

Each iteration uses only aggregations and joins. No task collects a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cardlake.operators.joins import join_dimension
from cardlake.sources.scratch import materialize, working_folder


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge (``a``, ``b``) to another node.

    A component is identified by one of its nodes. Each iteration is materialized in the shared
    scratch folder, so losing an executor reruns a few tasks rather than all earlier iterations.
    """
    with working_folder(input_edges.sparkSession) as folder:
        edges, mappings = materialize(_simplify_edges(input_edges), folder), []
        while not mappings or not edges.isEmpty():
            mapping = _find_contraction_targets(edges, seed=len(mappings))
            edges = materialize(
                _simplify_edges(
                    _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
                ),
                folder,
            )
            mappings.append(mapping)

        # Compose the mappings from the last (smallest) to the first, so that each is joined only once.
        roots = mappings.pop()
        for mapping in reversed(mappings):
            roots = _relabel_nodes(mapping, "target", roots)
        return materialize(roots.select("node", col("target").alias("component")))


def with_group_statistics(
    nodes: DataFrame, node_col: str, edges: DataFrame, *aggregations: Column
) -> DataFrame:
    """Return each node in ``node_col`` with the ``group_id`` and ``group_size`` of its connected component.

    The id is the component's smallest node, and an isolated node forms its own component. ``nodes``
    must have one row per node; ``aggregations`` are additional aggregates computed per component.
    """
    components = connected_components(edges).toDF(node_col, "_group")
    members = join_dimension(nodes, components, [node_col], "left").withColumn(
        "_group", coalesce("_group", node_col)
    )
    group_stats = members.groupBy("_group").agg(
        F.min(node_col).alias("group_id"), count("*").alias("group_size"), *aggregations
    )
    return join_dimension(
        members.select(node_col, "_group"), group_stats, ["_group"]
    ).drop("_group")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a ``target``: whichever of itself and its neighbours has the smallest seeded hash."""
    endpoints = (
        struct(xxhash64(lit(seed), node_col).alias("lot"), col(node_col).alias("node"))
        for node_col in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its target in ``mapping``, leaving unmapped nodes unchanged."""
    joined = join_dimension(df, mapping.toDF(node_col, "_target"), [node_col], "left")
    return joined.withColumn(node_col, coalesce("_target", node_col)).drop("_target")
