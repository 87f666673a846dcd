"""Connected components by randomised contraction.

In each step every node takes the name of whichever of itself and its neighbours hashes lowest,
and nodes with the same name merge. The graph shrinks by a constant factor per step in expectation,
so even a long chain needs only a logarithmic number of them (Boegeholz, Brand and Todor,
"In-database connected component analysis", 2020). Neighbours are reduced by an aggregate and never
gathered, so hubs are harmless, and every step is written to the shared folder.
"""

from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, min_by, when, xxhash64

from panelforge.sources.literals import literal_table
from panelforge.sources.scratch import materialize

# A contracted graph of at most this many edges is not worth further passes over the cluster.
MAX_REMAINING_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_remaining_edges: int = MAX_REMAINING_EDGES
) -> DataFrame:
    """``node`` and ``component`` for every node of the string columns ``source`` and ``target``.

    A component is named after one of its nodes. An edge from a node to itself declares the node.
    """
    edges = materialize(edges.select("source", "target"), "edges")
    renamings = []
    for step in count():
        renamings.append(materialize(_min_rank_neighbours(edges, step), "renaming"))
        edges = materialize(_contract_edges(edges, renamings[-1]), "edges")
        if edges.count() <= max_remaining_edges:
            break

    remainder = _union_find(edges.collect())
    components = literal_table(
        edges.sparkSession, remainder.items(), "node string, name string"
    )
    for renaming in reversed(renamings):
        later = components.toDF("name", "final")
        components = renaming.join(later, "name", "left").selectExpr(
            "node", "nvl(final, name)"
        )
    return components.toDF("node", "component")


def _min_rank_neighbours(edges: DataFrame, step: int) -> DataFrame:
    def rank(name: str) -> Column:
        return xxhash64(lit(step), name)

    lower_end = when(rank("source") < rank("target"), col("source")).otherwise(
        col("target")
    )
    ends = edges.select(explode(array("source", "target")), lower_end).toDF(
        "node", "candidate"
    )
    return ends.groupBy("node").agg(
        min_by("candidate", rank("candidate")).alias("name")
    )


def _contract_edges(edges: DataFrame, renaming: DataFrame) -> DataFrame:
    renamed = edges.join(renaming.toDF("source", "a"), "source")
    renamed = renamed.join(renaming.toDF("target", "b"), "target").filter("a <> b")
    return renamed.selectExpr(
        "least(a, b) AS source", "greatest(a, b) AS target"
    ).distinct()


def _union_find(edges: Iterable[tuple[str, str]]) -> dict[str, str]:
    """Union-find over the last few edges."""
    parent: dict[str, str] = {}

    def root(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for source, target in edges:
        parent[root(source)] = root(target)
    return {node: root(node) for node in parent}
