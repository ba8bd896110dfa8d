"""Connected components by iterative graph contraction.

In each iteration every node merges into the neighbour with the smallest hash, unless its own is
smaller, and the edges are rewritten between the merged nodes. Rehashing each time shrinks any graph
by a constant fraction in expectation, so a path of n nodes takes O(log n) iterations on shrinking
tables (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). Alternate
iterations compare node IDs instead, which collapses a star centred on its smallest node at once.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from blotter.sources.files import write_temp_table


def label_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label that two rows share if and only if their nodes are connected.

    ``edges`` is undirected and has two node columns. Each label is a node in its component. No step
    collects a whole component, or all edges of one node, into a single group.
    """
    labelled_df = nodes.withColumn("component", col(node_col))
    labels = _contract_graph(edges.toDF("node", "other"))
    return labelled_df if labels is None else _relabel(labelled_df, "component", labels)


def _contract_graph(edges: DataFrame) -> DataFrame | None:
    """Return the final ``leader`` of each connected ``node``, or None if none are connected."""
    leader_mappings = []
    for iteration in count():
        canonical_edges = edges.filter("node <> other").selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges = write_temp_table(canonical_edges.distinct())
        if edges.isEmpty():
            break
        leaders = _choose_leaders(edges, iteration)
        edges = _relabel(_relabel(edges, "node", leaders), "other", leaders)
        leader_mappings.append(leaders)

    labels = None
    for leaders in reversed(leader_mappings):
        labels = leaders if labels is None else _relabel(leaders, "leader", labels)
    return labels


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    node_key = f"struct({iteration % 2} * xxhash64({iteration}, node) AS hash, node)"
    other_key = (
        f"struct({iteration % 2} * xxhash64({iteration}, other) AS hash, other AS node)"
    )
    candidates = edges.selectExpr(
        f"inline(array({node_key}, {other_key}))",
        f"least({node_key}, {other_key}) AS bid",
    )
    # Grouping by the hash as well forces the leaders to be reshuffled for each join. Adaptive query
    # execution needs that shuffle to split the skewed partition of a high-degree node.
    return (
        candidates.groupBy("node", "hash")
        .agg(expr("min(bid).node AS leader"))
        .drop("hash")
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = df.join(
        leaders.selectExpr(f"node AS {column}", "leader AS _leader"), column, "left"
    )
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)
