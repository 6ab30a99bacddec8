"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Every DataFrame here grows with the graph, and each iteration joins several. None is broadcast,
because that would repeatedly collect the graph on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.operators.joins import skew_safe_join
from houselights.sources.scratch import frees_scratch, materialize

# Search radius for leader selection; large enough to contract small components in one iteration.
MAX_HOPS = 3


def find_connected_components(
    memberships: DataFrame, node_col: str, link_col: str
) -> DataFrame:
    """Group the nodes that share a `link_col` value, directly or transitively.

    `node_col` must be a bigint, and null links are ignored. Returns `node_col`, `group_id` (the
    group's minimum node) and `group_size` for nodes in groups of two or more. Each node is joined
    only to the minimum node with the same link, so the edge count is linear even for a hot link.
    """
    hubs = memberships.groupBy(link_col).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("_highest")
    )
    hubs = hubs.where(F.col("a") < F.col("_highest")).drop("_highest")
    edges = _sort_merge_join(memberships, hubs, link_col, "inner").select(
        "a", F.col(node_col).alias("b")
    )
    labels = component_labels(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    labelled_nodes = _sort_merge_join(labels, components, "label", "inner")
    return labelled_nodes.select(
        F.col("node").alias(node_col), "group_id", "group_size"
    )


@frees_scratch
def component_labels(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with a representative node of its component as `label`.

    `edges` has endpoint columns `a` and `b`. Each iteration merges every node into a nearby leader,
    which removes a constant fraction of the nodes regardless of topology, so the number of
    iterations is logarithmic even for a path graph.
    """
    leader_mappings = []
    edges = materialize(_simplify_edges(edges))
    while not edges.isEmpty():
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        for endpoint in ("a", "b"):
            edges = _sort_merge_join(
                edges,
                leader_mappings[-1].withColumnRenamed("node", endpoint),
                endpoint,
                "inner",
            )
            edges = edges.withColumn(endpoint, F.col("leader")).drop("leader")
        edges = materialize(_simplify_edges(edges))

    labels = (leader_mappings.pop() if leader_mappings else edges).toDF("node", "label")
    for leaders in reversed(leader_mappings):
        labels = _sort_merge_join(
            leaders, labels.withColumnRenamed("node", "leader"), "leader"
        )
        labels = labels.select("node", F.coalesce("label", "leader").alias("label"))
    return labels


def _sort_merge_join(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    return skew_safe_join(df, lookup_df.hint("merge"), on, how)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate the undirected edges."""
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its `leader`, the node with the lowest hash within `MAX_HOPS` hops."""
    endpoints = F.explode(F.array("a", "b")).alias("node")
    min_hash_leader = F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias(
        "leader"
    )
    candidates = edges.select("a", "b", endpoints).withColumnRenamed("node", "leader")
    for _ in range(MAX_HOPS):
        leaders = (
            candidates.select(endpoints, "leader").groupBy("node").agg(min_hash_leader)
        )
        candidates = _sort_merge_join(
            edges.select("a", "b", endpoints), leaders, "node", "inner"
        ).drop("node")
    return leaders
