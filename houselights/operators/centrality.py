"""PageRank on a co-membership graph, without building the pairwise edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.operators.joins import skew_safe_join
from houselights.sources.scratch import frees_scratch, materialize

# Iterations between materializations. Iterations in one query plan reuse the membership shuffles.
STEPS_PER_PLAN = 4


@frees_scratch
def membership_rank(
    memberships: DataFrame,
    node: str,
    group: str,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return `node` and its PageRank `score` for nodes that share a group. Scores average 1.

    The edge weight between two nodes is the number of groups they share. Each iteration sums the
    contributions per group and gives every member that sum minus its own contribution, so the cost
    is linear in the memberships. Chebyshev acceleration cuts the iteration count to about a third.

    Every score is within the relative `tolerance` of its exact value. The convergence criterion
    guarantees this: an unaccelerated step changes no score by more than `tolerance * (1 - damping)`.
    """
    pairs = memberships.select(F.col(node).alias("node"), F.col(group).alias("group"))
    transitions = materialize(_build_transition_weights(pairs))
    state = transitions.where("private").select(
        "node", F.lit(1.0).alias("score"), F.lit(1.0).alias("previous")
    )
    weights = _chebyshev_weights(damping)
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    threshold = tolerance * (1 - damping)
    n_steps = STEPS_PER_PLAN
    while True:
        for weight in islice(weights, n_steps):
            state = _run_pagerank_step(transitions, state, damping, weight)
        state = materialize(state)
        residual = state.agg(
            F.max(F.abs(F.col("stepped") - F.col("previous")))
        ).first()[0]
        if residual is None or residual <= threshold:
            return state.select(
                F.col("node").alias(node), F.col("stepped").alias("score")
            )
        n_steps = min(
            STEPS_PER_PLAN,
            1 + math.ceil(math.log(threshold / residual, convergence_rate)),
        )


def _build_transition_weights(memberships: DataFrame) -> DataFrame:
    """Compute the `share` of a node's score sent to every other member of each of its groups.

    Every node also gets a `private` group, which cancels its self-contribution and carries its
    previous scores through an iteration. Each iteration then reads the state only once, so the
    query plan grows linearly.
    """
    peer_counts = memberships.groupBy("group").agg((F.count("*") - 1).alias("others"))
    shared_memberships = skew_safe_join(
        memberships, peer_counts.where(F.col("others") > 0), "group", "inner"
    )
    node_weights = shared_memberships.groupBy("node").agg(
        (1 / F.sum("others")).alias("share"), F.count("*").alias("n_groups")
    )
    group_edges = skew_safe_join(
        shared_memberships, node_weights, "node", "inner"
    ).select("node", "group", F.lit(False).alias("private"), "share")
    self_loops = node_weights.select(
        "node", "node", F.lit(True), -F.col("share") * F.col("n_groups")
    )
    return group_edges.union(self_loops)


def _run_pagerank_step(
    transitions: DataFrame, state: DataFrame, damping: float, weight: float
) -> DataFrame:
    group_key = ["group", "private"]
    group_totals = (
        skew_safe_join(transitions, state, "node", "inner")
        .groupBy(*group_key)
        .agg(
            F.expr("sum(score * share) AS flow"),
            F.expr("sum(score) FILTER (WHERE private) AS score"),
            F.expr("sum(previous) FILTER (WHERE private) AS previous"),
        )
    )
    unaccelerated_score = 1 - damping + damping * F.sum("flow")
    return (
        skew_safe_join(transitions, group_totals, group_key, "inner")
        .groupBy("node")
        .agg(
            (weight * unaccelerated_score + (1 - weight) * F.sum("previous")).alias(
                "score"
            ),
            F.sum("score").alias("previous"),
            unaccelerated_score.alias("stepped"),
        )
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights, assuming real eigenvalues within `spectral_radius`."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
