"""PageRank and shortest paths over an edge list: `source`, `target` and a positive `weight`.

Both iterate a join and an aggregation until convergence. Intermediate results are checkpointed to
shared storage, which truncates the lineage and makes recovery from executor loss cheap.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.quotes import all_not_null
from farehouse.sources.scratch import IterationCheckpointer, materialize

_STEPS_PER_CHECKPOINT = 10
# Each relaxation reads the previous one twice, so the plan doubles in size until checkpointed.
_RELAXATIONS_PER_CHECKPOINT = 3


def pagerank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`. `edges_df` is read several times.

    A dangling node distributes its score across all nodes. Iteration stops when the L1 change in
    the scores over one step is below `tolerance`.
    """
    transitions_df = materialize(_build_transition_matrix(edges_df, damping))
    is_teleport_node = F.col("node").isNull()
    # Start one step out from the teleport node. `previous` lags `score` by one step.
    scores_df = transitions_df.filter(F.col("source").isNull()).selectExpr(
        "target AS node", "chance AS score", "double(target IS NULL) AS previous"
    )
    join_condition = F.col("source").eqNullSafe(F.col("node"))
    score_aggs = [
        F.expr(f"sum({name} * chance) AS {name}") for name in ("score", "previous")
    ]
    delta_expr = F.expr("sum(abs(score - previous))")
    total_expr = F.sum(F.when(~is_teleport_node, F.col("score")))
    checkpointer = IterationCheckpointer(edges_df.sparkSession)
    # The L1 delta starts at no more than 2 and shrinks by at least the damping factor per step.
    for _ in range(math.ceil(math.log(tolerance / 2, damping) / _STEPS_PER_CHECKPOINT)):
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions_df = scores_df.join(transitions_df, join_condition)
            scores_df = contributions_df.groupBy(F.col("target").alias("node")).agg(
                *score_aggs
            )
        scores_df = checkpointer.advance(scores_df)
        delta, total = scores_df.agg(F.zeroifnull(delta_expr), total_expr).first()
        if delta < tolerance:
            break
    return scores_df.filter(~is_teleport_node).select(
        "node", (F.col("score") / total).alias("score")
    )


def _build_transition_matrix(edges_df: DataFrame, damping: float) -> DataFrame:
    """Return the transition probability (`chance`) from each `source` to each `target`.

    Random jumps are routed through a virtual teleport node with a null ID. This preserves the
    score ratios between the real nodes and avoids a global aggregation in each step.
    """
    out_weights_df = edges_df.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    node_ids_df = edges_df.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    nodes_df = materialize(node_ids_df.join(out_weights_df, "node", "left"))
    teleport_node, node = F.lit(None), F.col("node")
    edge_probs_df = edges_df.join(nodes_df, F.col("source") == node).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("chance"),
    )
    to_teleport_df = nodes_df.select(
        node, teleport_node, F.nvl2("outgoing", F.lit(1 - damping), F.lit(1.0))
    )
    self_loop_df = edges_df.sparkSession.range(1).select(
        teleport_node, teleport_node, F.lit(1 - damping)
    )
    from_teleport_df = nodes_df.select(
        teleport_node, node, F.lit(damping / max(nodes_df.count(), 1))
    )
    return (
        edge_probs_df.union(to_teleport_df).union(self_loop_df).union(from_teleport_df)
    )


def shortest_paths(edges_df: DataFrame, graph_col: str) -> DataFrame:
    """Compute the minimum total `weight` from each node to every other reachable node.

    Each value of `graph_col` identifies a separate graph. `edges_df` is read several times.
    """
    edges_df = edges_df.select(
        graph_col, "source", "target", F.col("weight").cast("double")
    )
    next_edges_df = edges_df.toDF(graph_col, "target", "next", "extra")

    def extend_paths(paths_df: DataFrame) -> DataFrame:
        return (
            paths_df.join(next_edges_df, [graph_col, "target"])
            .filter(F.col("source") != F.col("next"))
            .selectExpr(
                graph_col, "source", "next AS target", "weight + extra AS weight"
            )
        )

    return relax_until_converged(
        edges_df, [graph_col, "source", "target"], "weight", extend_paths
    )


def relax_until_converged(
    initial_df: DataFrame,
    keys: Sequence[str],
    cost_col: str,
    extend: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the minimum `cost_col` of each key reachable from `initial_df` (Bellman-Ford).

    `extend` maps rows of keys and cost to the rows one hop further. It receives only the rows that
    improved in the last step, and iteration stops when none do. Rows with a null key are dropped.
    """
    current_cost = F.min(cost_col)
    candidate_cost = F.min("offered")

    def relax(best_df: DataFrame) -> DataFrame:
        candidates_df = extend(best_df.filter("improved")).select(
            *keys, F.col(cost_col).alias("offered")
        )
        return (
            best_df.unionByName(candidates_df, allowMissingColumns=True)
            .filter(all_not_null(*keys))
            .groupBy(*keys)
            .agg(
                F.least(current_cost, candidate_cost).alias(cost_col),
                F.coalesce(candidate_cost < current_cost, current_cost.isNull()).alias(
                    "improved"
                ),
            )
        )

    checkpointer = IterationCheckpointer(initial_df.sparkSession)
    best_df = initial_df.groupBy(*keys).agg(
        current_cost.alias(cost_col), F.lit(True).alias("improved")
    )
    while True:
        for _ in range(_RELAXATIONS_PER_CHECKPOINT):
            best_df = relax(best_df)
        best_df = checkpointer.advance(best_df)
        if best_df.filter("improved").isEmpty():
            return best_df.drop("improved")
