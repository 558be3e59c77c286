"""Graph algorithms implemented as iterative joins. Edges have the columns `node` and `target`.

Intermediate results are checkpointed to scratch storage to truncate lineage and limit recomputation on executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from promptmeter.frames import union_all
from promptmeter.scaling.joins import fits_broadcast, lookup_join
from promptmeter.sources.scratch import MaterializedTable, materialize, measure

# Breadth-first search checkpoints its visited set at this interval to keep the query plan small.
_HOPS_PER_CHECKPOINT = 16

_RANK_STEPS_PER_CHECKPOINT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` to each `node` connected to another node. The component ID is one of its nodes.

    Each iteration contracts every node into the node with the smallest hash among itself and its neighbours.
    Rehashing per iteration removes a constant fraction of nodes in expectation, so even a long chain takes O(log n)
    iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions: list[MaterializedTable] = []
    graph = measure(_to_undirected(edges))
    while graph.rows:
        neighbours = graph.table.selectExpr(
            "stack(2, node, target, target, node) AS (node, target)"
        )
        node_rank, target_rank = (
            f"struct(xxhash64({len(contractions)}, {endpoint}) AS rank, {endpoint} AS name)"
            for endpoint in ("node", "target")
        )
        contraction = measure(
            neighbours.groupBy("node").agg(
                expr(f"min(least({node_rank}, {target_rank})).name AS component")
            )
        )
        contractions.append(contraction)
        relabelled = graph.table
        for _ in range(2):
            relabelled = lookup_join(
                relabelled, contraction.table, ["node"], "inner", contraction.size_bytes
            )
            relabelled = relabelled.selectExpr("target AS node", "component AS target")
        graph = measure(_to_undirected(relabelled))

    if not contractions:
        return graph.table.withColumnRenamed("target", "component")
    components = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = components.table.selectExpr(
            "node AS component", "component AS final"
        )
        joined = lookup_join(
            contraction.table,
            final_labels,
            ["component"],
            "left",
            components.size_bytes,
        )
        components = measure(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components.table


def _to_undirected(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("node != target").selectExpr(
        "least(node, target) AS node", "greatest(node, target) AS target"
    )
    return canonical_edges.distinct()


def shortest_path_lengths(
    source_nodes: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the minimum `hops` to each `node` reachable from `source_nodes` over directed edges, per `keys` group."""
    join_keys = [*keys, "node"]
    frontier = measure(source_nodes.select(*join_keys).distinct())
    visited = frontier.table.withColumn("hops", lit(0))
    for hops in count(1):
        outgoing_edges = lookup_join(
            edges, frontier.table, join_keys, "semi", frontier.size_bytes
        )
        neighbours = outgoing_edges.select(
            *keys, col("target").alias("node")
        ).distinct()
        frontier = measure(neighbours.join(visited, join_keys, "anti"))
        if not frontier.rows:
            break
        visited = visited.unionByName(frontier.table.withColumn("hops", lit(hops)))
        if hops % _HOPS_PER_CHECKPOINT == 0:
            visited = materialize(visited)
    return visited


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank `score` of each `node` over `edges` with a `weight` column. Scores sum to 1.

    Node names must be non-empty. Teleportation and the scores of dangling nodes are distributed uniformly. Iteration
    stops once the L1 change in scores over one step is below `tolerance`.
    """
    out_weights = measure(
        union_all([nodes, edges]).groupBy("node").agg(F.sum("weight").alias("total"))
    )
    if not out_weights.rows:
        return nodes.selectExpr("node", "0D AS score")
    transitions = materialize(
        _build_transitions_with_hub(out_weights, edges, damping).hint("rebalance")
    )
    scores = transitions.filter("share = 0").select(
        "node", lit(1 / (out_weights.rows + 1)).alias("score")
    )
    # `scores` is the same size as `out_weights`. If it can be broadcast, several iterations can share one query plan.
    steps_per_checkpoint = (
        _RANK_STEPS_PER_CHECKPOINT if fits_broadcast(out_weights) else 1
    )
    while True:
        for _ in range(steps_per_checkpoint):
            contributions = lookup_join(
                transitions,
                scores.select("node", "score"),
                ["node"],
                "inner",
                out_weights.size_bytes,
            )
            scores = contributions.groupBy(col("target").alias("node")).agg(
                expr("sum(score * share) AS score"),
                expr("max(score) FILTER (WHERE share = 0) AS before"),
            )
        checkpoint = measure(
            scores,
            moved=expr("sum(abs(score - before))"),
            in_hub=expr("sum(if(node = '', score, 0))"),
        )
        scores = checkpoint.table
        if checkpoint.metrics["moved"] < tolerance:
            normalized_score = col("score") / (1 - checkpoint.metrics["in_hub"])
            return scores.filter("node != ''").select(
                "node", normalized_score.alias("score")
            )


def _build_transitions_with_hub(
    out_weights: MaterializedTable, edges: DataFrame, damping: float
) -> DataFrame:
    """Build the transition matrix, where `share` is the probability of moving from `node` to `target`.

    Teleportation goes through a virtual hub node with an empty name, which avoids a global sum per iteration. The hub
    retains half of its score to prevent oscillation. A self-loop with a share of 0 carries each node's previous score.
    """
    edge_columns = "(node, target, share)"
    edges_with_totals = lookup_join(
        edges, out_weights.table, ["node"], "inner", out_weights.size_bytes
    )
    into_hub = f"node, '', if(total IS NULL, 1, {1 - damping}D)"
    out_of_hub = f"'', node, {0.5 / out_weights.rows}D"
    return union_all(
        [
            edges_with_totals.selectExpr(
                "node", "target", f"{damping}D * weight / total AS share"
            ),
            out_weights.table.selectExpr(
                f"stack(3, {into_hub}, {out_of_hub}, node, node, 0D) AS {edge_columns}"
            ),
            edges.sparkSession.sql(
                f"SELECT stack(2, '', '', 0.5D, '', '', 0D) AS {edge_columns}"
            ),
        ]
    )
