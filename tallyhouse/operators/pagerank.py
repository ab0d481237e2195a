"""Weighted PageRank by power iteration."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from tallyhouse.operators.joins import HotKeys, join_dimension
from tallyhouse.sources.scratch import materialize, delete_materialized

# Iterations within one query reuse a single shuffle of the edges; scores are materialized between queries.
_ITERATIONS_PER_QUERY = 4


def compute_pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node``, within a relative ``tolerance`` of the fixed point.

    ``edges`` has ``source``, ``target`` and a positive ``weight``, and both endpoints must be in ``nodes``.
    A dangling node (one with no outgoing edges) distributes its score evenly to all nodes. Scores sum to 1.

    Dangling mass and teleportation are both uniform, so they are combined into one constant
    ``base_score`` per node. It scales all scores equally and cancels out in the final normalization.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping}")
    edges = materialize(edges.select(col("source").alias("node"), "target", "weight"))
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outflow"))
    nodes = materialize(nodes.select("node").join(out_weights, "node", "left"))
    node_count, dangling_count, total_weight = nodes.agg(
        count("*"), count_if(isnull("outflow")), F.sum("outflow")
    ).first()
    if total_weight is None:
        return nodes.select("node", lit(1 / max(node_count, 1)).alias("score"))
    # Paths leave a node about as often as they enter it, so weighted out-degree is a good initial estimate.
    scores = nodes.withColumn(
        "score",
        1
        - damping
        + coalesce("outflow", lit(0)) * (damping * node_count / total_weight),
    )
    hot_sources = HotKeys(edges, "node")

    def run_iteration(
        current_scores: DataFrame, node_attributes: DataFrame, base_score: float
    ) -> DataFrame:
        score_per_weight = current_scores.select(
            "node", (col("score") / col("outflow")).alias("per_weight")
        )
        contributions = join_dimension(
            edges,
            score_per_weight,
            "node",
            hot_keys=hot_sources,
            dimension_rows=node_count,
        ).select(
            col("target").alias("node"),
            (col("weight") * col("per_weight")).alias("received"),
        )
        return (
            contributions.unionByName(node_attributes, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                (base_score + damping * coalesce(F.sum("received"), lit(0.0))).alias(
                    "score"
                ),
                *(
                    F.max(name).alias(name)
                    for name in node_attributes.columns
                    if name != "node"
                ),
            )
        )

    # An iteration's relative change accumulates along walks, and walks longer than this have negligible weight.
    max_walk_length = 1 + math.log(node_count / (1 - damping) ** 2) / math.log(
        1 / damping
    )
    total_score = float(node_count)
    dangling_mass = (1 - damping) * dangling_count
    max_change = math.inf
    to_delete = []
    while max_change * max_walk_length > tolerance:
        base_score = (
            (1 - damping) * total_score + damping * dangling_mass
        ) / node_count
        for _ in range(_ITERATIONS_PER_QUERY - 1):
            scores = run_iteration(scores, nodes, base_score)
        checkpoint = materialize(
            run_iteration(
                scores, scores.withColumnRenamed("score", "before"), base_score
            )
        )
        delete_materialized(*to_delete)
        to_delete = [checkpoint]
        total_score, dangling_mass, max_change = checkpoint.agg(
            F.sum("score"),
            F.sum(when(col("outflow").isNull(), col("score")).otherwise(0.0)),
            F.max(F.abs(col("score") / col("before") - 1)),
        ).first()
        scores = checkpoint.drop("before")
    return scores.select("node", (col("score") / total_score).alias("score"))
