"""Community detection using the Louvain method (Blondel et al., 2008) with synchronous sweeps.

In each sweep, a random half of the nodes move to the neighbouring community with the highest modularity gain;
moving all at once would make neighbours oscillate. When modularity stops improving, each community is contracted
into one node and the process repeats on the smaller graph. Edges are partitioned once per level, and sweeps
do not shuffle them.
"""

from contextlib import closing
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.link_blocks import EdgeBlocks
from tallyhouse.sources.scratch import materialize, delete_materialized

# A level ends after this many consecutive sweeps improve modularity by less than the tolerance.
_MAX_STALLED_SWEEPS = 2


def detect_communities(
    edges: DataFrame, seed: int, tolerance: float = 0.01, block_edges: int = 2_000_000
) -> DataFrame:
    """Return the ``community`` of each ``node`` that has an edge. Community ids are arbitrary.

    ``edges`` is an undirected edge list without self-loops: two node columns and a positive integer weight.
    Modularity gains below ``tolerance`` per sweep count as converged. Each task holds about ``block_edges``
    edge endpoints.
    """
    level_edges = materialize(edges.toDF("node", "neighbour", "weight"))
    nodes = materialize(
        _symmetrize_edges(level_edges)
        .groupBy("node")
        .agg(F.sum("weight").alias("degree"))
    )
    membership = nodes.select("node", col("node").alias("community"))
    for level in count():
        with closing(
            EdgeBlocks(nodes, _symmetrize_edges(level_edges), block_edges)
        ) as graph:
            labels, modularity_gain = _move_nodes(
                nodes, graph, KeyedRandom(seed + level, "node"), tolerance
            )
            label_mapping = labels.select(
                col("node").alias("community"), col("community").alias("merged")
            )
            merged = join_dimension(membership, label_mapping, "community")
            membership = materialize(
                merged.select("node", col("merged").alias("community"))
            )
            if modularity_gain < tolerance:
                return membership
            level_edges = materialize(graph.contracted(labels))
        nodes = materialize(
            labels.groupBy(col("community").alias("node")).agg(
                F.sum("degree").alias("degree")
            )
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node", "weight"))


def _move_nodes(
    nodes: DataFrame, graph: EdgeBlocks, rng: KeyedRandom, tolerance: float
) -> tuple[DataFrame, float]:
    """Run the local moving phase and return the best ``community`` assignment found and its modularity gain."""
    num_nodes, total_degree = nodes.agg(F.count("*"), F.sum("degree")).first()
    labels = best_labels = nodes.withColumn("community", col("node"))
    if not num_nodes:
        return best_labels, 0.0
    scores, materialized, stalled_sweeps = [], [], 0
    for sweep in count():
        moves = materialize(
            graph.best_moves(_add_community_volumes(labels, num_nodes), total_degree)
        )
        score, potential_gain = moves.agg(
            F.sum("score") / total_degree, 2 * F.sum("gain") / total_degree
        ).first()
        stalled_sweeps = (
            stalled_sweeps + 1 if scores and score < max(scores) + tolerance else 0
        )
        if not scores or score > max(scores):
            delete_materialized(*materialized)
            best_labels, materialized = moves, []
        scores.append(score)
        materialized.append(moves)
        # On small graphs a sweep can stall by chance, so allow more attempts while the potential gain is large.
        if potential_gain < tolerance or stalled_sweeps >= _MAX_STALLED_SWEEPS * (
            1 if potential_gain < 10 * tolerance else 4
        ):
            return best_labels, max(scores) - scores[0]
        next_community = when(
            rng.uniform(f"sweep {sweep}") < 0.5, col("target")
        ).otherwise(col("community"))
        labels = moves.select("node", "degree", next_community.alias("community"))


def _add_community_volumes(labels: DataFrame, num_nodes: int) -> DataFrame:
    volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
    return join_dimension(labels, volumes, "community", dimension_rows=num_nodes)
