"""Connected components using alternating small-star and large-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of steps
is logarithmic in the length of the longest path, and no step increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize, delete_materialized


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node of its component, its ``root``.

    ``input_edges`` is an undirected edge list with two node id columns. Roots have no output row of their own.
    """
    node_cols = input_edges.columns
    oriented_edges = input_edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = materialize(oriented_edges.filter(col("node") != col("root")))
    while not _is_star_forest(edges):
        small_star_edges = materialize(_apply_small_star(edges))
        delete_materialized(edges)
        edges = materialize(_apply_large_star(small_star_edges).distinct())
        delete_materialized(small_star_edges)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    is_unconverged = bool_or(col("role") == "node") & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _get_min_roots(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_col)).agg(F.min("root").alias("lowest"))


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: redirect each edge to the smallest node that its root points to."""
    joined = join_dimension(edges, _get_min_roots(edges, "root"), "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: connect each node and its other roots to its smallest root."""
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        join_dimension(edges, _get_min_roots(edges, "node"), "node")
        .select(source, "lowest")
        .toDF("node", "root")
    )
