"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each (block, shard) pair is processed in one
task of bounded size, which computes matrix products tile by tile and immediately reduces each tile to its top k.
A query's per-shard results are then merged by tree aggregation, so no task collects a list from every shard.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import integer_divide
from tallyhouse.llm.batches import Columns, to_list_array, map_groups
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

# For vectors with squared norms below these limits, every partial sum fits in int64 or is exact in float64.
_INT64_SAFE_LIMIT = 2.0**62
_FLOAT64_EXACT_LIMIT = 2.0**52
_MAX_SCORE = np.iinfo(np.int64).max
_NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class TilingConfig:
    """Approximate row counts per task and per matrix product, and the merge fan-in. These do not affect results."""

    block_rows: int = 16_384
    shard_rows: int = 16_384
    tile_queries: int = 256
    tile_rows: int = 4096
    fan_in: int = 16

    def __post_init__(self):
        if (
            min(
                self.block_rows,
                self.shard_rows,
                self.tile_queries,
                self.tile_rows,
                self.fan_in - 1,
            )
            < 1
        ):
            raise ValueError("all sizes must be positive, and fan_in at least 2")


def quantize_embedding(embedding: Column, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)`` as a 64-bit integer. Non-finite components become null."""
    return transform(
        embedding, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the ``k`` highest-scoring candidates for each query, excluding the query itself.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The output has ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and a query with fewer than ``k``
    candidates gets all of them. Shorter vectors are zero-padded.

    Rows with a null id, vector or component are dropped. Duplicate ids keep the vector that sorts first.
    Scores that overflow 64 bits are clamped. Empty input produces an empty result.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    queries = _get_valid_vectors(queries)
    candidates = _get_valid_vectors(candidates)
    num_blocks = queries.count() // tiling.block_rows + 1
    num_shards = candidates.count() // tiling.shard_rows + 1

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
        return df.withColumns(
            {
                bucket_col: pmod(xxhash64("vec_id"), lit(num_buckets)),
                replica_col: replica_id,
            }
        )

    query_rows = bucket_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("is_query", lit(True))
    candidate_rows = bucket_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    ).withColumn("is_query", lit(False))
    partitioned = query_rows.unionByName(candidate_rows).repartition(
        get_shuffle_partitions(queries), "block", "shard"
    )
    schema = (
        "query_id long, shard long, best array<struct<loss: bigint, vec_id: bigint>>"
    )
    top_matches = map_groups(
        partitioned, ["block", "shard"], partial(_search_shard, k, tiling), schema
    )

    while num_shards > 1:
        num_shards = -(-num_shards // tiling.fan_in)
        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
        top_matches = top_matches.groupBy(
            "query_id", integer_divide("shard", tiling.fan_in).alias("shard")
        ).agg(merged)
    return top_matches.select("query_id", posexplode("best")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        (-col("col.loss")).alias("score"),
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    valid = df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda value: value.isNotNull())
    )
    return materialize(valid.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _search_shard(k: int, tiling: TilingConfig, group: pa.Table) -> Columns:
    group = group.sort_by("vec_id")
    is_query = group["is_query"].to_numpy()
    all_ids = group["vec_id"].to_numpy()
    if is_query.all() or not is_query.any():
        return []
    matrix = _to_matrix(group["vector"].combine_chunks())
    query_ids = all_ids[is_query]
    queries = matrix[is_query]
    ids = all_ids[~is_query]
    vectors = matrix[~is_query]
    tiles = (
        slice(start, start + tiling.tile_queries)
        for start in range(0, len(queries), tiling.tile_queries)
    )
    results = [
        _scan_tiles(query_ids[tile], queries[tile], ids, vectors, k, tiling.tile_rows)
        for tile in tiles
    ]
    scores, neighbours = (np.concatenate(parts) for parts in zip(*results))
    is_valid = scores != _NO_SCORE
    best = pa.StructArray.from_arrays(
        [-scores[is_valid], neighbours[is_valid]], ["loss", "vec_id"]
    )
    return (
        query_ids,
        np.full(len(query_ids), group["shard"][0].as_py()),
        to_list_array(best, is_valid.sum(axis=1)),
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack the vectors as zero-padded matrix rows, using the fastest dtype that keeps all products exact."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    doubles = matrix.astype(np.float64)
    max_sq_norm = np.einsum("ij,ij->i", doubles, doubles).max()
    return (
        doubles
        if max_sq_norm < _FLOAT64_EXACT_LIMIT
        else matrix if max_sq_norm < _INT64_SAFE_LIMIT else matrix.astype(object)
    )


def _scan_tiles(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    tile_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k scores and candidate ids for a tile of queries, best first. ``ids`` must be ascending."""
    scores, neighbours = [], []
    for start in range(0, len(ids), tile_rows):
        tile_ids = ids[start : start + tile_rows]
        exact_products = queries @ vectors[start : start + tile_rows].T
        products = exact_products.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        products[query_ids[:, None] == tile_ids] = _NO_SCORE
        top_indices = _top_k_indices(products, min(k, len(tile_ids)))
        scores.append(np.take_along_axis(products, top_indices, axis=1))
        neighbours.append(tile_ids[top_indices])
    scores = np.hstack(scores)
    neighbours = np.hstack(neighbours)
    order = np.argsort(~scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(
        neighbours, order, axis=1
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the ascending indices of each row's ``k`` highest scores, without sorting. Ties go to the lower index."""
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > threshold
    tied = scores == threshold
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    has_excess_ties = tied.sum(axis=1) > remaining_slots[:, 0]
    tied[has_excess_ties] &= (
        tied[has_excess_ties].cumsum(axis=1) <= remaining_slots[has_excess_ties]
    )
    return np.nonzero(above | tied)[1].reshape(-1, k)
