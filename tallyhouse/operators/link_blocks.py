"""A block-partitioned graph that avoids reshuffling edges when community labels change.

Nodes are hash-partitioned into blocks, and each block packs its nodes' edges into arrays once. After that only
labels are shuffled: a block receives each neighbour's community once, however many edges point to that neighbour.
"""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, posexplode, size, xxhash64

from tallyhouse.operators.sizing import choose_bounded_partition_count

# Pickle this module's UDFs by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EdgeBlocks:
    """Packed blocks of ``edges`` (node, neighbour, weight; in both directions) between ``nodes`` (node, degree).

    A block holds about ``edges_per_block`` edges; a high-degree node adds at most one edge per graph node to its
    block. Blocks are persisted on executor disks until ``close``. Lost blocks are recomputed, so both inputs
    should be materialized.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame, edges_per_block: int):
        self._count = choose_bounded_partition_count(
            edges, edges.count(), edges_per_block
        )
        self._kind = node_type = nodes.schema["node"].dataType.simpleString()
        # Add a self-loop to every node. Its negative weight marks it and encodes the degree.
        with_self_loops = edges.union(nodes.select("node", "node", -col("degree")))
        partitioned = with_self_loops.withColumn(
            "block", self._block_of("node")
        ).repartitionById(self._count, "block")
        schema = (
            f"block int, nodes array<{node_type}>, degrees array<long>, homes array<int>, lengths array<int>, "
            f"neighbours array<int>, weights array<long>, wanted array<array<{node_type}>>"
        )
        packed = (
            partitioned.withColumn("owner", self._block_of("neighbour"))
            .groupBy("block")
            .applyInArrow(_pack_edges, schema)
        )
        self._blocks = self._kept(packed, "block")
        self._wanted = self._kept(
            self._blocks.select("block", posexplode("wanted").alias("owner", "nodes")),
            "owner",
        )

    def close(self) -> None:
        """Unpersist the cached tables to free executor disk space."""
        self._wanted.unpersist()
        self._blocks.unpersist()

    def best_moves(self, labels: DataFrame, ends: int) -> DataFrame:
        """Return each node's modularity contribution (``score``), best ``target`` community and ``gain`` from moving.

        ``labels`` has every ``node`` with its ``community`` and that community's ``volume``. ``ends`` is the
        total volume of the graph.
        """
        node_type = self._kind
        schema = f"node {node_type}, degree long, community {node_type}, score double, target {node_type}, gain double"
        return self._with_labels(labels, partial(_find_best_moves, ends=ends), schema)

    def contracted(self, labels: DataFrame) -> DataFrame:
        """Return the aggregated inter-community edges, each in one direction only."""
        schema = f"node {self._kind}, neighbour {self._kind}, weight long"
        partial_edges = self._with_labels(
            labels.withColumn("volume", lit(0).cast("long")),
            _aggregate_community_edges,
            schema,
        )
        return partial_edges.groupBy("node", "neighbour").agg(
            F.sum("weight").alias("weight")
        )

    def _with_labels(
        self,
        labels: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        labels_with_owner = labels.select(
            self._block_of("node").alias("owner"), "node", "community", "volume"
        )
        neighbour_labels = (
            self._wanted.filter(size("nodes") > 0)
            .groupBy("owner")
            .cogroup(
                labels_with_owner.repartitionById(self._count, "owner").groupBy("owner")
            )
            .applyInArrow(
                _lookup_neighbour_labels,
                f"block int, owner int, communities array<{self._kind}>, volumes array<long>",
            )
            .repartitionById(self._count, "block")
        )
        cogrouped = (
            self._blocks.drop("wanted")
            .groupBy("block")
            .cogroup(neighbour_labels.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            lambda block, block_labels: func(block, block_labels.sort_by("owner")),
            schema,
        )

    def _block_of(self, node_col: str) -> Column:
        return pmod(xxhash64(node_col), lit(self._count)).cast("int")

    def _kept(self, df: DataFrame, partition_col: str) -> DataFrame:
        persisted = df.repartitionById(self._count, partition_col).persist(
            StorageLevel.DISK_ONLY
        )
        # Spark only uses a cached table's partitioning once the cache is populated.
        persisted.count()
        return persisted


def _pack_edges(edges: pa.Table) -> pa.Table:
    """Pack edges into one row of arrays, sorted by node, with neighbours as indices into flattened ``wanted``."""
    edges = edges.sort_by("node")
    node, neighbour, owner, weight = (
        edges[name].to_numpy() for name in ("node", "neighbour", "owner", "weight")
    )
    unique_neighbours, indices = np.unique(neighbour, return_inverse=True)
    owners = np.empty(len(unique_neighbours), owner.dtype)
    owners[indices] = owner
    owner_order = np.argsort(owners, kind="stable")
    indices = np.argsort(owner_order).astype(np.int32)[indices]
    is_self_loop = weight < 0
    arrays = {
        "nodes": node[is_self_loop],
        "degrees": -weight[is_self_loop],
        "homes": indices[is_self_loop],
        "lengths": np.diff(_find_run_starts(node), append=len(node)).astype(np.int32),
        "neighbours": indices,
        "weights": np.maximum(weight, 0),
        "wanted": _to_list_array(unique_neighbours[owner_order], np.bincount(owners)),
    }
    return pa.table(
        {"block": edges["block"][:1]}
        | {
            name: _to_list_array(values, [len(values)])
            for name, values in arrays.items()
        }
    )


def _lookup_neighbour_labels(wanted: pa.Table, labels: pa.Table) -> pa.Table:
    labels = labels.sort_by("node")
    indices = np.searchsorted(
        labels["node"].to_numpy(), _flatten_to_numpy(wanted, "nodes")
    )
    lengths = wanted["nodes"].combine_chunks().value_lengths().to_numpy()
    communities, volumes = (
        _to_list_array(labels[name].to_numpy()[indices], lengths)
        for name in ("community", "volume")
    )
    return (
        wanted.select(["block", "owner"])
        .append_column("communities", communities)
        .append_column("volumes", volumes)
    )


def _find_best_moves(
    block: pa.Table, neighbour_labels: pa.Table, ends: int
) -> pa.Table:
    """Find each node's best community. Ties go to its current community, then to the highest community ID."""
    community_ids, codes = np.unique(
        _flatten_to_numpy(neighbour_labels, "communities"), return_inverse=True
    )
    volumes = np.empty(len(community_ids), np.int64)
    volumes[codes] = _flatten_to_numpy(neighbour_labels, "volumes")
    degree = _flatten_to_numpy(block, "degrees")
    current = codes[_flatten_to_numpy(block, "homes")]
    node, target, weight = _sum_edge_weights(block, np.arange(len(current)), codes)
    is_current = target == current[node]
    gain = weight - (degree / ends)[node] * (
        volumes[target] - is_current * degree[node]
    )
    starts = _find_run_starts(node)
    current_gain = gain[is_current]
    best_gain = np.maximum.reduceat(gain, starts)
    best_target = np.maximum.reduceat(
        np.where(gain == best_gain[node], target, 0), starts
    )
    return pa.table(
        {
            "node": _flatten_to_numpy(block, "nodes"),
            "degree": degree,
            "community": community_ids[current],
            "score": current_gain - degree / ends * degree,
            "target": community_ids[
                np.where(current_gain == best_gain, current, best_target)
            ],
            "gain": best_gain - current_gain,
        }
    )


def _aggregate_community_edges(block: pa.Table, neighbour_labels: pa.Table) -> pa.Table:
    community_ids, codes = np.unique(
        _flatten_to_numpy(neighbour_labels, "communities"), return_inverse=True
    )
    source, target, weight = _sum_edge_weights(
        block, codes[_flatten_to_numpy(block, "homes")], codes
    )
    return pa.table(
        {
            "node": community_ids[source],
            "neighbour": community_ids[target],
            "weight": weight,
        }
    ).filter(source < target)


def _sum_edge_weights(
    block: pa.Table, node_codes: np.ndarray, neighbour_codes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (node code, neighbour code) pairs in ascending order, with their total edge weights."""
    base = len(neighbour_codes)
    pairs = (
        np.repeat(node_codes * base, _flatten_to_numpy(block, "lengths"))
        + neighbour_codes[_flatten_to_numpy(block, "neighbours")]
    )
    order = np.argsort(pairs)
    starts = _find_run_starts(pairs[order])
    return *np.divmod(pairs[order[starts]], base), np.add.reduceat(
        _flatten_to_numpy(block, "weights")[order], starts
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]])


def _flatten_to_numpy(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )
