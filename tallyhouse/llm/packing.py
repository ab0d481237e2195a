"""Pack documents into training sequences, splitting only those longer than a sequence.

Pieces are hash-partitioned into shards of a few thousand, each a bin-packing problem with the same length
distribution as the full dataset. Each shard is solved by an island-model genetic algorithm whose islands run in
different tasks. Between epochs, a shuffle migrates each island's best packing to the next island in its ring.
After the last epoch, the best packing for each shard is selected.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    first,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from tallyhouse.functions.numbers import integer_divide
from tallyhouse.llm.batches import Columns, map_groups
from tallyhouse.llm.columns import evaluate_once, doc_id
from tallyhouse.llm.evolution import Island
from tallyhouse.llm.tokens import ID_TYPE
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

SEQUENCE_LENGTH = 2048

_ISLAND_SCHEMA = "shard long, island int, migrant boolean, bins int, lengths array<int>, packings array<array<int>>"


@dataclass(frozen=True)
class SearchConfig:
    """Parameters of the packing search. Packing shards independently wastes less than one sequence per shard."""

    shard_size: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 40
    seed: int = 42

    def __post_init__(self):
        if min(self.shard_size, self.islands, self.population, self.epochs) < 1:
            raise ValueError(
                "shard_size, islands, population and epochs must be positive"
            )


def split_into_pieces(
    encoded: DataFrame, capacity: int = SEQUENCE_LENGTH, eos_id: int = 0
) -> DataFrame:
    """Append ``eos_id`` to each document's ``ids`` and split those that exceed ``capacity``.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset, its ``length`` and its ``ids``.
    Null ``ids`` are treated as empty, so every row produces at least one piece.
    """
    step = capacity * ID_TYPE.itemsize

    def split_ids(ids: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(ids), lit(step)),
            lambda pos: substring(ids, pos, step),
        )

    ids_with_eos = concat(
        coalesce("ids", lit(b"")), lit(np.array(eos_id, ID_TYPE).tobytes())
    )
    return encoded.select(
        doc_id(),
        posexplode(evaluate_once(ids_with_eos, split_ids)).alias("piece", "ids"),
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        integer_divide(F.length("ids"), ID_TYPE.itemsize).alias("length"),
        "ids",
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``, aiming to minimize the number of sequences.

    The total ``length`` of a sequence is at most ``capacity``, and no shard uses more sequences than best-fit
    decreasing would. The two columns overwrite any with the same names, and all other columns pass through.

    Every row is assigned, including duplicates; ties are broken by input order. A null length counts as 0, and a
    negative length or one above ``capacity`` raises ``ValueError``. Empty input produces an empty result.
    """
    length = coalesce(col("length").cast("bigint"), lit(0)).alias("length")
    # Materialize the generated ids so they stay stable across reads and task retries.
    item_id = monotonically_increasing_id().alias("item")
    items = materialize(pieces.select(item_id, length, struct("*").alias("row")))
    n_items, n_invalid = items.agg(
        count("*"), count_if(~col("length").between(0, capacity))
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} lengths lie outside 0 to {capacity}")

    shard = pmod(xxhash64("item"), lit(n_items // search.shard_size + 1)).alias("shard")
    contents = sort_array(collect_list(struct("item", "length"))).alias("contents")
    shards = materialize(
        items.filter(col("length") < capacity).groupBy(shard).agg(contents)
    )
    binned = shards.join(_find_best_packings(shards, capacity, search), "shard").select(
        "shard", inline(arrays_zip("contents", "packing"))
    )
    bin_window = Window.partitionBy("shard", "packing").orderBy("contents.item")
    assignments = binned.select(
        "contents.item",
        first("contents.item").over(bin_window).alias("sequence_id"),
        (F.sum("contents.length").over(bin_window) - col("contents.length")).alias(
            "offset"
        ),
    )
    row = col("row").withField("sequence_id", coalesce("sequence_id", "item"))
    packed_row = row.withField("offset", coalesce("offset", lit(0))).alias("row")
    return items.join(assignments, "item", "left").select(packed_row).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids``, keeping its pieces' ``doc_ids`` and ``offsets`` for attention masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _find_best_packings(
    shards: DataFrame, capacity: int, search: SearchConfig
) -> DataFrame:
    islands = shards.select(
        "shard",
        explode(sequence(lit(0), lit(search.islands - 1))).alias("island"),
        lit(False).alias("migrant"),
        col("contents.length").cast("array<int>").alias("lengths"),
        array().cast("array<array<int>>").alias("packings"),
    )
    for epoch in range(search.epochs):
        # Islands are small but CPU-intensive, so set the partition count explicitly instead of by data size.
        partitioned = islands.repartition(
            get_shuffle_partitions(shards), "shard", "island"
        )
        islands = map_groups(
            partitioned,
            ["shard", "island"],
            partial(_run_epoch, capacity, search, epoch),
            _ISLAND_SCHEMA,
        )
    best_packing = min_by(col("packings")[0], struct("bins", "island")).alias("packing")
    return islands.filter("migrant").groupBy("shard").agg(best_packing)


def _run_epoch(
    capacity: int, search: SearchConfig, epoch: int, group: pa.Table
) -> Columns:
    """Evolve one island and return two rows: its population, and its best packing as a migrant to the next island."""
    shard = group["shard"][0].as_py()
    island_id = group["island"][0].as_py()
    lengths = group["lengths"][0].values.to_numpy()
    island = Island(
        lengths, capacity, search.population, (search.seed, shard, island_id, epoch)
    )
    for packing in group.sort_by("migrant")["packings"].combine_chunks().flatten():
        island.admit(packing.values.to_numpy())
    if epoch == 0:
        island.found()
    island.evolve(search.generations)

    packings = [packing.astype(np.int32) for packing in island.packings()]
    n_bins = int(packings[0].max()) + 1
    population_row = shard, island_id, False, n_bins, lengths, packings
    migrant_row = (
        shard,
        (island_id + 1) % search.islands,
        True,
        n_bins,
        lengths,
        packings[:1],
    )
    return list(zip(population_row, migrant_row))
