"""Exact Jaccard similarity join on word shingles, using the pigeonhole principle on parity sketches.

1. Shuffle the blocks of all sketches into packed buckets. A document with too many unique blocks
   cannot have a match, which prunes most of a corpus.
2. Deduplicate the remaining documents, keeping one representative per shingle set.
3. Join each representative on its ``slack + 1`` rarest blocks. Similar sets share at least one of them.
4. Filter out most false positives by the Hamming distance of the folded sketches, then verify the
   remaining candidate pairs against their shingles.

For connected components, each document is first verified against a single central neighbor. Only pairs
that are still unconnected are compared afterwards, so a cluster of near-duplicates takes linear rather than
quadratic work. Pages built from the same template also avoid pairwise comparison, because the smaller of
two similar sets can have very few unique shingles.
"""

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallyhouse.llm.batches import (
    Columns,
    to_list_array,
    map_groups,
    map_partitions,
    map_slices,
    to_utf8_bytes,
)
from tallyhouse.llm.columns import doc_id, sanitized_text
from tallyhouse.llm.parity import Similarity, fold_shingles
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import HotKeys, join_dimension
from tallyhouse.operators.membership import BloomFilter
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize_with_cleanup, materialize

# Bytes of input text per bucket. For prose, this yields fewer than a million blocks.
_BYTES_PER_BUCKET = 8 << 20

_SETS = """node long, size long, folded array<long>, shingles array<long>,
    sketches array<struct<band: int, slack: bigint, blocks: array<bigint>>>"""


class JaccardJoin:
    """A self-join that finds similar documents in a DataFrame with ``doc_id`` and ``text`` columns.

    Rows with a null id or with null or empty text never match. Rows that share an id are treated as one
    document with the matches of all its texts. The similarity threshold is inclusive. Texts are never
    truncated, other columns are ignored, and empty input produces empty results. Each task compares
    about ``tile`` by ``tile`` documents at a time; the tile size does not affect the results.
    """

    def __init__(
        self, docs: DataFrame, similarity: Similarity = Similarity(), tile: int = 256
    ):
        self._texts = docs.select(doc_id(), sanitized_text())
        self._similarity = similarity
        self._tile = tile

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component."""
        roots = find_connected_components(
            self.copies().union(
                self._verified(self._pairs_with_leaders()).drop("similarity")
            )
        )
        labeled_keys = self._keys.join(roots, "node", "left").withColumn(
            "part", coalesce("root", "node")
        )
        cross_edges = materialize(self._links_across(labeled_keys))
        if not cross_edges.isEmpty():
            roots = find_connected_components(
                roots.union(cross_edges.drop("similarity"))
            )
        with_roots = self._described.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return with_roots.select(
            "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
        )

    def copies(self) -> DataFrame:
        """Map each duplicate ``doc_id`` to its ``representative``, the smallest id with the same shingle set."""
        members = join_dimension(self._candidates, self._representatives, "digest")
        return members.filter("doc_id != representative").select(
            "doc_id", "representative"
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives as ``left < right``, with their ``similarity``.

        Near-duplicates all match each other, so the output is quadratic in cluster size.
        """
        return self._links_across(self._keys.withColumn("part", col("node")))

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other documents it is similar to.

        Exact duplicates are counted without being expanded into pairs, so this costs the same as ``pairs``.
        Counts are exact unless an id has multiple distinct texts, whose matches may be counted more than once.
        """
        self_pairs = self._representatives.select(
            "representative", "representative"
        ).toDF("doc_id", "representative")
        members = materialize(self.copies().union(self_pairs).distinct())
        sizes = materialize(
            members.groupBy("representative").agg(count("*").alias("size"))
        )
        pairs = materialize(self.pairs().drop("similarity"))
        neighbors = pairs.union(pairs.select("right", "left")).toDF(
            "node", "representative"
        )
        neighbor_sizes = join_dimension(neighbors, sizes, "representative").select(
            "node", "size"
        )
        counts = (
            sizes.union(neighbor_sizes)
            .groupBy("representative")
            .agg((F.sum("size") - 1).alias("n_links"))
        )
        doc_counts = (
            join_dimension(members, counts, "representative")
            .groupBy("doc_id")
            .agg(F.sum("n_links").alias("n_links"))
        )
        return (
            self._described.select("doc_id")
            .join(doc_counts, "doc_id", "left")
            .fillna(0, "n_links")
        )

    @cached_property
    def _described(self) -> DataFrame:
        """Per-row summary: ``n_shingles``, the shingle set's ``digest`` and the shared blocks ``needed`` to match."""
        schema = "doc_id long, n_shingles long, digest binary, needed long"
        return materialize(
            map_slices(self._texts, partial(_summarize_slice, self._similarity), schema)
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        with_counts = self._described.join(
            _count_shared_blocks(self._texts, self._similarity), "doc_id"
        )
        return materialize(
            with_counts.filter("shared >= needed").select("doc_id", "digest")
        )

    @cached_property
    def _representatives(self) -> DataFrame:
        return materialize(
            self._candidates.groupBy("digest").agg(
                F.min("doc_id").alias("representative")
            )
        )

    @cached_property
    def _sets(self) -> DataFrame:
        ids = self._representatives.select(col("representative").alias("doc_id"))
        prefiltered = (
            BloomFilter(ids, "doc_id")
            .maybe(self._texts)
            .repartition(get_shuffle_partitions(ids), "doc_id")
        )
        texts = prefiltered.join(ids, "doc_id", "semi").distinct()
        return materialize(
            map_slices(texts, partial(_sketch_shingle_sets, self._similarity), _SETS)
        )

    def _sketches(self) -> DataFrame:
        """Return sketches of sets that can be the larger in a similar pair; ``tight`` sets can also be the smaller."""
        sets = self._sets.withColumn("set", xxhash64("folded"))
        percent = self._similarity.percent
        by_shingle = sets.withColumn("shingle", explode("shingles")).groupBy("shingle")
        doc_freqs = by_shingle.agg(F.min("node"), F.min("set"), count("*")).toDF(
            "shingle", "node", "set", "holders"
        )
        with_counts = sets.join(
            doc_freqs.filter("holders = 1").groupBy("node", "set").count(),
            ["node", "set"],
            "left",
        )
        max_overlap = col("size") - coalesce("count", lit(0))
        is_tight = (max_overlap * (100 + percent) >= 2 * percent * col("size")).alias(
            "tight"
        )
        eligible = with_counts.filter(max_overlap * 100 >= percent * col("size"))
        return materialize(eligible.select("node", "set", is_tight, inline("sketches")))

    @cached_property
    def _keys(self) -> DataFrame:
        """The ``block`` join keys of each ``node``, with a rarity score (``oddity``) that is low for common blocks."""
        sketches = self._sketches()
        blocks = (
            sketches.withColumn("filled", size("blocks"))
            .withColumn("block", explode("blocks"))
            .drop("blocks")
        )
        shared_blocks = join_dimension(
            blocks, blocks.groupBy("block").count().filter("count > 1"), "block"
        )
        sketch_window = Window.partitionBy("node", "set", "band")
        n_unique = col("filled") - count("*").over(sketch_window)
        ranked = shared_blocks.withColumns(
            {
                "place": n_unique
                + row_number().over(sketch_window.orderBy("count", "block")),
                "oddity": (n_unique + F.sum(1 / col("count")).over(sketch_window))
                / col("filled"),
            }
        )
        rarest_blocks = ranked.filter("place <= slack + 1")
        return materialize(
            rarest_blocks.select("block", "node", "tight", col("oddity").cast("float"))
        )

    def _pairs_with_leaders(self) -> DataFrame:
        """Pair each node with the lowest-``oddity`` leader of its blocks that passes the sketch filter.

        A block's leader is its node with the lowest ``oddity``, which is central to a cluster of near-duplicates.
        """
        leaders = self._keys.groupBy("block").agg(
            F.min(struct("oddity", "node")).alias("best")
        )
        joined = join_dimension(
            self._keys, leaders, "block", hot_keys=self._common_blocks
        ).filter("node != best.node")
        pairs = materialize(
            joined.select("node", "best.node", "best")
            .toDF("left", "right", "best")
            .distinct()
        )
        with_sketches = self._with_sets(pairs, "folded")
        candidates = with_sketches.filter(
            self._similarity.may_hold(col("left_set"), col("right_set"))
        )
        return candidates.groupBy("left").agg(F.min("best")["node"])

    @cached_property
    def _common_blocks(self) -> HotKeys:
        return HotKeys(self._keys, "block")

    def _with_sets(self, pairs: DataFrame, field: str) -> DataFrame:
        """Add ``left_set`` and ``right_set`` structs, holding ``size`` and the given field, to materialized pairs."""
        joined = pairs
        for side in ("left", "right"):
            sets = self._sets.select("node", struct("size", field)).toDF(
                side, f"{side}_set"
            )
            joined = join_dimension(joined, sets, side, hot_keys=HotKeys(pairs, side))
        return joined

    def _links_across(self, keys: DataFrame) -> DataFrame:
        """Return similar pairs of nodes that share a block but belong to different components (``part``).

        Only nodes outside a block's largest component probe for matches: tight nodes probe the whole block, and
        the others probe that component's tight nodes. Each such ``search`` is split into tiles.
        """
        keys = keys.select("block", "node", "part", "tight")
        searches = join_dimension(
            keys, _searches(keys), "block", hot_keys=self._common_blocks
        )
        in_main = col("part") == col("main")
        is_tight = col("tight")
        is_wide = col("search") == "wide"
        roles = {
            "seeks": ~in_main & (is_tight == is_wide),
            "is_sought": is_wide | (in_main & is_tight),
        }
        nodes = (
            searches.select("*", inline("searches"))
            .withColumns(roles)
            .filter("seeks OR is_sought")
        )
        nodes = materialize(
            nodes.drop("searches").join(
                self._sets.select("node", "size", "folded"), "node"
            )
        )

        def assign_tiles(
            role_col: str, alias: str, salt_col: str, replicate_col: str
        ) -> DataFrame:
            return nodes.filter(role_col).select(
                "block",
                "search",
                pmod(xxhash64("node"), ceil(col(salt_col) / self._tile)).alias(
                    salt_col
                ),
                explode(
                    sequence(lit(0), ceil(col(replicate_col) / self._tile) - 1)
                ).alias(replicate_col),
                struct("node", "part", "size", "folded").alias(alias),
            )

        probes = assign_tiles("seeks", "seeker", "seekers", "members")
        targets = assign_tiles("is_sought", "member", "members", "seekers")
        pairs = probes.join(targets, ["block", "search", "seekers", "members"]).filter(
            "member.part != seeker.part"
        )
        candidates = pairs.filter(
            self._similarity.may_hold(col("seeker"), col("member"))
        )
        return self._verified(candidates.select("seeker.node", "member.node"))

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, as ``left < right`` with their ``similarity``."""
        candidates = candidates.toDF("a", "b").select(
            least("a", "b"), greatest("a", "b")
        )
        left = col("left_set")
        right = col("right_set")
        overlap = size(array_intersect(left["shingles"], right["shingles"])).cast(
            "bigint"
        )
        # Explode a single-element array so the optimizer does not inline the intersection at every use.
        with_overlap = self._with_sets(
            materialize(candidates.toDF("left", "right").distinct()), "shingles"
        ).select(
            "left",
            "right",
            (left["size"] + right["size"]).alias("both"),
            explode(array(overlap)).alias("common"),
        )
        union_size = col("both") - col("common")
        matches = with_overlap.filter(
            100 * col("common") >= self._similarity.percent * union_size
        )
        return matches.select(
            "left", "right", (col("common") / union_size).alias("similarity")
        )


def deduplicate_documents(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Ties between rows with that id are broken by ascending text. Rows with a null id never match
    and are all retained.
    """
    components = materialize_with_cleanup(
        docs.sparkSession, JaccardJoin(docs, similarity).components
    )
    root_ids = components.filter("doc_id = component_id").select("doc_id")
    rows = docs.select(doc_id(), struct("*").alias("row")).join(
        root_ids, "doc_id", "semi"
    )
    ranked = rows.withColumn(
        "copy", row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    )
    return (
        ranked.filter("copy = 1").select("row.*").union(docs.filter("doc_id IS NULL"))
    )


def _searches(keys: DataFrame) -> DataFrame:
    """Return each block's largest component (``main``) and its wide and narrow ``searches``.

    Only searches with both ``seekers`` and ``members`` are included.
    """
    components = keys.groupBy("block", "part").agg(
        count("*").alias("all"), count_if("tight").alias("tight")
    )
    main = F.max(struct("all", "part", "tight"))
    n_outside = F.sum("all") - main["all"]
    n_tight_outside = F.sum("tight") - main["tight"]

    def build_search(name: str, n_probes: Column, n_targets: Column) -> Column:
        spec = struct(
            lit(name).alias("search"),
            n_probes.alias("seekers"),
            n_targets.alias("members"),
        )
        return when((n_probes > 0) & (n_targets > 0), spec)

    wide_search = build_search("wide", n_tight_outside, F.sum("all"))
    searches = array(
        wide_search, build_search("narrow", n_outside - n_tight_outside, main["tight"])
    )
    blocks = components.groupBy("block").agg(
        main["part"].alias("main"), array_compact(searches).alias("searches")
    )
    return blocks.filter(size("searches") > 0)


def _count_shared_blocks(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return, for each ``doc_id``, an upper bound on the number of blocks ``shared`` with another row."""
    texts = texts.filter("doc_id IS NOT NULL")
    n_partitions = get_shuffle_partitions(texts)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = n_partitions * (total_bytes // (n_partitions * _BYTES_PER_BUCKET) + 1)
    schema = "bucket int, marks array<int>, owners array<long>"
    # Sort so that a retried task produces the same slices regardless of input row order.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    packed = map_partitions(
        sorted_texts, partial(_bucket_blocks, similarity, n_buckets), schema
    )
    doc_ids = map_groups(
        packed.repartitionById(n_partitions, "bucket"),
        ["bucket"],
        _find_shared_block_owners,
        "doc_id long",
    )
    return doc_ids.groupBy("doc_id").agg(count("*").alias("shared"))


def _bucket_blocks(
    similarity: Similarity, n_buckets: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Hash-partition blocks into buckets, truncating each to a 32-bit fingerprint.

    Blocks that repeat within a slice are already known to be shared, so they go to one arbitrary bucket.
    Only their first occurrence in the task also goes to their hash bucket, which avoids skew from hot blocks.
    """
    prev_repeated = np.empty(0, np.int64)
    for piece in slices:
        sets = zip(
            piece["doc_id"].to_pylist(),
            similarity.shingle_sets(to_utf8_bytes(piece["text"])),
        )
        doc_blocks = [
            (owner, sketch.blocks)
            for owner, shingles in sets
            for sketch in similarity.sketches(shingles)
        ]
        if not doc_blocks:
            continue
        blocks = np.concatenate([blocks for _, blocks in doc_blocks])
        doc_ids = np.repeat(
            [owner for owner, _ in doc_blocks],
            [len(blocks) for _, blocks in doc_blocks],
        )
        distinct, inverse, counts = np.unique(
            blocks, return_inverse=True, return_counts=True
        )
        distinct_idx = np.empty(len(distinct), np.int64)
        distinct_idx[inverse] = np.arange(len(blocks))
        already_sent = counts > 1
        already_sent[already_sent] = np.isin(
            distinct[already_sent], prev_repeated, assume_unique=True
        )
        prev_repeated = distinct[counts > 1]

        hashed_idx = np.sort(distinct_idx[~already_sent])
        repeated_idx = np.flatnonzero(counts[inverse] > 1)
        bucket = np.concatenate(
            [
                (blocks[hashed_idx] >> 32) % n_buckets,
                np.full(len(repeated_idx), doc_ids[0] % n_buckets),
            ]
        )
        order = np.concatenate([hashed_idx, repeated_idx])[
            np.argsort(bucket.astype(np.min_scalar_type(n_buckets)), kind="stable")
        ]
        bucket_ids, lengths = np.unique(bucket, return_counts=True)
        yield bucket_ids, to_list_array(
            blocks[order].astype(np.int32), lengths
        ), to_list_array(doc_ids[order], lengths)


def _find_shared_block_owners(bucket: pa.Table) -> Columns:
    fingerprints, doc_ids = (
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("marks", "owners")
    )
    _, inverse, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    return [doc_ids[counts[inverse] > 1]]


def _summarize_slice(similarity: Similarity, piece: pa.RecordBatch) -> Columns:
    summaries = []
    for shingles in similarity.shingle_sets(to_utf8_bytes(piece["text"])):
        min_shared = min(
            (
                len(sketch.blocks) - sketch.slack
                for sketch in similarity.sketches(shingles)
            ),
            default=None,
        )
        summaries.append((len(shingles), xxh3_128_digest(shingles), min_shared))
    return piece["doc_id"], *zip(*summaries)


def _sketch_shingle_sets(similarity: Similarity, piece: pa.RecordBatch) -> Columns:
    sets = list(similarity.shingle_sets(to_utf8_bytes(piece["text"])))
    return (
        piece["doc_id"],
        [len(shingles) for shingles in sets],
        [fold_shingles(shingles) for shingles in sets],
        [shingles.view(np.int64) for shingles in sets],
        [similarity.sketches(shingles) for shingles in sets],
    )
