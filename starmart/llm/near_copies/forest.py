"""LSH forest (Bawa, Condie and Ganesan) stored as a sorted table.

Each text has one label per tree: the tree index followed by one MinHash digit per level. The sorted
labels form the leaves of prefix tries, and a node is a contiguous run of leaves with a common
prefix. Two texts with similarity s share a prefix of d digits with probability s ** d.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from starmart.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    mix64,
)
from starmart.llm.batches import Columns, map_tasks
from starmart.llm.frames import broadcast_if_small
from starmart.llm.near_copies.shingles import shingle_hashes
from starmart.sources.scratch import materialize

# Approximate upper bounds on the number of texts and shingles per block.
MAX_BLOCK_TEXTS = 256
MAX_BLOCK_SHINGLES = 256_000

_DIGIT_BYTES = 2


@dataclass(frozen=True)
class LshForest:
    """LSH forest with up to 256 ``trees`` of ``depth`` levels, over shingles of ``width`` words."""

    trees: int = 32
    depth: int = 8
    width: int = 5
    block_texts: int = MAX_BLOCK_TEXTS

    def miss_chance(
        self, similarity: np.ndarray | float, prefix_length: np.ndarray | int
    ) -> np.ndarray:
        """Return the probability that a pair with this similarity collides in none of the trees."""
        return (1 - similarity**prefix_length) ** self.trees

    def longest_prefix(self, similarity: float, allowed_miss: float) -> int:
        prefix_length = self.depth
        while (
            prefix_length > 1
            and self.miss_chance(similarity, prefix_length) > allowed_miss
        ):
            prefix_length -= 1
        return prefix_length

    def sign(self, texts: pa.Array) -> Columns:
        """Compute each text's count of ``shingles`` and its concatenated MinHash ``labels``."""
        hashes, counts = shingle_hashes(texts, self.width)
        values = hashes.astype(np.uint32) | 1
        starts = lengths_to_offsets(counts)[:-1][counts > 0]
        num_permutations = self.trees * self.depth
        multipliers = (
            mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        min_hashes = np.zeros((len(texts), num_permutations), np.uint64)
        permuted = np.empty_like(values)
        for i, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[counts > 0, i] = np.minimum.reduceat(permuted, starts)
        labels = np.empty((len(texts), self.trees, self.label_bytes), np.uint8)
        labels[:, :, 0] = np.arange(self.trees)
        digits = mix64(min_hashes).astype(f"u{_DIGIT_BYTES}")
        labels[:, :, 1:] = digits.view(np.uint8).reshape(len(texts), self.trees, -1)
        offsets = np.arange(len(texts) + 1) * labels[0].size
        return {"shingles": counts, "labels": binary_array(labels.ravel(), offsets)}

    def share_prefix(self, labels: pa.Array, prefix_length: int) -> np.ndarray:
        """Return a pairwise mask of texts that share a node in any tree, for a bounded batch."""
        digits = to_byte_buffers(labels)[0].reshape(len(labels), self.trees, -1)
        num_bytes = _prefix_bytes(prefix_length)
        node_hashes = digits[:, :, :num_bytes] @ np.cumprod(
            np.full(num_bytes, GOLDEN_RATIO_64)
        )
        collisions = np.zeros((len(labels),) * 2, bool)
        for start in range(0, len(labels), MAX_BLOCK_TEXTS):
            rows = slice(start, start + MAX_BLOCK_TEXTS)
            collisions[rows] = (node_hashes[rows, None] == node_hashes).any(axis=2)
        return collisions

    def within_reach(self, labels: pa.Array, prefix_lengths: np.ndarray) -> np.ndarray:
        """Like ``share_prefix``, but with per-text prefix lengths. Each pair uses the shorter."""
        collisions = np.zeros((len(labels),) * 2, bool)
        for prefix_length in np.unique(prefix_lengths[prefix_lengths <= self.depth]):
            collisions |= self.share_prefix(labels, prefix_length) & (
                prefix_lengths == prefix_length
            )
        return collisions | collisions.T

    @property
    def label_bytes(self) -> int:
        return _prefix_bytes(self.depth)

    @property
    def weight(self) -> Column:
        """The block capacity that a text uses, based on its number of ``shingles``."""
        return greatest("shingles", lit(MAX_BLOCK_SHINGLES // self.block_texts)).alias(
            "weight"
        )


def build_forest_leaves(
    forest: LshForest, signatures_df: DataFrame, min_prefix: int
) -> DataFrame:
    """Sort all leaves and materialize those with a ``matched`` prefix of at least ``min_prefix``.

    A leaf's longest common prefix is always with an adjacent leaf in sort order. The sorted leaves
    are split into bounded batches (``slice``) regardless of node boundaries, so the first and last
    leaf of each batch are assumed to match.
    """
    label_bytes = forest.label_bytes
    depth = forest.depth
    label_cols = [
        substring("labels", 1 + tree * label_bytes, label_bytes)
        for tree in range(forest.trees)
    ]
    leaves_df = signatures_df.select(
        explode(array(*label_cols)).alias("label"), "id", forest.weight
    )

    def match_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_index, batch in enumerate(batches):
            labels = to_byte_buffers(batch["label"])[0].reshape(-1, label_bytes)
            common_bytes = np.logical_and.accumulate(
                labels[1:] == labels[:-1], axis=1
            ).sum(axis=1)
            common_digits = np.concatenate(
                [[depth], (common_bytes - 1) // _DIGIT_BYTES, [depth]]
            )
            match_lengths = np.maximum(common_digits[:-1], common_digits[1:])
            filtered_batch = batch.filter(match_lengths >= min_prefix)
            yield {
                **{name: filtered_batch[name] for name in filtered_batch.column_names},
                "matched": match_lengths[match_lengths >= min_prefix],
                "slice": np.full(
                    len(filtered_batch),
                    TaskContext.get().partitionId() << 32 | batch_index,
                ),
            }

    sorted_df = leaves_df.repartitionByRange("label", "id").sortWithinPartitions(
        "label"
    )
    schema = "label binary, id bigint, weight int, matched int, slice bigint"
    return materialize(map_tasks(sorted_df, match_neighbours, schema))


def find_oversized_node_blocks(
    leaves_df: DataFrame, prefix_lengths: Sequence[int]
) -> DataFrame:
    """Return the ``id`` and ``block`` of texts in nodes that are too large for one block."""
    oversized_df = _find_shared_nodes(leaves_df, prefix_lengths).filter(
        col("load") > MAX_BLOCK_SHINGLES
    )
    return _assign_node_blocks(oversized_df).select("id", "block")


def assign_candidate_blocks(
    leaves_df: DataFrame, cores_df: DataFrame, prefix_lengths: Sequence[int]
) -> DataFrame:
    """Return the ``block`` and the blocks to compare with (``others``) per ``id`` in a probed node.

    A leaf probes a node if its ``prefix`` is in ``prefix_lengths`` and shorter than the length
    already ``searched``. Each node is represented by the groups (``party``) it contains, so pairs
    of texts are never enumerated. A group is either a single block or a core from ``cores_df``.
    A core's blocks are compared with all other groups, but not with each other.
    """
    non_core_weight = when(isnull("core"), col("weight")).otherwise(0)
    weighted_df = leaves_df.join(cores_df, "id", "left").withColumn(
        "weight", non_core_weight
    )
    party = struct(
        coalesce("core", "block").alias("name"),
        coalesce("pieces", lit(1)).alias("pieces"),
    )
    texts_df = _assign_node_blocks(
        _find_shared_nodes(weighted_df, prefix_lengths)
    ).join(cores_df, "id", "left")
    node_groups = _sorted_union(
        collect_set(collect_set("party")).over(Window.partitionBy("node"))
    )
    candidates_df = (
        texts_df.withColumn("party", party)
        .select("id", "core", "party", inline("nodes"))
        .groupBy("node", "slice")
        .agg(
            collect_list(struct("id", "core", "party")).alias("texts"),
            node_groups.alias("met"),
        )
        .select(inline("texts"), "met")
        .groupBy("id", "core", "party")
        .agg(_sorted_union(collect_set("met")).alias("met"))
    )
    candidate_groups = F.filter(
        "met", lambda group: ~group["name"].eqNullSafe(col("core"))
    )
    return candidates_df.filter(size(candidate_groups) > 0).select(
        "id",
        _salted_block_id(col("party.name"), col("party.pieces")).alias("block"),
        flatten(transform(candidate_groups, _all_block_ids)).alias("others"),
    )


def block_count(weight: Column) -> Column:
    return greatest(ceil(weight / MAX_BLOCK_SHINGLES), lit(1))


def _find_shared_nodes(
    leaves_df: DataFrame, prefix_lengths: Sequence[int]
) -> DataFrame:
    """Return probed nodes with multiple leaves, as one row per node and slice to bound row size."""
    node_window = Window.partitionBy("node")
    length = col("length")
    is_probed = (col("prefix") == length) & (length < col("searched"))
    return (
        leaves_df.withColumn("length", explode(lit(list(prefix_lengths))))
        .filter(col("matched") >= length)
        .withColumn("node", substring("label", 1, _prefix_bytes(length)))
        .groupBy("node", "slice")
        .agg(
            collect_list(struct("id", "weight")).alias("texts"),
            F.min(F.min("id")).over(node_window).alias("anchor"),
            F.sum(F.sum("weight")).over(node_window).alias("load"),
            F.sum(count("*")).over(node_window).alias("leaves"),
            F.max(F.max(is_probed)).over(node_window).alias("wanted"),
        )
        .filter("leaves > 1 AND wanted")
    )


def _assign_node_blocks(nodes_df: DataFrame) -> DataFrame:
    """Group texts by the smallest id in any of their nodes, salting large groups across blocks.

    This co-locates near-duplicates once, regardless of how many trees they collide in.
    """
    node_slices = collect_list(struct("node", "slice"))
    texts_df = materialize(
        nodes_df.select("node", "slice", "anchor", inline("texts"))
        .groupBy("id", "weight")
        .agg(F.min("anchor").alias("anchor"), node_slices.alias("nodes"))
    )
    block_counts_df = texts_df.groupBy("anchor").agg(
        block_count(F.sum("weight")).alias("pieces")
    )
    joined_df = texts_df.join(
        broadcast_if_small(block_counts_df.filter("pieces > 1")), "anchor", "left"
    ).fillna({"pieces": 1})
    return joined_df.select(
        "id", "nodes", _salted_block_id(col("anchor"), col("pieces")).alias("block")
    )


def _salted_block_id(group_id: Column, num_blocks: Column) -> Column:
    return xxhash64(group_id, pmod(xxhash64("id"), num_blocks))


def _all_block_ids(party: Column) -> Column:
    salts = sequence(lit(0), party["pieces"] - 1)
    return transform(salts, lambda salt: xxhash64(party["name"], salt))


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))


def _prefix_bytes(prefix_length: int | Column) -> int | Column:
    return 1 + _DIGIT_BYTES * prefix_length
