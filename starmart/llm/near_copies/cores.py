"""Resolve very large clusters of near-duplicates in linear time.

Jaccard distance satisfies the triangle inequality, so all texts within half the maximum distance of
the same shingle set are linked to each other, and their links can be counted without pairwise
comparison. Such a group is called a *core*. Each block compares its texts with its own consensus
shingle set. Blocks from the same template reach the same consensus without exchanging data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmart.llm.batches import Columns, map_groups
from starmart.llm.frames import skew_aware_left_join
from starmart.llm.near_copies.forest import LshForest, block_count
from starmart.llm.near_copies.shingles import compute_consensus
from starmart.sources.scratch import materialize

# Avoid 0.5, where blocks would disagree on the consensus of a template with two variant wordings.
_CONSENSUS_QUORUM = 0.6


def find_cores(
    blocked_texts_df: DataFrame, forest: LshForest, threshold: float
) -> DataFrame:
    """Return the members of all cores larger than one block, given texts and their ``block``.

    Each row has the member's ``id``, its ``core``, the core's block count (``pieces``), the core's
    smallest id (``parent``), and the total ``copies`` of the other members (``links``).
    """

    def find_core_members(block: pa.RecordBatch) -> Columns:
        block = block.take(np.unique(block["id"].to_numpy(), return_index=True)[1])
        core_id, similarities = compute_consensus(
            block["text"], forest.width, _CONSENSUS_QUORUM
        )
        members = block.drop_columns("text").filter(similarities >= (1 + threshold) / 2)
        return {
            "core": [core_id] * len(members),
            **dict(zip(members.column_names, members.columns)),
        }

    texts_df = blocked_texts_df.select("block", "id", "copies", forest.weight, "text")
    schema = "core bigint, id bigint, copies bigint, weight int"
    members_df = materialize(map_groups(texts_df, ["block"], find_core_members, schema))
    core_stats_df = members_df.groupBy("core").agg(
        count("*").alias("texts"),
        F.min("id").alias("parent"),
        F.sum("copies").alias("documents"),
        block_count(F.sum("weight")).alias("pieces"),
    )
    link_count = (col("documents") - col("copies")).alias("links")
    large_cores_df = skew_aware_left_join(
        members_df, materialize(core_stats_df), "core", "texts"
    ).filter("pieces > 1")
    return materialize(
        large_cores_df.select("id", "core", "pieces", "parent", link_count)
    )
