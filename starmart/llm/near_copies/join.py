"""Similarity self-join: generate LSH candidates, verify them exactly, and assign class ids.

Each distinct text starts at the longest prefix that finds a link at the threshold with the target
recall. Since each verified link was found with a known probability, those links give an estimate of
how many were missed. Only texts with too many expected misses shorten their prefix, each as far as
necessary, and only pairs that newly share a node are verified. Links among near-duplicates of the
same template are resolved up front by the ``cores`` module.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    md5,
    struct,
    unhex,
    when,
)

from starmart.llm.arrays import list_array, struct_list_array
from starmart.llm.batches import Columns, map_groups, make_text_udf
from starmart.llm.frames import (
    skew_aware_left_join,
    id_column,
    broadcast_if_small,
    text_column,
)
from starmart.llm.near_copies.components import connected_components
from starmart.llm.near_copies.cores import find_cores
from starmart.llm.near_copies.forest import (
    LshForest,
    find_oversized_node_blocks,
    assign_candidate_blocks,
    build_forest_leaves,
)
from starmart.llm.near_copies.shingles import jaccard_matrix
from starmart.sources.scratch import materialize

_VERIFICATION_SCHEMA = (
    "id bigint, links bigint, parent bigint, unseen array<double>, "
    "partners array<struct<id bigint, similarity double>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join.

    Texts are linked when their similarity is at least ``threshold``. ``recall`` is the target
    probability of finding all of a text's links.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    forest: LshForest = LshForest()


DEFAULT_SIMILARITY = SimilarityConfig()


def find_similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per ``key`` with its ``class_id``, ``n_links`` and ``copy_of``.

    A class is a connected component of the similarity graph, identified by its smallest key.
    ``n_links`` counts the other documents at or above the threshold, including exact duplicates.
    ``copy_of`` is the smallest key with identical text.

    Null texts and texts without words never match, and texts are never truncated. Rows with a null
    key are dropped. Rows with the same key are deduplicated, keeping the text with the smallest
    digest. Empty input returns no rows, and other columns are ignored.
    """
    members_df, distinct_df, matches_df = _run_similarity_join(
        docs, key, text, similarity, list_partners=False
    )
    components_df = connected_components(
        matches_df.select("id", "parent").filter("parent < id")
    )
    link_counts_df = matches_df.groupBy("id").agg(F.sum("links").alias("links"))
    joined_df = distinct_df.join(link_counts_df, "id", "left").join(
        components_df, "id", "left"
    )
    classes_df = joined_df.select(
        "digest",
        "copies",
        coalesce("parent", "id").alias("class_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        col("id").alias("copy_of"),
    )
    non_empty_docs_df = skew_aware_left_join(
        members_df.filter("shingles > 0"), materialize(classes_df), "digest", "copies"
    )
    empty_docs_df = members_df.filter("shingles = 0").select(
        "id", "id", lit(0).cast("bigint"), "id"
    )
    return non_empty_docs_df.select(
        col("id").alias(key), "class_id", "n_links", "copy_of"
    ).union(empty_docs_df)


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return linked pairs of distinct texts as ``left_id``, ``right_id`` and ``similarity``.

    Each text is identified by its ``copy_of`` key, with ``left_id < right_id``. Edge cases are
    handled as in ``find_similarity_classes``.
    """
    matches_df = _run_similarity_join(docs, key, text, similarity, list_partners=True)[
        2
    ]
    return matches_df.select("id", inline("partners")).toDF(
        "left_id", "right_id", "similarity"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows whose key is null or the smallest in its similarity class."""
    classes_df = find_similarity_classes(docs, similarity, key=key, text=text).toDF(
        "id", "first", "n", "c"
    )
    duplicate_ids_df = broadcast_if_small(classes_df.filter("id > first").select("id"))
    return docs.join(
        duplicate_ids_df, docs[f"`{key}`"] == duplicate_ids_df["id"], "left_anti"
    )


def _run_similarity_join(
    docs: DataFrame,
    key: str,
    text: str,
    similarity: SimilarityConfig,
    list_partners: bool,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents, their distinct texts, and the verified matches among those texts."""
    texts_df = docs.select(id_column(key), text_column(text)).filter(isnotnull("id"))
    signature_udf = make_text_udf(similarity.forest.sign, "shingles int, labels binary")
    signatures_df = texts_df.select(
        "id", _text_digest(), signature_udf("text").alias("signature")
    )
    deduplicated_df = signatures_df.groupBy("id").agg(
        F.min(struct("digest", "signature")).alias("text")
    )
    members_df = materialize(
        deduplicated_df.select("id", "text.digest", "text.signature.*")
    )
    distinct_df = materialize(
        members_df.filter("shingles > 0")
        .groupBy("digest", "shingles", "labels")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    matches_df = _search_prefix_levels(texts_df, distinct_df, similarity, list_partners)
    return members_df.select("id", "digest", "shingles"), distinct_df, matches_df


def _search_prefix_levels(
    texts_df: DataFrame,
    distinct_df: DataFrame,
    similarity: SimilarityConfig,
    list_partners: bool,
) -> DataFrame:
    """Return the matches from the cores and from every prefix length that any text requires."""
    forest = similarity.forest
    allowed_miss = 1 - similarity.recall
    # Lower bound: sufficient even for a text that is linked to all others at the threshold.
    min_prefix = forest.longest_prefix(
        similarity.threshold, allowed_miss / (2 * distinct_df.count() + 1)
    )
    max_prefix = forest.longest_prefix(similarity.threshold, allowed_miss)
    leaves_df, prefix_lengths, shortened_df = (
        build_forest_leaves(forest, distinct_df, min_prefix),
        [max_prefix],
        None,
    )

    def with_prefixes(df: DataFrame) -> DataFrame:
        """Add each id's required ``prefix`` length and the length already ``searched``."""
        if shortened_df is None:
            return df.withColumns(
                {"prefix": lit(max_prefix), "searched": lit(forest.depth + 1)}
            )
        return df.join(shortened_df, "id", "left").fillna(
            max_prefix, ["prefix", "searched"]
        )

    # Cores only count their links, so skip them when the individual pairs must be listed.
    oversized_df = find_oversized_node_blocks(
        with_prefixes(leaves_df.filter(lit(not list_partners))), prefix_lengths
    )
    cores_df = find_cores(
        _join_texts(oversized_df, texts_df, distinct_df), forest, similarity.threshold
    )
    matches_df = cores_df.select("id", "links", "parent")
    core_members_df = broadcast_if_small(cores_df.select("id", "core", "pieces"))

    while prefix_lengths:
        assignments_df = with_prefixes(
            assign_candidate_blocks(
                with_prefixes(leaves_df), core_members_df, prefix_lengths
            )
        )
        candidates_df = _join_texts(assignments_df, texts_df, distinct_df)
        verified_df = materialize(
            _verify_by_tile(
                candidates_df, partial(_verify_tile, similarity, list_partners)
            )
        )
        matches_df = matches_df.unionByName(verified_df, allowMissingColumns=True)

        required_df = with_prefixes(
            _required_prefix_lengths(matches_df, similarity, min_prefix, max_prefix)
        )
        next_prefixes_df = required_df.selectExpr(
            "id", "prefix AS searched", "least(prefix, needed) AS prefix"
        )
        shortened_df = broadcast_if_small(
            next_prefixes_df.filter(col("prefix") < max_prefix)
        )
        [prefix_lengths] = (
            shortened_df.filter("prefix < searched").agg(collect_set("prefix")).first()
        )
    return matches_df


def _required_prefix_lengths(
    matches_df: DataFrame,
    similarity: SimilarityConfig,
    min_prefix: int,
    max_prefix: int,
) -> DataFrame:
    """Return the longest prefix expected to meet the recall target per ``id``, as ``needed``."""

    def meets_recall(length: int) -> Column:
        single_link_miss = float(
            similarity.forest.miss_chance(similarity.threshold, length)
        )
        return (
            F.sum(get("unseen", length - 1)) + single_link_miss <= 1 - similarity.recall
        )

    valid_lengths = [
        when(meets_recall(length), length)
        for length in range(min_prefix, max_prefix + 1)
    ]
    required_length = greatest(lit(min_prefix), *valid_lengths).alias("needed")
    return matches_df.filter(isnotnull("unseen")).groupBy("id").agg(required_length)


def _join_texts(
    assignments_df: DataFrame, texts_df: DataFrame, distinct_df: DataFrame
) -> DataFrame:
    """Add each ``id``'s signature and ``text``. If there are few ids, no other text is shuffled."""
    materialized_df = materialize(assignments_df)
    ids_df = broadcast_if_small(materialized_df.select("id"))
    filtered_texts_df = texts_df.join(ids_df, "id", "left_semi").withColumn(
        "own_digest", _text_digest()
    )
    signatures_df = materialized_df.join(
        distinct_df.join(ids_df, "id", "left_semi"), "id"
    )
    # Keep each id's text with the smallest digest. Using equality would make the digest a second
    # join key and force a shuffle on both keys.
    return signatures_df.join(filtered_texts_df, "id").filter("own_digest <= digest")


def _text_digest() -> Column:
    return unhex(md5("text")).alias("digest")


def _verify_by_tile(candidates_df: DataFrame, verify) -> DataFrame:
    """Apply ``verify`` to each tile: a single block, or two blocks that share a node.

    Each pair of texts is compared in at most one tile.
    """
    exploded_df = candidates_df.withColumn("other", explode("others")).select(
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
        *["id", "block", "prefix", "searched", "copies", "labels", "text"],
    )
    # Range partitioning balances the rows; hash partitioning would put several full tiles in one task.
    tiles_df = exploded_df.repartitionByRange("low", "high")
    return map_groups(tiles_df, ["low", "high"], verify, _VERIFICATION_SCHEMA).filter(
        "links > 0"
    )


def _verify_tile(
    similarity: SimilarityConfig, list_partners: bool, tile: pa.RecordBatch
) -> Columns:
    """Find each text's new links in a tile and estimate its missed links at each prefix length."""
    forest = similarity.forest
    ids, row_indices = np.unique(tile["id"].to_numpy(), return_index=True)
    tile = tile.take(row_indices)
    block_ids = tile["block"].to_numpy()
    prefix_lengths = np.arange(1, forest.depth + 1)
    pair_mask = (
        ids[:, None] != ids
        if tile["low"][0] == tile["high"][0]
        else block_ids[:, None] != block_ids
    )
    candidates = pair_mask & forest.within_reach(
        tile["labels"], tile["prefix"].to_numpy()
    )
    candidates &= ~forest.within_reach(tile["labels"], tile["searched"].to_numpy())

    jaccard = np.zeros(candidates.shape)
    candidate_indices = np.flatnonzero(candidates.any(axis=1))
    if len(candidate_indices):
        texts = tile["text"].take(candidate_indices)
        jaccard[np.ix_(candidate_indices, candidate_indices)] = jaccard_matrix(
            texts, forest.width
        )
    adjacency = candidates & (jaccard >= similarity.threshold)
    left, right = np.nonzero(adjacency)
    unique_similarities, inverse = np.unique(jaccard[left, right], return_inverse=True)
    miss_probs = forest.miss_chance(unique_similarities, prefix_lengths[:, None])
    miss_odds = miss_probs / (1 - miss_probs)
    expected_misses = np.column_stack(
        [np.bincount(left, row[inverse], len(ids)) for row in miss_odds]
    )
    output_mask = (left < right) & list_partners
    left, right = left[output_mask], right[output_mask]
    return {
        "id": ids,
        "links": adjacency @ tile["copies"].to_numpy(),
        "parent": ids[_label_components(adjacency)],
        "unseen": list_array(
            expected_misses.ravel().astype(float),
            np.arange(len(ids) + 1) * len(prefix_lengths),
        ),
        "partners": struct_list_array(
            left, len(ids), id=ids[right], similarity=jaccard[left, right]
        ),
    }


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
