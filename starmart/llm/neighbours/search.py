"""Multi-probe LSH search: group rows and queries by bucket and compute exact inner products.

Each row is augmented with one coordinate so that all rows have the maximum norm, which reduces
maximum inner product search to angular search. The bucket count scales with the row count to keep
bucket size stable. The probe count is tuned by measuring the recall of a query sample against
brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    exists,
    explode,
    forall,
    greatest,
    hypot,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from starmart.llm.arrays import (
    run_start_mask,
    list_array,
    lengths_to_offsets,
    ranges,
    find_runs,
)
from starmart.llm.batches import Columns, map_groups, map_tasks
from starmart.llm.frames import column, id_column, broadcast_if_small
from starmart.llm.neighbours.hashing import CrossPolytopeTables
from starmart.sources.scratch import materialize

ROWS_PER_BUCKET = 256

# Buckets with more rows or queries than this are split into cells with up to about this many each.
CELL_SIDE = 1024

_MIN_BITS = 4
_HASH_BATCH_SIZE = 512
_CANDIDATES_SCHEMA = "query_id bigint, ids array<bigint>, scores array<double>"


@dataclass(frozen=True)
class VectorIndex:
    """LSH index of ``id``, ``vector`` and ``buckets`` rows, supporting up to ``k`` neighbours."""

    rows: DataFrame
    hashing: CrossPolytopeTables
    dimensions: int
    k: int


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    tables: int = 16,
    recall: float = 0.97,
    sample_queries: int = 256,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id, rank, key, score, measured_recall``.

    The score is the double-precision inner product, with ties broken by ascending key. Rows with
    the same key as the query are excluded. ``measured_recall`` is at least ``recall`` and is
    measured on up to ``sample_queries`` queries against a brute-force search of all rows. A query
    returns fewer than ``k`` rows only if fewer are eligible.

    Records with a null key are dropped, as are vectors that are null, all zeros, or contain a null
    or non-finite value. Short vectors are zero-padded. A key with multiple vectors is deduplicated
    to its highest score. The result is empty if either input is empty. Other columns are ignored.
    """
    index = build_index(rows, k, key=key, vector=vector, tables=tables)
    valid_queries = select_valid_vectors(queries, key, vector)
    probes, measured_recall = choose_probes(
        index, valid_queries, recall, sample_queries
    )
    results_df = _search_with_retries(index, valid_queries, probes).withColumnRenamed(
        "id", key
    )
    return results_df.withColumn("measured_recall", lit(measured_recall))


def select_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null key and a finite, non-zero vector."""
    values = col("vector")
    is_finite = forall(values, lambda x: F.abs(x.cast("double")) < math.inf)
    is_valid = isnotnull("id") & is_finite & exists(values, lambda x: x != 0)
    return rows.select(id_column(key), column(vector).alias("vector")).filter(is_valid)


def build_index(
    rows: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    tables: int = 16,
) -> VectorIndex:
    """Hash the valid rows into an LSH index.

    Among identical vectors, only the ``k + 1`` smallest keys are kept, since the rest can never be
    returned.
    """
    key_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    ranked_df = select_valid_vectors(rows, key, vector).withColumn("place", key_rank)
    pruned_df = materialize(
        ranked_df.filter(col("place") <= k + 1).drop("place").distinct()
    )
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    row_count, dimensions, max_norm = pruned_df.agg(
        count("*"), coalesce(F.max(size("vector")), lit(1)), F.max(norm)
    ).first()
    bits = max(_MIN_BITS, round(math.log2(max(row_count, 1) / ROWS_PER_BUCKET)))
    hashing = CrossPolytopeTables(dimensions + 1, tables, bits)

    def augment_vectors(vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / max_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    hashed_df = _with_buckets(
        pruned_df, dimensions, lambda vectors: hashing.buckets(augment_vectors(vectors))
    )
    return VectorIndex(materialize(hashed_df), hashing, dimensions, k)


def exact_neighbours(index: VectorIndex, queries: pa.Table) -> DataFrame:
    """Run a brute-force search in one scan of the index. The queries must fit in memory."""
    k, dimensions = index.k, index.dimensions
    query_batch = queries.combine_chunks().to_batches()[0]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _top_k_candidates(query_batch, batch, dimensions, k) for batch in batches
        )

    return _merged(
        map_tasks(index.rows.select("id", "vector"), score_batches, _CANDIDATES_SCHEMA),
        k,
    )


def choose_probes(
    index: VectorIndex, queries: DataFrame, recall: float, sample_queries: int
) -> tuple[int, float]:
    """Increase probes until a query sample meets ``recall``; return probes per table and recall."""
    sample = (
        queries.orderBy(xxhash64("id")).limit(sample_queries).toArrow().sort_by("id")
    )
    if not len(sample):
        return 1, 1.0
    exact_df = materialize(exact_neighbours(index, sample))
    ground_truth = (
        index.rows.join(broadcast(exact_df), "id")
        .select("query_id", "buckets")
        .toArrow()
    )
    if not len(ground_truth):
        return 1, 1.0
    query_indices = np.searchsorted(
        sample["id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    true_buckets = np.array(ground_truth["buckets"].to_pylist())
    query_vectors = _normalize_vectors(
        _to_matrix(sample["vector"].combine_chunks(), index.dimensions)
    )
    num_buckets = index.hashing.tables << index.hashing.bits
    probes = 1
    while True:
        probed_buckets = index.hashing.buckets(query_vectors, probes)
        probed_buckets += np.arange(len(sample))[:, None, None] * num_buckets
        measured_recall = float(
            np.isin(true_buckets + query_indices[:, None] * num_buckets, probed_buckets)
            .any(axis=1)
            .mean()
        )
        if measured_recall >= recall:
            return probes, measured_recall
        probes = math.ceil(probes * 1.2)


def search(index: VectorIndex, queries: DataFrame, probes: int) -> DataFrame:
    """Return ``query_id, rank, id, score`` for valid queries using ``probes`` buckets per table."""
    hashing = index.hashing
    dimensions = index.dimensions
    k = index.k
    hashed_queries = _with_buckets(
        queries, dimensions, lambda x: hashing.buckets(_normalize_vectors(x), probes)
    )
    combined_df = index.rows.withColumn("asks", lit(False)).unionByName(
        materialize(hashed_queries).withColumn("asks", lit(True))
    )
    entries_df = combined_df.select(
        "id", "vector", "asks", explode("buckets").alias("bucket")
    )

    def score_cell(cell: pa.RecordBatch) -> Columns:
        is_query = cell["asks"].to_numpy(zero_copy_only=False)
        return _top_k_candidates(
            cell.filter(is_query), cell.filter(~is_query), dimensions, k
        )

    return _merged(
        map_groups(
            _split_skewed_buckets(entries_df),
            ["bucket", "cell"],
            score_cell,
            _CANDIDATES_SCHEMA,
        ),
        k,
    )


def _search_with_retries(
    index: VectorIndex, queries: DataFrame, probes: int
) -> DataFrame:
    """Search, retrying queries that have under ``k`` results with more probes, up to all buckets."""
    results_df = materialize(search(index, queries, probes))
    if probes >= 2**index.hashing.bits:
        return results_df
    complete_ids = results_df.filter(col("rank") == index.k).select("query_id")
    incomplete_queries = materialize(
        queries.join(complete_ids.toDF("id"), "id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return results_df
    retried_df = _search_with_retries(index, incomplete_queries, 8 * probes)
    return results_df.join(complete_ids, "query_id", "left_semi").unionByName(
        retried_df
    )


def _split_skewed_buckets(entries_df: DataFrame) -> DataFrame:
    """Salt skewed buckets into a grid so that each query-row pair lands in exactly one cell."""
    is_query = col("asks")
    grid_sizes = entries_df.groupBy("bucket").agg(
        ceil(count_if(is_query) / CELL_SIDE).alias("across"),
        ceil(count_if(~is_query) / CELL_SIDE).alias("down"),
    )
    joined_df = entries_df.join(
        broadcast_if_small(grid_sizes.filter("across > 1 OR down > 1")),
        "bucket",
        "left",
    )
    query_splits, row_splits = (greatest(name, lit(1)) for name in ("across", "down"))

    def salt(num_splits: Column) -> Column:
        return pmod(xxhash64("id"), num_splits)

    query_cells = sequence(
        salt(query_splits), query_splits * row_splits - 1, query_splits
    )
    row_cells = sequence(
        salt(row_splits) * query_splits, (salt(row_splits) + 1) * query_splits - 1
    )
    cell = explode(when(is_query, query_cells).otherwise(row_cells))
    return joined_df.select("bucket", cell.alias("cell"), "id", "vector", "asks")


def _with_buckets(rows: DataFrame, dimensions: int, bucket_fn) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _HASH_BATCH_SIZE):
                chunk = batch.slice(start, _HASH_BATCH_SIZE)
                bucket_ids = bucket_fn(_to_matrix(chunk["vector"], dimensions))
                buckets = list_array(
                    bucket_ids.ravel(), np.arange(len(chunk) + 1) * bucket_ids[0].size
                )
                yield {"id": chunk["id"], "vector": chunk["vector"], "buckets": buckets}

    vector_type = rows.schema["vector"].dataType.simpleString()
    return map_tasks(
        rows, hash_batches, f"id bigint, vector {vector_type}, buckets array<bigint>"
    )


def _top_k_candidates(
    queries: pa.RecordBatch, rows: pa.RecordBatch, dimensions: int, k: int
) -> Columns:
    """Return each query's top ``k`` candidates from this batch of rows.

    Floating-point rounding in a matrix product varies by position, so the product is only used as
    a prefilter. Scores are then recomputed in a fixed order so that identical vectors tie exactly.
    """
    query_matrix = _to_matrix(queries["vector"], dimensions)
    row_matrix = _to_matrix(rows["vector"], dimensions)
    query_ids = queries["id"].to_numpy()
    ids = rows["id"].to_numpy()
    is_candidate = query_ids[:, None] != ids
    approx_scores = np.where(is_candidate, query_matrix @ row_matrix.T, -np.inf)
    limit = k + len(ids) - len(np.unique(ids))
    if limit < len(ids):
        tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(row_matrix).max()
        is_candidate &= (
            approx_scores
            >= (np.partition(approx_scores, -limit)[:, -limit] - tolerance)[:, None]
        )
    query_indices, row_indices = np.nonzero(is_candidate)
    scores = np.zeros(len(query_indices))
    for query_coords, row_coords in zip(query_matrix.T, row_matrix.T):
        scores += query_coords[query_indices] * row_coords[row_indices]
    top_k = _top_k_indices(query_indices, ids[row_indices], scores, k)
    offsets = lengths_to_offsets(
        np.bincount(query_indices[top_k], minlength=len(queries))
    )
    return {
        "query_id": query_ids,
        "ids": list_array(ids[row_indices[top_k]], offsets),
        "scores": list_array(scores[top_k], offsets),
    }


def _merged(candidates_df: DataFrame, k: int) -> DataFrame:
    """Merge and rank each query's candidate lists, keeping only a running top ``k`` in memory."""

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        query_ids, ids, scores = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
        )
        for batch in batches:
            batch_query_ids = (
                batch["query_id"]
                .to_numpy()
                .repeat(batch["ids"].value_lengths().to_numpy())
            )
            query_ids, ids = np.append(query_ids, batch_query_ids), np.append(
                ids, batch["ids"].flatten()
            )
            scores = np.append(scores, batch["scores"].flatten())
            top_k = _top_k_indices(query_ids, ids, scores, k)
            is_pending = query_ids[top_k] == batch["query_id"][-1].as_py()
            yield _rank_results(
                *(values[top_k[~is_pending]] for values in (query_ids, ids, scores))
            )
            query_ids, ids, scores = (
                values[top_k[is_pending]] for values in (query_ids, ids, scores)
            )
        yield _rank_results(query_ids, ids, scores)

    sorted_df = candidates_df.repartition("query_id").sortWithinPartitions("query_id")
    return map_tasks(
        sorted_df, rank_batches, "query_id bigint, rank int, id bigint, score double"
    )


def _rank_results(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> Columns:
    return {
        "query_id": query_ids,
        "rank": ranges(1, find_runs(query_ids)[1]),
        "id": ids,
        "score": scores,
    }


def _top_k_indices(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of each query's top ``k`` distinct IDs, by query and then descending score."""
    order = np.lexsort((-scores, ids, query_ids))
    order = order[run_start_mask(query_ids[order], ids[order])]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    return order[ranges(0, find_runs(query_ids[order])[1]) < k]


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by its max absolute value. Hashing is scale-invariant but uses float32."""
    return vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).tiny
    )
