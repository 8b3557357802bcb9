import math

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.neighbours import search
from starmart.llm.neighbours.hashing import CrossPolytopeTables, apply_rotation
from starmart.llm.neighbours.search import nearest_neighbours
from tests.llm.support import table
from tests.support import collect_sorted


def make_embeddings_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def test_fast_transform_matches_hadamard_matrix():
    hadamard = np.kron(np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]), [[1, 1], [1, -1]])
    assert apply_rotation(np.eye(8), np.ones((1, 8, 1))) == pytest.approx(
        hadamard / math.sqrt(8)
    )


def test_multiprobe_starts_at_home_bucket_and_covers_all_concatenated_hash_buckets():
    lsh_tables = CrossPolytopeTables(dimensions=3, tables=2, bits=7)
    vectors = np.random.default_rng(0).normal(size=(9, 3))
    probed_buckets = lsh_tables.buckets(vectors, probes=200)
    assert (probed_buckets[:, :, :1] == lsh_tables.buckets(vectors)).all()
    assert (np.sort(probed_buckets.reshape(9, -1)) == np.arange(256)).all()


def test_meets_recall_target_with_varying_norms_and_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(search, "CELL_SIDE", 40)
    rng = np.random.default_rng(1)
    vectors = np.float32(rng.normal(size=(900, 20)) * rng.uniform(0.2, 3, (900, 1)))
    vectors_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    actual = collect_sorted(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 3 = 0"), 5, sample_queries=60
        )
    )

    scores = vectors.astype(float) @ vectors.astype(float).T - np.diag([np.inf] * 900)
    expected = {
        (query, vec_id)
        for query in range(0, 900, 3)
        for vec_id in np.argsort(-scores[query])[:5]
    }
    assert len(
        expected & {(query, vec_id) for query, _, vec_id, *_ in actual}
    ) >= 0.9 * len(expected)
    assert [row[1] for row in actual] == [1, 2, 3, 4, 5] * 300
    assert [row[3] for row in actual] == pytest.approx(
        [scores[row[0], row[2]] for row in actual]
    )


def test_breaks_ties_by_lowest_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    rows = [
        *enumerate(invalid_vectors),
        *[(key, [2, 1]) for key in range(10, 400)],
        *[(7, [-1]), (7, [-1]), (8, [-3, 0, 1]), (8, [9, 0]), (None, [50, 50])],
    ]
    vectors_df = make_embeddings_df(spark, rows)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 8 OR vec_id IN (11, 399)"), 3
    )
    assert collect_sorted(neighbours_df.drop("measured_recall")) == [
        *[(7, 1, 8, 3), (7, 2, 10, -2), (7, 3, 11, -2)],
        *[(11, 1, 8, 18), (11, 2, 10, 5), (11, 3, 12, 5)],
        *[(399, 1, 8, 18), (399, 2, 10, 5), (399, 3, 11, 5)],
    ]


@pytest.mark.parametrize("count", [0, 1, 2])
def test_returns_all_other_rows_when_k_exceeds_row_count(spark, count):
    vectors_df = make_embeddings_df(spark, [(1, [1, 0]), (2, [-1, 0])][:count])
    assert nearest_neighbours(vectors_df, vectors_df, 20).count() == count * (count - 1)


def test_outlier_query_still_returns_k_neighbours(spark):
    cluster = np.random.default_rng(2).normal(5, 0.1, (60, 6))
    vectors_df = make_embeddings_df(
        spark, [*enumerate(cluster.tolist()), (99, [-5] * 6)]
    )
    neighbours_df = nearest_neighbours(vectors_df, vectors_df, 4, tables=2, recall=0.5)
    assert [rank for _, rank in collect_sorted(neighbours_df, "query_id", "rank")] == [
        1,
        2,
        3,
        4,
    ] * 61
