import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.near_copies import join
from starmart.llm.near_copies.components import connected_components
from starmart.llm.near_copies.forest import LshForest
from starmart.llm.near_copies.join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_classes,
)
from starmart.llm.near_copies.shingles import compute_consensus, jaccard_matrix
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, prose, random_words
from tests.support import collect_sorted


def jaccard(left, right):
    a, b = (
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for w in (left.lower().split(), right.lower().split())
    )
    return len(a & b) / len(a | b)


def links(texts):
    pairs = (
        (a, b, jaccard(texts[a], texts[b]))
        for a, b in combinations(range(len(texts)), 2)
    )
    return [pair for pair in pairs if pair[2] >= 0.8]


def generate_variants(seed, count, length=100, edits=1):
    rng, texts = random.Random(seed), []
    for index in range(count):
        words = random_words(seed, length)
        for position in rng.sample(range(length), edits):
            words[position] = f"edit{index}"
        texts.append(" ".join(words))
    return texts


def test_jaccard_matrix_is_exact_for_rare_common_and_repeated_shingles():
    texts = [
        *generate_variants(1, 9),
        *generate_variants(2, 2),
        "a b",
        "A  b",
        "a b c",
        "go " * 50,
        prose(3, 9000),
    ]
    expected = [[jaccard(a, b) for b in texts] for a in texts]
    assert jaccard_matrix(pa.array(texts), 5).tolist() == expected


def test_minhash_collision_rate_approximates_jaccard_similarity():
    forest = LshForest(trees=256)
    texts = generate_variants(4, 2, length=400, edits=6)
    signatures = forest.sign(pa.array(texts))["labels"].tolist()
    labels = [np.frombuffer(signature, np.uint8) for signature in signatures]
    left, right = (label.reshape(256, -1)[:, 1:].reshape(-1, 2) for label in labels)
    assert (left == right).all(axis=1).mean() == pytest.approx(
        jaccard(*texts), abs=0.03
    )


def test_finds_each_pair_once_when_group_spans_multiple_blocks(unbroadcast):
    texts = [
        *generate_variants(5, 70),
        *generate_variants(6, 12, edits=2),
        *map(prose, range(100, 130)),
    ]
    pairs_df = find_similar_pairs(
        make_documents_df(unbroadcast, enumerate(texts)),
        SimilarityConfig(forest=LshForest(block_texts=8)),
    )
    assert collect_sorted(pairs_df) == links(texts)


def test_consensus_recovers_template_across_batches_with_exact_similarities():
    texts = generate_variants(9, 40, edits=2)
    template = prose(9, 100)
    (even_consensus, similarities), (odd_consensus, _) = (
        compute_consensus(pa.array(texts[n::2]), 5, 0.6) for n in (0, 1)
    )
    assert (
        even_consensus
        == odd_consensus
        == compute_consensus(pa.array([template]), 5, 0.6)[0]
    )
    assert even_consensus != compute_consensus(pa.array(texts[:1]), 5, 0.6)[0]
    assert similarities.tolist() == [jaccard(text, template) for text in texts[::2]]


def test_classes_and_link_counts_are_exact_within_and_across_cluster_cores(unbroadcast):
    close_variants = generate_variants(10, 40, 150)
    distant_variants = generate_variants(10, 15, 150, 2) + generate_variants(
        10, 9, 150, 4
    )
    texts = [
        *distant_variants,
        *close_variants,
        *(f"{text} {prose(11, 22)}" for text in close_variants),
        *close_variants[:3],
    ]
    classes_df = find_similarity_classes(
        make_documents_df(unbroadcast, enumerate(texts)),
        SimilarityConfig(forest=LshForest(block_texts=12)),
    )
    pairs = links(texts)
    class_ids = list(range(len(texts)))
    for a, b, _ in pairs * 3:
        class_ids[a] = class_ids[b] = min(class_ids[a], class_ids[b])
    assert collect_sorted(classes_df, "doc_id", "class_id", "n_links") == [
        (key, class_ids[key], sum(key in pair[:2] for pair in pairs))
        for key in range(len(texts))
    ]


def test_skips_pairwise_comparison_for_texts_sharing_a_template(spark, monkeypatch):
    num_compared = spark.sparkContext.accumulator(0)

    def spy_jaccard_matrix(texts, width):
        num_compared.add(len(texts))
        return jaccard_matrix(texts, width)

    monkeypatch.setattr(join, "jaccard_matrix", spy_jaccard_matrix)
    texts = [*generate_variants(12, 3000), *generate_variants(12, 1, edits=2)]
    classes_df = find_similarity_classes(
        make_documents_df(spark, enumerate(texts))
    ).filter("doc_id < 3000")
    assert collect_sorted(classes_df, "doc_id", "class_id", "n_links") == [
        (key, 0, 2999 + (jaccard(texts[key], texts[-1]) >= 0.8)) for key in range(3000)
    ]
    assert 0 < num_compared.value < 2 * len(texts)


def test_shortens_lsh_prefix_for_texts_with_many_borderline_pairs(spark):
    texts = generate_variants(7, 60)
    forest = LshForest(trees=4)
    initial_prefix_len = forest.longest_prefix(0.8, allowed_miss=0.5)
    shares_initial_prefix = forest.share_prefix(
        forest.sign(pa.array(texts))["labels"], initial_prefix_len
    )
    expected = links(texts)
    actual = collect_sorted(
        find_similar_pairs(
            make_documents_df(spark, enumerate(texts)),
            SimilarityConfig(0.8, 0.5, forest),
        )
    )
    assert sum(shares_initial_prefix[a, b] for a, b, _ in expected) < 0.8 * len(
        expected
    )
    assert set(actual) <= set(expected) and len(set(actual)) == len(
        actual
    ) > 0.97 * len(expected)


def test_handles_edge_case_rows_transitive_links_and_inclusive_threshold(spark):
    words = random_words(8, 60)
    assert jaccard(" ".join(words[:44]), " ".join(words[:54])) == 0.8
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *[
            (20, " ".join(words)),
            (21, " ".join(words[:44])),
            (22, " ".join(words[:54])),
        ],
        *[
            (30, "twice over"),
            (30, "twice over"),
            (31, "Twice\nover"),
            (None, "twice over"),
        ],
        *[(40, "one text"), (40, "or the other")],
    ]
    assert collect_sorted(find_similarity_classes(make_documents_df(spark, rows))) == [
        *[(key, key, int(key > 2), key) for key in range(6)],
        *[(key, key, 0, key) for key in (6, 7, 8)],
        *[(key, key - 6, 1, key - 6) for key in (9, 10, 11)],
        *[(20, 20, 1, 20), (21, 20, 1, 21), (22, 20, 2, 22)],
        *[(30, 30, 1, 30), (31, 30, 1, 31), (40, 40, 0, 40)],
    ]


def test_deduplication_keeps_lowest_id_per_class_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark, [(3, prose(1)), (2, prose(1) + " more"), (None, prose(1)), (4, None)]
    )
    assert collect_sorted(drop_near_duplicates(docs_df)) == collect_sorted(
        docs_df.filter("NOT doc_id <=> 3")
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 700))]
    edges_df = spark.createDataFrame(
        [(max(e), min(e)) for e in edges], "id long, parent long"
    )
    expected = [
        (key, 0 if key < 40 else 500) for key in [*range(1, 40), *range(501, 700), 999]
    ]
    assert collect_sorted(connected_components(edges_df)) == expected
