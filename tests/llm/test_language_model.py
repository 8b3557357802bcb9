import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.language_model import counts as bit_counts
from starmart.llm.language_model import scoring
from starmart.llm.language_model.events import (
    context_hashes,
    extract_events,
    get_event_symbols,
)
from starmart.llm.language_model.mixing import (
    CellTable,
    Mixer,
    Predictors,
    quantize_counts,
)
from starmart.llm.language_model.scoring import score_texts, train_mixing_model
from starmart.llm.language_model.unigrams import count_words, score_words
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import collect_sorted

TRAINING_TEXTS = [prose(seed, 200) for seed in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    return train_mixing_model(make_documents_df(spark, enumerate(TRAINING_TEXTS)))


def build_reference_predictors(code, texts):
    """Build predictors with one cell per (context, node) by counting bit decisions sequentially."""
    events, _ = extract_events(pa.array(texts))
    event_indices, nodes, bits = code.spell(get_event_symbols(events))
    counts = Counter()
    for contexts in context_hashes(events):
        counts.update(
            zip(
                (contexts[event_indices] + nodes.astype(np.uint64)).tolist(),
                bits.tolist(),
            )
        )
    keys = sorted({key for key, _ in counts})
    states = quantize_counts(
        np.array([counts[key, bit] for key in keys for bit in (False, True)])
    )
    cells = CellTable(np.array(keys, np.uint64), states)
    return Predictors(code, cells, cells)


def reference_score(text, mixer, predictors):
    costs = mixer.costs(extract_events(pa.array([text or ""]))[0], predictors)
    return -costs.sum(dtype=float) / math.log(10)


@pytest.fixture(scope="module")
def predictors(model):
    return build_reference_predictors(model.counts.code, TRAINING_TEXTS)


def reference_tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


@pytest.mark.parametrize("common_words", [0, 5])
def test_unigram_baseline_matches_formula_for_any_common_word_limit(
    spark, common_words
):
    train_texts = [*TRAINING_TEXTS[:3], "É é\x0bA a\u00a0a", None, TRAINING_TEXTS[0]]
    eval_texts = [*EDGE_CASE_TEXTS, prose(99), "a É\fa"]
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    vocabulary = count_words(make_documents_df(spark, enumerate(train_texts)))
    scores_df = score_words(
        make_documents_df(spark, enumerate(eval_texts)),
        vocabulary,
        common_words=common_words,
    )
    assert collect_sorted(scores_df) == [
        (
            key,
            len(reference_tokenize(text)),
            sum(token in counts for token in reference_tokenize(text)),
            counts.total(),
            pytest.approx(
                sum(
                    math.log10((counts[t] + 0.1) / denominator)
                    for t in reference_tokenize(text)
                )
            ),
        )
        for key, text in enumerate(eval_texts)
    ]


def test_next_byte_probabilities_sum_to_one(model, predictors):
    events, _ = extract_events(pa.array([prose(200, 4)]))
    for event in events:
        candidates = event ^ np.arange(256, dtype=np.uint64) << 56
        costs = model.mixer.costs(candidates, predictors)
        assert np.exp(-costs).sum() == pytest.approx(1, abs=1e-4)


def test_context_depends_only_on_preceding_bytes():
    word = "unpredictabilities"
    for prefix_len in range(len(word)):
        texts = [pa.array([text]) for text in (word, word[:prefix_len] + "zzzzzzzz zz")]
        first, second = (
            context_hashes(extract_events(text)[0])[:, : prefix_len + 1]
            for text in texts
        )
        assert (first == second).all()


def test_context_hashes_do_not_collide():
    text = f"{prose(1, 5000)} ".encode()
    hashes = context_hashes(extract_events(pa.array([text]))[0])
    for order, order_hashes in zip((2, 3, 5), hashes):
        contexts = {text[max(0, end - order) : end] for end in range(len(text) + 1)}
        assert len(set(order_hashes)) == len(contexts)
    assert len(np.unique(hashes)) == sum(
        len(set(order_hashes)) for order_hashes in hashes
    )


def test_sharded_counts_match_unsharded_reference(spark, predictors, monkeypatch):
    monkeypatch.setattr(bit_counts, "_BYTES_PER_SHARD", 10_000)
    monkeypatch.setattr(bit_counts, "_EVENTS_HELD", 500)
    counts = train_mixing_model(
        make_documents_df(spark, enumerate(TRAINING_TEXTS))
    ).counts

    def compare_shard(shard_predictors, events, frequencies):
        is_equal = (
            shard_predictors.decisions(events)[-1] == predictors.decisions(events)[-1]
        )
        return {
            "equal": [bool(is_equal.all())],
            "cells": [len(shard_predictors.long.keys)],
        }

    results = counts.map_shards(compare_shard, "equal boolean, cells int").collect()
    assert len(results) > 5 and all(shard.equal for shard in results)
    assert len(counts.short.keys) + sum(shard.cells for shard in results) == len(
        predictors.long.keys
    )


@pytest.mark.parametrize("common_events", [0, 300, 10**6])
def test_scores_match_reference_for_any_common_event_limit(
    spark, predictors, monkeypatch, common_events
):
    monkeypatch.setattr(bit_counts, "_BYTES_PER_SHARD", 300)
    monkeypatch.setattr(bit_counts, "_EVENTS_HELD", 500)
    trained_model = train_mixing_model(
        make_documents_df(spark, enumerate(TRAINING_TEXTS))
    )
    texts = [*EDGE_CASE_TEXTS, TRAINING_TEXTS[0], prose(99, 500), "quite unknown words"]
    scores_df = score_texts(
        make_documents_df(spark, enumerate(texts)),
        trained_model,
        common_events=common_events,
    )
    expected = [
        reference_score(text, trained_model.mixer, predictors) for text in texts
    ]
    assert [score for _, score, _ in collect_sorted(scores_df)] == pytest.approx(
        expected
    )


def test_partial_costs_per_text_are_bounded_by_core_count(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    captured_dfs = []
    original_map_tasks = bit_counts.map_tasks

    def spy_map_tasks(*args):
        captured_dfs.append(original_map_tasks(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(
        bit_counts, "_BYTES_PER_SHARD", sum(map(len, TRAINING_TEXTS)) // (4 * num_cores)
    )
    monkeypatch.setattr(bit_counts, "map_tasks", spy_map_tasks)
    docs_df = make_documents_df(spark, enumerate(TRAINING_TEXTS))
    score_texts(docs_df, train_mixing_model(docs_df), common_events=0)
    assert captured_dfs[-1].columns == ["row", "cost"]
    assert (
        len(TRAINING_TEXTS)
        <= captured_dfs[-1].count()
        <= len(TRAINING_TEXTS) * num_cores
    )


def test_sum_by_row_preserves_totals_when_block_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(bit_counts, "_BLOCKS_HELD", 2)
    monkeypatch.setattr(bit_counts, "_EVENTS_HELD", 1)
    row_ids = np.array([0, 1023, 1024, 2**33, 2**34 + 1])
    totals = Counter()
    for batch_row_ids, sums in bit_counts._sum_by_row([(row_ids, np.ones(5))] * 3):
        totals.update(dict(zip(batch_row_ids.tolist(), sums)))
    assert totals == dict.fromkeys(row_ids.tolist(), 3)


def test_mixer_trains_on_multi_megabyte_text(spark):
    text = f"{prose(1, 200)} " * 7000
    assert len(text) > 8 * 1024**2
    trained_model = train_mixing_model(make_documents_df(spark, [(1, text)]))
    assert (trained_model.mixer.parameters != Mixer().parameters).any()
    event_counts_df = trained_model.counts.map_shards(
        lambda _, events, frequencies: {"n": [frequencies.sum()]}, "n bigint"
    )
    assert sum(shard.n for shard in event_counts_df.collect()) == len(text.encode()) + 1


def test_bits_per_byte_is_lower_for_unshuffled_text_and_trained_mixer(spark, model):
    text = prose(300, 400)
    docs_df = make_documents_df(
        spark, [(1, text), (2, "".join(random.Random(0).sample(text, len(text))))]
    )
    [(_, natural_bpb), (_, shuffled_bpb)] = collect_sorted(
        score_texts(docs_df, model), "doc_id", "bits_per_byte"
    )
    untrained_model = scoring.MixingModel(model.counts, Mixer())
    assert natural_bpb < shuffled_bpb / 3
    assert (
        natural_bpb
        < collect_sorted(
            score_texts(docs_df, untrained_model), "doc_id", "bits_per_byte"
        )[0][1]
    )


def test_score_is_independent_of_other_texts(spark, model, predictors):
    texts = [*EDGE_CASE_TEXTS, *[prose(5, 20_000)] * 6]
    results = collect_sorted(
        score_texts(make_documents_df(spark, [(None, "x"), *enumerate(texts)]), model)
    )[1:]
    for (_, score, _), text in zip(results, texts, strict=True):
        assert (
            score == pytest.approx(reference_score(text, model.mixer, predictors))
            and score < 0
        )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, "two words"), (1, None)])
    untrained_model = train_mixing_model(empty_df)
    assert [
        row[2] for row in collect_sorted(score_texts(docs_df, untrained_model))
    ] == pytest.approx([8, 8])
    assert collect_sorted(score_words(docs_df, count_words(empty_df))) == [
        (1, 4, 0, 0, pytest.approx(0))
    ]
    assert score_texts(empty_df, untrained_model).count() == 0
