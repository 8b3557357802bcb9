"""Toxicity detection tests. All toxic words are synthetic."""

import random
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.toxicity.crf import forward_backward
from starmart.llm.toxicity.cues import find_cues, mark_cues
from starmart.llm.toxicity.detector import (
    drop_toxic,
    score_toxicity,
    train_toxicity,
    with_labels,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    table,
    random_words,
)
from tests.support import collect_sorted

TOXIC_WORDS = ["zzyqat", "wjyfex", "qqjuzt"]


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = random_words(seed, 60)
    for index in rng.sample(range(60), 3):
        words[index] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark, [(n, make_toxic_text(n) if n % 5 == 0 else prose(n)) for n in range(300)]
    )
    rows = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (None, 1),
        (1, None),
        (5, 0),
        (999, 1),
    ]
    labels_df = table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())
    return train_toxicity(with_labels(docs_df, labels_df))


@pytest.mark.parametrize("length", range(9))
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(0, 4, length)
    couplings = rng.normal(0, 3, max(length - 1, 0))
    tags = np.array(list(product([0, 1], repeat=length)))
    pairs = tags[:, 1:] * tags[:, :-1]
    weights = np.exp(tags @ emissions + pairs @ couplings)
    unary_marginals, pairwise_marginals = forward_backward(emissions, couplings)
    assert unary_marginals == pytest.approx(weights @ tags / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_forward_backward_is_numerically_stable_on_long_sequences():
    emissions = np.repeat([-80.0, 80.0], 500_000)
    assert forward_backward(emissions, np.full(999_999, 5.0))[0].sum() == pytest.approx(
        500_000
    )


def test_duplicate_toxic_texts_do_not_turn_benign_words_into_cues(spark):
    seeds = [*range(300), *[0] * 50]
    rows = [(make_toxic_text(n) if n % 5 == 0 else prose(n), n % 5 == 0) for n in seeds]
    cues = find_cues(table(spark, rows, text=pa.string(), toxic=pa.bool_()))
    assert {f"{word} " for word in TOXIC_WORDS} <= set(cues)
    assert all(any(f"{word} ".startswith(cue) for word in TOXIC_WORDS) for cue in cues)


def test_weakest_cue_in_large_lexicon_still_matches(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(45_000)]
    rows = [(" ".join(words), True), (" ".join(words[::-1]), True), ("0iqq", True)]
    labelled_df = table(
        spark, [*rows, ("ok " * 90_000, False)], text=pa.string(), toxic=pa.bool_()
    )
    all_cues = find_cues(labelled_df, min_evidence=0.5)
    assert len(all_cues) > 250_000 and "0iqq " in all_cues

    sample_df = table(spark, [("ok 0İQQ", True)], text=pa.string(), toxic=pa.bool_())
    sample_cues = find_cues(labelled_df, min_evidence=0.5, within=sample_df)
    assert sample_cues == ["0iqq", "0iqq "]
    assert mark_cues(sample_df, sample_cues).first().spans == [(3, 7)]


def test_classifies_unseen_texts_and_locates_toxic_spans(spark, model):
    texts = {n: make_toxic_text(n) if n % 2 else prose(n) for n in range(1000, 1100)}
    texts[1] = f"🙂 İ, {prose(7)} ZZYQAT  wjyfex! {prose(8)} (qqjuzt)"
    scored_df = score_toxicity(make_documents_df(spark, texts.items()), model)
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    assert all((rows_by_id[n].score >= 0.5) == n % 2 for n in texts)
    assert [texts[1][start:end] for start, end, _ in rows_by_id[1].spans] == [
        "ZZYQAT  wjyfex",
        "qqjuzt",
    ]


def test_learns_context_dependent_toxicity_from_annotated_spans(spark):
    def make_example(seed):
        prefix = prose(seed, 5) + " "
        phrase = ["sour grapes", "sour milk", "sweet grapes"][seed % 3]
        spans = [(len(prefix), len(prefix + phrase))] if seed % 3 == 0 else []
        return f"{prefix}{phrase} {prose(-seed, 5)}", bool(spans), spans

    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    train_df = table(
        spark,
        map(make_example, range(300)),
        text=pa.string(),
        toxic=pa.bool_(),
        marks=spans_type,
    )
    docs_df = make_documents_df(
        spark, [(seed, make_example(seed)[0]) for seed in (900, 901, 902)]
    )
    scores = collect_sorted(
        score_toxicity(docs_df, train_toxicity(train_df, spans="marks")),
        "doc_id",
        "score",
    )
    assert [score >= 0.5 for _, score in scores] == [True, False, False]


def test_clean_edge_case_rows_pass_through_unchanged(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1)),
        (9, prose(2)),
        (9, prose(2)),
    ]
    filtered_df = drop_toxic(
        make_documents_df(spark, [*clean_rows, (None, make_toxic_text(1))]), model
    )
    assert collect_sorted(filtered_df) == collect_sorted(
        make_documents_df(spark, clean_rows)
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows", [[], [(None, False), (prose(1), False), (make_toxic_text(1), None)]]
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, rows):
    baseline_model = train_toxicity(
        table(spark, rows, text=pa.string(), toxic=pa.bool_())
    )
    docs_df = make_documents_df(spark, [(1, make_toxic_text(1)), (2, None)])
    scores = collect_sorted(score_toxicity(docs_df, baseline_model), "score")
    assert all(0 < score < 0.5 for (score,) in scores)
