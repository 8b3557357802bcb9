import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.repeats import removal
from starmart.llm.repeats.removal import drop_repeats, find_repeats
from starmart.llm.repeats.suffixes import (
    longest_previous_factors,
    previous_smaller,
    suffix_array,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import collect_sorted
from tests.support import settings as session_settings


def remove_repeats_brute_force(texts, length):
    seen = set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                repeat_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )


@given(st.permutations(range(37)), st.integers(0, 37))
def test_previous_smaller_values(values, size):
    values = values[:size]
    expected = [
        max([-1, *(j for j in range(i) if values[j] < v)]) for i, v in enumerate(values)
    ]
    assert previous_smaller(np.array(values, int)).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"\0" * 9, b"ab" * 6]), min_size=20),
    st.integers(8, 20),
)
def test_suffix_array_and_longest_previous_factors(parts, depth):
    text = b"".join(parts)
    suffixes = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(suffixes))
    assert [suffixes[i] for i in suffix_array(data, starts, depth)] == sorted(suffixes)
    assert longest_previous_factors(data, starts, depth).tolist() == [
        sum(text.index(suffix[:size]) < start for size in range(1, depth + 1))
        for start, suffix in enumerate(suffixes)
    ]


@pytest.mark.parametrize(
    ("length", "sample_share"), [(100, 0.0), (100, 1.0), (9, 1.0), (50, 0.5)]
)
def test_removal_matches_brute_force_with_or_without_hot_anchors(
    unbroadcast, length, sample_share
):
    rng = random.Random(length)
    passage = prose(1, 40)
    line = prose(2, 7)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[f"{prose(seed, 9)} {passage} {prose(-seed, 9)}" for seed in range(10, 400)],
        *[f"{prose(seed, 20)} {line} {prose(-seed, 20)}" for seed in range(400, 700)],
        *[
            prose(period, 30) + passage[:period] * (1 + 110 // period)
            for period in range(1, 90)
        ],
        *["".join(rng.choices(["ab", "b" * 40, "é"], k=30)) for _ in range(40)],
        *[prose(3, 40)[:size] for size in range(70, 110)],
    ]
    rng.shuffle(texts)
    docs_df = make_documents_df(unbroadcast, enumerate(texts))
    repeats_df = find_repeats(docs_df, length, sample_share=sample_share)
    assert collect_sorted(repeats_df) == list(remove_repeats_brute_force(texts, length))


def test_handles_hot_key_exceeding_task_batch_limits(spark, monkeypatch):
    limits = {
        "_SCANNED_AT_ONCE": 1,
        "_BATCHES_SIFTED_AT_ONCE": 2,
        "_SORTED_AT_ONCE": 1000,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(removal, name, limit)
    texts = [
        f"{prose(seed, 9)} {prose(1, 30)} {prose(seed % 40, 15)}"
        for seed in range(2, 70)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = collect_sorted(
            find_repeats(make_documents_df(spark, enumerate(texts)))
        )
    assert actual == list(remove_repeats_brute_force(texts, 100))


def test_finds_overlapping_repeats_in_periodic_text(spark):
    texts = [
        (prose(period, 30)[:period] * 200)[: 101 + 2 * period]
        for period in range(3, 40)
    ]
    repeats_df = find_repeats(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted(repeats_df) == list(remove_repeats_brute_force(texts, 100))


def test_duplicate_rows_count_as_one_document_and_null_key_sorts_last(spark):
    first_text, second_text = prose(1), prose(2)
    rows = [
        (None, first_text),
        (5, first_text),
        (5, first_text),
        (6, f"1{second_text}"),
        (6, f"2{second_text}"),
    ]
    actual = collect_sorted(
        find_repeats(make_documents_df(spark, rows)), "doc_id", "kept"
    )
    assert actual[:3] == [
        (None, b""),
        (5, first_text.encode()),
        (5, first_text.encode()),
    ]
    assert sorted(len(kept_bytes) for _, kept_bytes in actual[3:]) == [
        1,
        1 + len(second_text.encode()),
    ]


def test_drop_repeats_preserves_multibyte_characters_and_all_columns(spark):
    shared = prose(1)
    # In UTF-8, é and ĩ share their last byte, and ä and ö share their first.
    rows = [(1, f"é{shared}ä"), (2, f"ĩ{shared}ö"), (3, shared), (4, None), (5, "")]
    expected_df = make_documents_df(spark, [rows[0], (2, "ĩö"), *rows[3:]])
    trimmed_df = drop_repeats(make_documents_df(spark, rows))
    assert (trimmed_df.columns, collect_sorted(trimmed_df)) == (
        expected_df.columns,
        collect_sorted(expected_df),
    )


def test_both_joins_reuse_one_text_shuffle(unbroadcast, sample_dir, capsys):
    repeats_df = find_repeats(
        unbroadcast.read.parquet(f"{sample_dir}/documents.parquet")
    ).drop("kept")
    repeats_df.collect()
    repeats_df.explain()
    assert "ReusedExchange [id#" in capsys.readouterr().out
