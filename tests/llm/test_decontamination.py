import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from starmart.llm.decontamination import qgrams
from starmart.llm.decontamination.leaks import drop_contaminated, find_contamination
from starmart.llm.decontamination.qgrams import MatchConfig, WindowIndex
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, prose, table
from tests.support import collect_sorted

BENCHMARK_ITEMS = [prose(seed, 30) for seed in range(3)]


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring, using unbanded DP."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, num_edits, rng):
    chars = list(text)
    for _ in range(num_edits):
        position = rng.randrange(len(chars))
        chars[position : position + rng.randint(0, 1)] = rng.choice(["", "a", "b", "c"])
    return "".join(chars)


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=12, max_size=40), st.randoms(use_true_random=True))
def test_qgram_filter_and_banded_alignment_match_full_alignment(item, rng):
    config = MatchConfig(window=40, error_rate=0.2, q=3, min_length=12)
    noise = ["".join(rng.choices("abc", k=rng.randrange(30))) for _ in range(4)]
    texts = [
        noise[0] + apply_random_edits(item, rng.randrange(11), rng) + noise[1],
        *noise[2:],
    ]
    results = WindowIndex([7], [item], config).search(texts).to_pylist()
    for text, matches in zip(texts, results):
        min_distance = min_substring_edit_distance(item, text)
        expected = min_distance if min_distance <= config.budget(len(item)) else None
        assert min((match["edits"] for match in matches), default=None) == expected


def test_matches_survive_hit_batching_and_never_span_texts(monkeypatch):
    index = WindowIndex([1, 2], [BENCHMARK_ITEMS[0][:60], "ha " * 500], MatchConfig())
    texts = [
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[0][:30],
        BENCHMARK_ITEMS[0][30:],
        "ha " * 99,
    ]
    unbatched = index.search(texts).to_pylist()
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 5)
    batched = index.search(texts).to_pylist()
    for results in (unbatched, batched):
        assert [[match["item_id"] for match in matches] for matches in results] == [
            [1],
            [],
            [],
            [2],
        ]


@pytest.mark.parametrize("block_characters", [300, 10**6])
def test_detects_exact_partial_and_fuzzy_leaks_among_edge_case_rows(
    spark, block_characters
):
    prefix = "🙂  Übung: " + prose(50) + "\n"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(10, prefix + BENCHMARK_ITEMS[0] + ". " + prose(51, 20_000))] * 2,
        (11, BENCHMARK_ITEMS[1].upper().replace(" ", " |\n")),
        (12, prose(52) + " " + BENCHMARK_ITEMS[2][40:130] + " " + prose(53)),
        (13, apply_random_edits(BENCHMARK_ITEMS[2], 9, random.Random(1))),
        (14, prose(54) + " " + BENCHMARK_ITEMS[0][:40] + " short one"),
        (None, BENCHMARK_ITEMS[1]),
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS),
            (5, BENCHMARK_ITEMS[1]),
            (6, None),
            (7, "short one"),
        ],
    )
    docs_df = make_documents_df(spark, rows)
    results = find_contamination(
        docs_df, benchmark_df, block_characters=block_characters
    ).collect()

    assert len(results) == len(rows) - 1
    leaks = {row.doc_id: row.item_ids for row in results if row.contaminated}
    assert leaks == {10: [0], 11: [1, 5], 12: [2], 13: [2], None: [1, 5]}
    [match] = next(row.matches for row in results if row.doc_id == 10)
    assert tuple(match) == (0, len(prefix), len(prefix + BENCHMARK_ITEMS[0]), 0)
    clean_df = drop_contaminated(
        docs_df, benchmark_df, block_characters=block_characters
    )
    assert collect_sorted(clean_df) == collect_sorted(
        docs_df.filter("doc_id < 10 OR doc_id = 14")
    )


def test_all_items_are_indexed_on_executors_in_bounded_blocks(spark, monkeypatch):
    def build_index_in_task(item_ids, texts, config):
        assert TaskContext.get() is not None
        assert sum(sorted(map(len, texts))[:-1]) <= 1000
        return WindowIndex(item_ids, texts, config)

    monkeypatch.setattr(
        "starmart.llm.decontamination.leaks.WindowIndex", build_index_in_task
    )
    rows = [(n, prose(n, 30)) for n in range(15)]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, rows),
        block_characters=1000,
    )
    assert collect_sorted(result_df, "doc_id", "item_ids") == [
        (n, [n]) for n in range(15)
    ]


def test_handles_empty_tables_and_null_item_id(spark):
    docs_df = make_documents_df(spark, [(1, BENCHMARK_ITEMS[0])])
    null_id_df = make_benchmark_df(spark, [(None, BENCHMARK_ITEMS[0])])
    assert collect_sorted(
        find_contamination(docs_df, make_benchmark_df(spark, []))
    ) == [(1, False, [], [])]
    assert collect_sorted(find_contamination(docs_df, null_id_df), "item_ids") == [
        ([None],)
    ]
    assert find_contamination(make_documents_df(spark, []), null_id_df).count() == 0
