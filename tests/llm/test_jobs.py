"""Validate every corpus job on the sample tables against SQL, brute force or held-out labels."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from starmart.llm import jobs, sql
from starmart.llm.__main__ import main
from tests.llm.support import run_corpus_sql
from tests.support import collect_sorted


def values(data_dir, table_name, column):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


def is_held_out(key, num_folds):
    return zlib.crc32(str(key).encode()) % num_folds == 0


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_copy_classes, sql.NEAR_COPY_CLASSES),
        (jobs.repeated_passages, sql.REPEATED_PASSAGES),
        (jobs.archive_round_trip, sql.ARCHIVE_RECORDS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    result_df = job(spark, sample_dir)
    assert (result_df.columns, collect_sorted(result_df)) == run_corpus_sql(
        statement, sample_dir
    )


def test_neighbours_meet_recall_target(spark, sample_dir):
    embeddings = values(sample_dir, "embeddings", "embedding")
    keys = np.array(list(embeddings))
    vectors = np.array(list(embeddings.values()))
    scores = vectors @ vectors.T - np.diag([np.inf] * len(keys))
    query_indices = np.flatnonzero(keys % 20 == 0)
    expected = {
        (keys[query], key)
        for query in query_indices
        for key in keys[np.argsort(-scores[query])[:20]]
    }
    actual = collect_sorted(
        jobs.embedding_neighbours(spark, sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_shards_are_balanced_by_size_and_colocate_duplicate_texts(spark, sample_dir):
    texts = values(sample_dir, "documents", "text")
    result_df = jobs.document_shards(spark, sample_dir)
    assert collect_sorted(result_df, "doc_id", "size", "text_crc32") == [
        (key, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for key, text in texts.items()
    ]
    rows, sizes = result_df.collect(), Counter()
    for row in rows:
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_mixing_model_beats_unigram_baseline_on_held_out_texts(spark, sample_dir):
    keys = [
        key for key in values(sample_dir, "documents", "text") if is_held_out(key, 10)
    ]
    held_out_table = pa.table({"doc_id": keys})
    columns, expected = run_corpus_sql(
        sql.UNIGRAM_BASELINE, sample_dir, held_out=held_out_table
    )
    actual = sorted(jobs.language_model_scores(spark, sample_dir).collect())
    assert [tuple(row[c] for c in columns) for row in actual] == list(
        map(pytest.approx, expected)
    )
    held_out = [row for row in actual if row.held_out]
    assert [row.doc_id for row in held_out] == keys
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    items = [item.upper() for item in values(sample_dir, "benchmark", "text").values()]
    texts = values(sample_dir, "documents", "text")
    expected = [
        (key, any(item in text.upper() for item in items))
        for key, text in texts.items()
    ]
    assert (
        collect_sorted(
            jobs.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_toxicity_meets_f1_target_on_held_out_labels(spark, sample_dir):
    labels = values(sample_dir, "labels", "toxic")
    result_df = jobs.toxicity_scores(spark, sample_dir)
    rows = collect_sorted(result_df, "doc_id", "held_out", "predicted")
    assert all(held_out == is_held_out(key, 5) for key, held_out, _ in rows)
    confusion = Counter(
        (labels.get(key), predicted) for key, held_out, predicted in rows if held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.8
    )


def test_url_verdicts_fall_back_to_models_when_no_rule_matches(spark, sample_dir):
    columns, expected = run_corpus_sql(sql.URL_RULES, sample_dir)
    actual = collect_sorted(jobs.url_verdicts(spark, sample_dir), *columns)
    assert [row if row[3] else (*row[:4], None) for row in actual] == expected
    assert {row[4] for row in actual if not row[3]} == {"allow", "block"}


def test_digests_match_sentencepiece(spark, sample_dir):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=jobs.get_tokenizer_model_path()
    )

    def compute_digests(key, text):
        ids = tokenizer.encode(text)
        hash_inputs = ",".join(map(str, ids)), tokenizer.decode(ids)
        return (
            key,
            len(ids),
            *[hashlib.sha256(part.encode()).hexdigest() for part in hash_inputs],
        )

    expected = [
        compute_digests(*row) for row in values(sample_dir, "documents", "text").items()
    ]
    assert collect_sorted(jobs.piece_round_trip(spark, sample_dir)) == expected


def test_cli_writes_full_job_output(spark, sample_dir, tmp_path):
    main(
        [
            "benchmark_leaks",
            "--source",
            sample_dir,
            "--write-to",
            f"{tmp_path}/x.parquet",
        ],
        spark,
    )
    written = values(tmp_path, "x", "contaminated")
    assert list(written) == list(values(sample_dir, "documents", "text")) and any(
        written.values()
    )
