"""End-to-end corpus pipeline tests. The corpus and its toxic word are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmart.sources.scratch import materialize
from tests.llm.support import prose, table
from tests.support import collect_sorted

DOCUMENT_SCHEMA = dict(
    doc_id=pa.int64(), text=pa.string(), lang=pa.string(), n_chars=pa.int64()
)
ITEM, PASSAGE = prose(901, 30), prose(902, 55)


def write_corpus(corpus_dir, **tables):
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": dict(doc_id=pa.int64(), toxic=pa.int32()),
        "benchmark": dict(item_id=pa.int64(), text=pa.string()),
    }
    for name, schema in schemas.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    texts = {n: prose(n) for n in range(100)}
    texts |= {
        n: f"{prose(n, 20)} zzyqat {prose(n + 500, 20)} zzyqat" for n in range(100, 121)
    }
    texts |= {200: texts[1], 201: texts[2] + " ka"}
    texts |= {
        300: f"{prose(300)}|{PASSAGE}|",
        301: f"[{PASSAGE}]{prose(301)}",
        302: PASSAGE,
    }
    texts |= {400: f"{prose(400)} {ITEM}", 500: None, 501: "", 502: prose(502, 20_000)}
    rows = [
        (doc_id, text, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(120)]
    corpus_dir = write_corpus(tmp_path, labels=labels, benchmark=[(1, ITEM)])

    docs_df = table(
        spark, [*rows, rows[0], (None, prose(600), "xx", None)], **DOCUMENT_SCHEMA
    )
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus_dir))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted(
                docs_df[["doc_id"]].exceptAll(output_df[["doc_id"]])
            )
        ]
        docs_df = output_df
    assert removed_ids == {
        "toxicity": list(range(100, 121)),
        "near_copies": [200, 201],
        "repeated_passages": [302],
        "decontamination": [400],
    }
    trimmed_text = f"[]{prose(301)}"
    assert collect_sorted(docs_df.filter("doc_id = 301"), "text", "n_chars") == [
        (trimmed_text, len(trimmed_text))
    ]
    decoded = collect_sorted(
        corpus_pipeline.tokenize(spark, docs_df, corpus_dir), "doc_id", "decoded"
    )
    assert decoded == collect_sorted(docs_df.selectExpr("doc_id", "coalesce(text, '')"))


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_tokens", "ids", "decoded"],
        0,
    )


def test_retry_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch, capsys):
    corpus_dir = write_corpus(
        tmp_path, documents=[(doc_id, prose(doc_id)) for doc_id in range(9)]
    )
    output_args = ["--output", f"{corpus_dir}/prepared"]
    stage_calls = []

    def make_filter_stage(condition):
        def stage(spark, docs, sf_dir):
            stage_calls.append(condition)
            return docs.filter(condition)

        return stage

    stages = {
        "even": make_filter_stage("doc_id % 2 = 0"),
        "small": make_filter_stage("raise_error('lost') = doc_id"),
    }
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages.items())
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.main(["--source", corpus_dir, *output_args], spark)
    stages["small"] = make_filter_stage("doc_id < 5")
    corpus_pipeline.main(["--source", corpus_dir, *output_args], spark)

    assert stage_calls.count("doc_id % 2 = 0") == 1
    stage_counts = [
        line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()
    ]
    assert stage_counts == [["even", "5"], ["small", "3"]]
    (tmp_path / "other").mkdir()
    with pytest.raises(ValueError, match="another source"):
        corpus_pipeline.main(
            ["--source", write_corpus(tmp_path / "other"), *output_args], spark
        )
