"""Pipeline that chains the ``starmart.llm`` operators to turn raw documents into token ids.

Each stage takes the session, the previous stage's output, and the directory of input tables.
All stages except the last preserve the document schema.

    python corpus_pipeline.py --source /data/corpus --output /data/prepared
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from starmart.llm.decontamination.leaks import drop_contaminated
from starmart.llm.jobs import get_tokenizer_model_path, read_corpus_table
from starmart.llm.near_copies.join import drop_near_duplicates
from starmart.llm.pieces import encode_texts
from starmart.llm.repeats.removal import drop_repeats
from starmart.llm.toxicity.detector import drop_toxic, train_toxicity, with_labels
from starmart.session import create_session
from starmart.sources.store import TableStore


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labeled documents and drop every document it flags as toxic."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_toxic(docs, train_toxicity(with_labels(docs, labels)))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of 100-byte substrings and drop documents that become empty.

    ``n_chars`` is reduced by the number of characters removed. Null values stay null.
    """
    text_length = coalesce(length("text"), lit(0))
    deduplicated = drop_repeats(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return deduplicated.withColumn("n_chars", col("n_chars") + text_length)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids``, token count and ``decoded`` text, treating null text as empty."""
    encoded = encode_texts(docs, get_tokenizer_model_path())
    token_count = size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", token_count, "ids", "decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    return run_with_checkpoints(TableStore.temporary(spark), sf_dir)


def run_with_checkpoints(store: TableStore, sf_dir: str) -> DataFrame:
    """Run all stages, checkpointing each to ``store`` as a Parquet table named after the stage.

    Stages completed by an earlier attempt are skipped, and partially written output is ignored.
    A store is tied to one source directory, whose tables must not change between attempts.
    """
    docs = read_corpus_table(store.spark, sf_dir, "documents")
    source = str(sf_dir).rstrip("/")
    for name, stage in STAGES:
        if name not in store:
            store.commit(
                store.stage(name, stage(store.spark, docs, sf_dir)).marked(
                    source=source
                )
            )
        if store.state(name).marks.get("source") != source:
            raise ValueError(
                f"{store.root} holds the results of another source than {source}"
            )
        docs = store.read(name)
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run or resume the pipeline, then print each stage's row count and output paths."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--source", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder that takes every stage's result"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    args = parser.parse_args(argv)
    store = TableStore(spark or create_session(args.master), args.output)
    run_with_checkpoints(store, args.source)
    for name, _ in STAGES:
        print(name, store.state(name).rows, *store.folders(name), sep="\t")


if __name__ == "__main__":
    main()
