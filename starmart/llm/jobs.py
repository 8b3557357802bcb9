"""Jobs that run each corpus operator with production settings on its full table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    substring_index,
    xxhash64,
)

from starmart.llm import pieces, sharding, url_filter
from starmart.llm.decontamination.leaks import find_contamination
from starmart.llm.frames import is_held_out
from starmart.llm.language_model.scoring import score_texts, train_mixing_model
from starmart.llm.language_model.unigrams import count_words, score_words
from starmart.llm.near_copies.join import find_similarity_classes
from starmart.llm.neighbours.search import nearest_neighbours
from starmart.llm.repeats.removal import find_repeats
from starmart.llm.toxicity.detector import score_toxicity, train_toxicity, with_labels
from starmart.llm.url_filter import ALLOW, BLOCK, Rule
from starmart.llm.warc import archives
from starmart.sources.scratch import materialize, create_scratch_folder

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
NUM_SHARDS = 16
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def get_tokenizer_model_path(folder: str | None = None) -> str:
    """Return the SentencePiece model path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL)


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and links (Jaccard 0.8 on five-word shingles)."""
    return find_similarity_classes(read_corpus_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all other vectors for the top 20 neighbours by inner product of every 20th vector."""
    vectors_df = read_corpus_table(spark, folder, "embeddings")
    queries_df = vectors_df.filter(col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(vectors_df, queries_df, NUM_NEIGHBOURS)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and a position (``slot``) in it, balancing shards by bytes.

    Identical texts share a shard unless they would exceed its capacity. Null text counts as empty.
    """
    text = coalesce("text", lit(""))
    records_df = materialize(
        read_corpus_table(spark, folder, "documents").select(
            "doc_id",
            (octet_length(text).cast("bigint") + 1).alias("size"),
            crc32(text).alias("text_crc32"),
            xxhash64(text).alias("text_hash"),
        )
    )
    record_columns = sharding.RecordShape("doc_id", "size", group="text_hash")
    slot_map_folder = create_scratch_folder(spark, "slot-maps")
    sharding.rebalance(
        records_df, record_columns, sharding.SlotMap.blank(), NUM_SHARDS
    ).publish(spark, slot_map_folder)
    slot_map = sharding.SlotMap.load(spark, slot_map_folder)
    assigned_df = sharding.assign_shards(records_df, record_columns, slot_map).drop(
        "text_hash"
    )
    return sharding.add_shard_positions(assigned_df, "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under both models, trained on a 90% split."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = is_held_out("doc_id", LANGUAGE_MODEL_FOLDS)
    train_df = docs.filter(~held_out)
    baseline_df = score_words(docs, count_words(train_df))
    return baseline_df.join(
        score_texts(docs, train_mixing_model(train_df)), "doc_id"
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        *[
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ],
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark passages and return the matching spans."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(read_corpus_table(spark, folder, "documents"), benchmark)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and output digests."""
    return find_repeats(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each record's metadata."""
    pages_df = read_corpus_table(spark, folder, "pages")
    archive_files = archives.write_archives(
        pages_df, create_scratch_folder(spark, "archives")
    )
    return archives.resolve_revisits(archives.read_archives(archive_files)).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
        "status",
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    encoded_df = pieces.encode_texts(
        read_corpus_table(spark, folder, "documents"), get_tokenizer_model_path()
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training on 80% of the labels."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = is_held_out("doc_id", TOXICITY_FOLDS)
    train_labels_df = read_corpus_table(spark, folder, "labels").filter(~held_out)
    return score_toxicity(
        docs, train_toxicity(with_labels(docs, train_labels_df))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by URL rule, falling back to models trained on the rule-matched pages."""
    return url_filter.classify_urls(
        read_corpus_table(spark, folder, "pages"), URL_RULES
    )


JOBS = {
    job.__name__: job
    for job in (
        near_copy_classes,
        embedding_neighbours,
        document_shards,
        language_model_scores,
        benchmark_leaks,
        repeated_passages,
        archive_round_trip,
        piece_round_trip,
        toxicity_scores,
        url_verdicts,
    )
}
