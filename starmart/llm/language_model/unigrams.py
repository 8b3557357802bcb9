"""Word unigram model with add-k smoothing, backed by a vocabulary table of arbitrary size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
)

from starmart.llm.arrays import binary_array, list_array, lengths_to_offsets, row_sums
from starmart.llm.batches import BATCH_BYTES, Columns, map_chunks
from starmart.llm.frames import id_column, text_column
from starmart.llm.language_model.symbols import tokenize_bytes
from starmart.sources.scratch import materialize

# The most frequent words within the byte limit are broadcast. The rest are resolved by a join.
MAX_COMMON_WORDS = 400_000
_MAX_COMMON_WORD_BYTES = 64


def count_words(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Return each token (``word``) and its count (``n``). Null texts yield only ``END_OF_TEXT``."""

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        data, _, token_offsets = tokenize_bytes(chunk["text"])
        return dict(
            zip(
                ["word", "n"],
                pc.value_counts(binary_array(data, token_offsets)).flatten(),
            )
        )

    partial_counts_df = map_chunks(
        docs.select(text_column(text)),
        count_chunk,
        "word binary, n bigint",
        BATCH_BYTES,
    )
    return materialize(partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")))


def score_words(
    docs: DataFrame,
    vocabulary: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    smoothing: float = 0.1,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 ``base_score`` per ``key``.

    Given N training tokens and a vocabulary of size V, a token with count c has probability
    (c + k) / (N + k (V + 1)). Null texts are treated as empty. Rows with the same key, including
    a null key, are aggregated together.
    """
    total_tokens, vocab_size = vocabulary.agg(
        coalesce(F.sum("n"), lit(0)), count("*")
    ).first()
    short_words_df = vocabulary.filter(length("word") <= _MAX_COMMON_WORD_BYTES)
    common_table = (
        short_words_df.orderBy(desc("n"), "word").limit(common_words).toArrow()
    )
    words = common_table["word"].combine_chunks()
    log_counts = np.log10(common_table["n"].to_numpy() + smoothing)

    def lookup_common_words(chunk: pa.RecordBatch) -> Columns:
        data, text_offsets, token_offsets = tokenize_bytes(chunk["text"])
        tokens = binary_array(data, token_offsets)
        row_offsets = np.searchsorted(token_offsets, text_offsets)
        word_indices = pc.index_in(tokens, words).fill_null(-1).to_numpy()
        num_known = row_sums(word_indices >= 0, row_offsets).astype(np.int64)
        return {
            "id": chunk["id"],
            "tokens": np.diff(row_offsets),
            "known": num_known,
            "logs": row_sums(np.append(log_counts, 0)[word_indices], row_offsets),
            "rare": list_array(
                tokens.filter(word_indices < 0),
                lengths_to_offsets(np.diff(row_offsets) - num_known),
            ),
        }

    schema = "id bigint, tokens bigint, known bigint, logs double, rare array<binary>"
    texts_df = docs.select(id_column(key), text_column(text))
    partial_scores_df = materialize(
        map_chunks(texts_df, lookup_common_words, schema, BATCH_BYTES)
    )
    rare_words_df = partial_scores_df.select("id", explode("rare").alias("word")).join(
        vocabulary, "word", "left"
    )
    word_count = coalesce("n", lit(0))
    rare_scores_df = rare_words_df.select(
        "id", lit(0), (word_count > 0).cast("bigint"), log10(word_count + smoothing)
    )
    log_denominator = math.log10(total_tokens + smoothing * (vocab_size + 1))
    return (
        partial_scores_df.drop("rare")
        .union(rare_scores_df)
        .groupBy(col("id").alias(key))
        .agg(
            F.sum("tokens").alias("n_tokens"),
            F.sum("known").alias("n_known"),
            lit(total_tokens).cast("bigint").alias("train_tokens"),
            (F.sum("logs") - F.sum("tokens") * log_denominator).alias("base_score"),
        )
    )
