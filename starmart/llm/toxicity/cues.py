"""Weak supervision: derive word-level labels from document-level labels.

A cue is a word or word prefix that is far more frequent in toxic documents than in clean ones.
Words in a toxic document that match a cue are labelled toxic.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count_if,
    explode,
    get,
    isnotnull,
    left,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    when,
    xxhash64,
)

from starmart.llm.arrays import normalize_code_points, struct_list_array
from starmart.llm.batches import Columns, map_chunks, make_text_udf
from starmart.llm.frames import text_column
from starmart.llm.toxicity.crf import CUE_LENGTHS, Words, cue_hashes
from starmart.sources.scratch import materialize

SPANS_SCHEMA = "spans array<struct<start int, end int>>"


def find_cues(
    labelled_df: DataFrame,
    min_ratio: float = 10,
    min_evidence: float = 9,
    *,
    within: DataFrame | None = None,
) -> list[str]:
    """Return all cues found in a DataFrame with ``text`` and boolean ``toxic`` columns.

    A cue must be at least ``min_ratio`` times as frequent in toxic texts as in clean ones, with a
    log-likelihood ratio of at least ``min_evidence`` against equal frequencies. In toxic texts, a
    word is counted once per distinct pair of neighbouring words, so duplicates of one document
    cannot turn its harmless words into cues.

    ``within`` optionally holds the texts to be marked. Counts are still computed over all rows, but
    only cues that occur in these texts are collected to the driver, however many others exist.
    """
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    tokenized_df = labelled_df.select("toxic", words.alias("words"))
    # Spark adds a filter before an inner explode, which would tokenize every text a second time.
    tokens_df = tokenized_df.select(
        "*", posexplode_outer("words").alias("place", "word")
    )
    tokens_df = tokens_df.filter(isnotnull("word"))
    context_hash = xxhash64(
        get("words", col("place") - 1), get("words", col("place") + 1)
    )
    toxic_tokens_df = (
        tokens_df.filter("toxic")
        .select("word", "toxic", context_hash.alias("around"))
        .distinct()
    )
    word_counts_df = materialize(
        toxic_tokens_df.drop("around")
        .union(tokens_df.filter("NOT toxic").select("word", "toxic"))
        .groupBy("word")
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
    )
    sum_exprs = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    total_toxic, total_clean = word_counts_df.agg(*sum_exprs).first()
    if not (total_toxic and total_clean):
        return []

    full_word = concat("word", lit(" "))
    prefixes = array_distinct(
        array(full_word, *[left(full_word, lit(n)) for n in CUE_LENGTHS])
    )
    cue_counts_df = (
        word_counts_df.withColumn("cue", explode(prefixes))
        .groupBy("cue")
        .agg(*sum_exprs)
    )
    toxic = col("toxic")
    clean = col("clean")
    toxic_fraction = total_toxic / (total_toxic + total_clean)
    llr = _log_likelihood_term(
        toxic, (toxic + clean) * toxic_fraction
    ) + _log_likelihood_term(clean, (toxic + clean) * (1 - toxic_fraction))
    is_cue = (toxic / total_toxic >= min_ratio * clean / total_clean) & (
        llr >= min_evidence
    )
    cues_df = cue_counts_df.filter(is_cue).select("cue")
    if within is not None:
        cues_df = cues_df.join(_extract_candidate_cues(within), "cue", "left_semi")
    return sorted(row.cue for row in cues_df.collect())


def mark_cues(labelled_df: DataFrame, cues: Sequence[str]) -> DataFrame:
    """Add a ``spans`` column locating the words that match a cue, empty where ``toxic`` is false."""
    known_hashes = cue_hashes(cues)

    def find_cue_spans(texts: pa.Array) -> Columns:
        words = Words.of(texts.to_pylist())
        has_cue = np.isin(words.cues, known_hashes).any(axis=0)
        span_fields = {"start": words.start[has_cue], "end": words.end[has_cue]}
        return {
            "spans": struct_list_array(words.text[has_cue], len(texts), **span_fields)
        }

    toxic_text = when(col("toxic"), col("text")).otherwise("")
    return labelled_df.withColumn(
        "spans", make_text_udf(find_cue_spans, SPANS_SCHEMA)(toxic_text)["spans"]
    )


def _extract_candidate_cues(texts_df: DataFrame) -> DataFrame:
    """Return the texts' words and word prefixes as ``cue``, normalized as in ``mark_cues``."""

    def extract_prefixes(chunk: pa.RecordBatch) -> Columns:
        code_points, _ = normalize_code_points(chunk["text"].to_pylist())
        words = set(code_points.tobytes().decode("utf-32-le").split())
        return {
            "cue": list(
                {f"{word} "[:n] for word in words for n in (*CUE_LENGTHS, None)}
            )
        }

    return map_chunks(
        texts_df.select(text_column("text")), extract_prefixes, "cue string"
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
