"""Train a toxicity model and use it to score or filter a corpus. Inference needs no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, octet_length

from starmart.llm.arrays import struct_list_array, find_runs, slices_by_weight
from starmart.llm.batches import Columns, make_text_udf
from starmart.llm.calibration import fit_logistic, sigmoid
from starmart.llm.frames import column, broadcast_if_small, sample_texts, text_column
from starmart.llm.toxicity.crf import LinearChainCRF, Words
from starmart.llm.toxicity.cues import find_cues, mark_cues
from starmart.sources.scratch import materialize

SAMPLE_BYTES = 5 * 1024**2

_BATCH_CHARACTERS = 50_000
_RESULT_SCHEMA = "score double, toxic_words double, spans array<struct<start int, end int, probability double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger and a logistic regression that maps its marginals to a document score."""

    field: LinearChainCRF
    calibration: np.ndarray

    def judge(self, text: str) -> Column:
        """Score the named text column, returning a struct of ``score``, ``toxic_words`` and ``spans``."""
        return make_text_udf(self._judge, _RESULT_SCHEMA, size=1024**2)(
            text_column(text)
        )

    def _judge(self, texts: pa.Array) -> Columns:
        words = Words.of(texts.to_pylist())
        marginals = self.field.marginals(words)
        intercept, *coefficients = self.calibration
        first_idx, run_lengths = find_runs(words.text, marginals >= 0.5)
        max_prob = np.maximum.reduceat(marginals, first_idx)
        first_idx, last_idx, max_prob = (
            x[max_prob >= 0.5]
            for x in (first_idx, first_idx + run_lengths - 1, max_prob)
        )
        span_fields = {
            "start": words.start[first_idx],
            "end": words.end[last_idx],
            "probability": max_prob,
        }
        return {
            "score": sigmoid(
                intercept + _text_features(words, marginals, len(texts)) @ coefficients
            ),
            "toxic_words": np.bincount(words.text, marginals, len(texts)).astype(float),
            "spans": struct_list_array(
                words.text[first_idx], len(texts), **span_fields
            ),
        }


def with_labels(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Inner-join documents to their labels on ``key``, returning ``text`` and boolean ``toxic``.

    Null keys and labels are skipped. A key with conflicting labels is treated as toxic.
    """
    valid_labels_df = labels.select(
        column(key).alias("key"), col("toxic").cast("boolean")
    ).dropna()
    resolved_labels_df = broadcast_if_small(
        valid_labels_df.groupBy("key").agg(F.max("toxic").alias("toxic"))
    )
    return (
        docs.select(column(key).alias("key"), text_column(text))
        .join(resolved_labels_df, "key")
        .drop("key")
    )


def train_toxicity(
    labelled_df: DataFrame,
    *,
    spans: str | None = None,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on a DataFrame with ``text`` and boolean ``toxic`` columns.

    ``spans`` optionally names a column of annotated ``start`` and ``end`` offsets. Without it, words
    are labelled using cues counted over all rows. The CRF and its calibration are fitted on at most
    ``sample_bytes`` of text per class. If the input is empty or has no toxic examples, every text
    scores below 0.5.
    """
    span_cols = [column(spans).alias("spans")] if spans else []
    rows = labelled_df.select(text_column("text"), "toxic", *span_cols).filter(
        isnotnull("toxic")
    )
    class_stats = (
        rows.groupBy("toxic").agg(count("*"), F.sum(octet_length("text") + 1)).collect()
    )

    # Start with one empty, clean example so that the fit is well defined for any input.
    sample, weights = [Row(text="", toxic=False, spans=[])], [1.0]
    for is_toxic, row_count, total_bytes in sorted(class_stats):
        sampled_df = sample_texts(
            rows.filter(col("toxic") == is_toxic), sample_bytes, total_bytes
        )
        cues = []
        if is_toxic and not spans:
            sampled_df = materialize(sampled_df)
            cues = find_cues(rows, within=sampled_df)
        examples = (sampled_df if spans else mark_cues(sampled_df, cues)).collect()
        sample += examples
        weights += [row_count / len(examples) for _ in examples]
    order = np.random.default_rng(0).permutation(len(sample))
    return _fit_model([sample[i] for i in order], np.array(weights)[order])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's ``key``, ``score`` in [0, 1], expected ``toxic_words`` count and ``spans``.

    A span is a run of words that each have a toxic probability of at least 0.5, with ``start`` and
    ``end`` character offsets. Null or empty text scores the same as text with no toxic words. Texts
    are never truncated, each input row produces one output row, and other columns are ignored.
    """
    scored_df = docs.select(column(key).alias("key"), model.judge(text).alias("result"))
    return scored_df.select(col("key").alias(key), "result.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.judge(text)["score"] < threshold)


def _fit_model(sample: Sequence[Row], weights: np.ndarray) -> ToxicityModel:
    lengths = np.array([len(row.text) + 1 for row in sample])
    batches = [
        sample[batch_slice]
        for batch_slice in slices_by_weight(lengths, _BATCH_CHARACTERS)
    ]
    crf = LinearChainCRF.fit(map(_tag_words, batches))
    features = []
    for batch in batches:
        words = Words.of([row.text for row in batch])
        features.append(_text_features(words, crf.marginals(words), len(batch)))
    labels = np.array([row.toxic for row in sample], float)
    return ToxicityModel(crf, fit_logistic(np.vstack(features), labels, weights))


def _tag_words(rows: Sequence[Row]) -> tuple[Words, np.ndarray]:
    """Tokenize the rows and tag each word that overlaps a span as toxic."""
    words = Words.of([row.text for row in rows])
    starts = words.text << 32 | words.start
    ends = words.text << 32 | words.end
    tags = np.zeros(len(starts), bool)
    for row_idx, row in enumerate(rows):
        for span in row.spans or ():
            first_idx = np.searchsorted(ends, row_idx << 32 | span.start, "right")
            tags[first_idx : np.searchsorted(starts, row_idx << 32 | span.end)] = True
    return words, tags


def _text_features(words: Words, marginals: np.ndarray, num_texts: int) -> np.ndarray:
    """Return each text's log-scaled expected toxic word count and smoothed rate per 100 words."""
    expected_count = np.bincount(words.text, marginals, num_texts)
    rate_per_hundred = (
        100 * expected_count / (np.bincount(words.text, minlength=num_texts) + 100)
    )
    return np.log1p(np.column_stack([expected_count, rate_per_hundred]))
