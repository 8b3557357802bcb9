"""Train the context-mixing model on a corpus and score texts with it."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from starmart.llm.arrays import binary_array, to_byte_buffers, row_sums
from starmart.llm.batches import Columns, iter_chunks, map_tasks, make_text_udf
from starmart.llm.frames import column, text_column
from starmart.llm.language_model.counts import (
    CHUNK_BYTES,
    PAGE_SCHEMA,
    BitCounts,
    KeyValueArrays,
    count_bits,
    concat_in_batches,
    build_shard_pages,
)
from starmart.llm.language_model.events import EventCache, extract_events
from starmart.llm.language_model.mixing import Mixer, Predictors
from starmart.llm.language_model.symbols import HuffmanCode, count_symbols
from starmart.sources.scratch import materialize

# Costs of the most frequent events are broadcast (at most 48 MB). The rest are resolved by a join.
MAX_COMMON_EVENTS = 2_000_000


@dataclass(frozen=True)
class MixingModel:
    counts: BitCounts
    mixer: Mixer


def train_mixing_model(docs: DataFrame, *, text: str = "text") -> MixingModel:
    """Compute bit counts over the corpus, then fit the mixer weights by online learning.

    Counts are stored per context in a materialized table that grows with the corpus and persists
    for the lifetime of the application. The mixer is also trained on all texts. Null texts are
    treated as empty, and duplicate rows are all counted. Empty input yields a model that costs
    eight bits per byte.
    """
    texts_df = docs.select(text_column(text))
    frequencies = _symbol_frequencies(texts_df)
    total_bytes = int(frequencies.sum())
    counts = count_bits(texts_df, HuffmanCode.for_counts(frequencies), total_bytes)
    return MixingModel(counts, _train_mixer(counts))


def score_texts(
    docs: DataFrame,
    model: MixingModel,
    *,
    key: str = "doc_id",
    text: str = "text",
    common_events: int = MAX_COMMON_EVENTS,
) -> DataFrame:
    """Return each row's ``key``, ``score`` (log10 probability of its tokens) and ``bits_per_byte``.

    Scoring does not update the model, so scores are independent of other rows and of
    ``common_events``. A null text is treated as empty and costs only its end-of-text marker. Texts
    are never truncated, each input row produces one output row, and other columns are ignored.
    """
    cost_cache = _cache_common_event_costs(model, common_events)

    def lookup_cached_costs(texts: pa.Array) -> Columns:
        events, offsets = extract_events(texts)
        costs, rare_indices = cost_cache.find(events)
        return {
            "size": np.diff(offsets),
            "cost": row_sums(costs, offsets),
            "rare": binary_array(
                events[rare_indices], np.searchsorted(rare_indices, offsets)
            ),
        }

    lookup_udf = make_text_udf(
        lookup_cached_costs, "size bigint, cost double, rare binary", CHUNK_BYTES
    )
    lookup_df = docs.select(
        column(key).alias("key"), lookup_udf(text_column(text)).alias("found")
    )
    row_id = monotonically_increasing_id().alias("row")
    partial_costs_df = materialize(lookup_df.select(row_id, "key", "found.*"))
    rare_costs_df = _compute_rare_event_costs(
        partial_costs_df.select("row", "rare"), model
    )
    total_cost = col("cost") + coalesce("rest", lit(0.0))
    return partial_costs_df.join(rare_costs_df, "row", "left").select(
        col("key").alias(key),
        (-total_cost / math.log(10)).alias("score"),
        (total_cost / math.log(2) / col("size")).alias("bits_per_byte"),
    )


def _symbol_frequencies(texts_df: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunk_counts = (
            count_symbols(chunk["text"]) for chunk in iter_chunks(batches, CHUNK_BYTES)
        )
        yield {"byte": range(256), "n": sum(chunk_counts, np.zeros(256, np.int64))}

    partial_counts_df = map_tasks(texts_df, count_partition, "byte int, n bigint")
    counts = dict(partial_counts_df.groupBy("byte").sum("n").collect())
    return np.array([counts.get(byte, 0) for byte in range(256)])


def _train_mixer(counts: BitCounts) -> Mixer:
    """Train one mixer per shard and average their parameters, weighted by training bytes."""

    def train_shard(
        predictors: Predictors, events: np.ndarray, frequencies: np.ndarray
    ) -> Columns:
        mixer = Mixer()
        mixer.learn(events, frequencies, predictors)
        return {"n": [frequencies.sum()], "parameters": [mixer.parameters]}

    shard_params_df = counts.map_shards(
        train_shard, "n bigint, parameters array<float>"
    )
    exploded_df = shard_params_df.select(
        "n", posexplode("parameters").alias("place", "value")
    )
    weighted_mean = F.sum(col("value").cast("double") * col("n")) / F.sum("n")
    parameters = [
        value
        for _, value in sorted(
            exploded_df.groupBy("place").agg(weighted_mean).collect()
        )
    ]
    return Mixer(parameters or None)


def _cache_common_event_costs(model: MixingModel, limit: int) -> EventCache:
    """Precompute the costs of up to ``limit`` of the most frequent training events."""
    mixer = model.mixer
    min_frequency = model.counts.least_uses(limit)

    def compute_costs(
        predictors: Predictors, events: np.ndarray, frequencies: np.ndarray
    ) -> Columns:
        events = events[frequencies >= min_frequency]
        frequencies = frequencies[frequencies >= min_frequency]
        return {
            "event": events.view(np.int64),
            "n": frequencies,
            "cost": mixer.costs(events, predictors),
        }

    cost_table = model.counts.map_shards(
        compute_costs, "event bigint, n bigint, cost float"
    ).toArrow()
    cost_table = cost_table.sort_by([("n", "descending")])
    return EventCache(
        cost_table["event"].to_numpy().view(np.uint64), cost_table["cost"].to_numpy()
    )


def _compute_rare_event_costs(
    rare_events_df: DataFrame, model: MixingModel
) -> DataFrame:
    """Score ``rare`` events on the shards holding their counts, and sum per ``row`` as ``rest``."""
    mixer, shards = model.mixer, model.counts.shards

    def explode_events(batch: pa.RecordBatch) -> KeyValueArrays:
        data, offsets = to_byte_buffers(batch["rare"])
        return data.view(np.uint64), np.repeat(
            batch["row"].to_numpy(), np.diff(offsets) // 8
        )

    def partition_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            build_shard_pages(events, row_ids, shards)
            for events, row_ids in concat_in_batches(map(explode_events, batches))
        )

    def compute_costs(predictors: Predictors, events: np.ndarray) -> np.ndarray:
        unique_events, inverse = np.unique(events, return_inverse=True)
        return mixer.costs(unique_events, predictors).astype(float).take(inverse)

    return model.counts.sum_pages(
        map_tasks(rare_events_df, partition_by_shard, PAGE_SCHEMA),
        compute_costs,
        "rest",
    )
