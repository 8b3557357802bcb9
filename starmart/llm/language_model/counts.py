"""Distributed bit counts for a corpus of any size, and exact joins of events against them.

Events are sharded by their three preceding bytes, so each shard holds all counts for the contexts
that include those bytes. Shorter contexts, whose number is bounded by the alphabet size, are
replicated to every shard. Events are shuffled in *pages*: rows with a shard ID and two compressed
arrays.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, lit

from starmart.llm.arrays import find_runs
from starmart.llm.batches import Columns, iter_chunks, map_tasks
from starmart.llm.language_model.events import (
    context_hashes,
    extract_events,
    get_event_shards,
    short_context_mask,
    get_event_symbols,
)
from starmart.llm.language_model.mixing import CellTable, Predictors, totals
from starmart.llm.language_model.symbols import HuffmanCode
from starmart.sources.scratch import materialize

CHUNK_BYTES = 128 * 1024
PAGE_SCHEMA = "shard int, keys binary, values binary"

_BYTES_PER_SHARD = 4 * 1024**2
_SHARDS_PER_TASK = 6
_EVENTS_HELD = 2**21

# Each task buffers per-row sums in blocks, using at most 128 MB.
_BLOCK_ROWS = 2**10
_BLOCKS_HELD = 2**14

# Parallel arrays of keys (such as events) and their numeric values.
KeyValueArrays = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BitCounts:
    """Count cells for the ``short`` contexts, and a ``table`` of each shard's events and cells."""

    code: HuffmanCode
    short: CellTable
    table: DataFrame
    shards: int

    def least_uses(self, max_events: int) -> int:
        """Return the lowest count threshold reached by at most ``max_events`` distinct events."""
        shard_histograms_df = self.table.select(
            inline(arrays_zip("levels", "at_level"))
        )
        histogram = (
            shard_histograms_df.groupBy("levels")
            .agg(F.sum("at_level").alias("n"))
            .toArrow()
        )
        histogram = histogram.sort_by([("levels", "descending")])
        exceeds_limit = histogram["n"].to_numpy().cumsum() > max_events
        return int(histogram["levels"].to_numpy()[exceeds_limit].max(initial=0)) + 1

    def map_shards(
        self,
        function: Callable[[Predictors, np.ndarray, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Call ``function`` with each shard's predictors, distinct events and event counts."""
        code, short_cells = self.code, self.short

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard in _rows(batches):
                events = _decompress_array(shard["events"], "u8")
                counts = _decompress_array(shard["uses"], "i8")
                yield function(
                    Predictors(
                        code, short_cells, CellTable(*_decode_page(shard, "u2"))
                    ),
                    events,
                    counts,
                )

        return map_tasks(
            self.table.select("events", "uses", "keys", "values"),
            process_partition,
            schema,
        )

    def sum_pages(
        self,
        pages: DataFrame,
        function: Callable[[Predictors, np.ndarray], np.ndarray],
        name: str,
    ) -> DataFrame:
        """Sum ``function`` over the pages' events, grouped by the ``row`` ID in the pages' values.

        A task keeps one shard's cells in memory while streaming its pages. There is one task per
        core, and each pre-aggregates across all its shards, so the number of partial sums per row
        does not grow with the corpus.
        """
        code, short_cells = self.code, self.short

        def iter_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[KeyValueArrays]:
            for _, shard_rows in groupby(_rows(batches), itemgetter("shard")):
                long_cells = CellTable.empty()
                for is_page, rows in groupby(shard_rows, itemgetter("is_page")):
                    if is_page:
                        for events, row_ids in concat_in_batches(
                            _decode_page(row, "i8") for row in rows
                        ):
                            yield totals(
                                row_ids,
                                function(
                                    Predictors(code, short_cells, long_cells), events
                                ),
                            )
                    else:
                        long_cells = CellTable(*_decode_page(next(rows), "u2"))

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                {"row": row, "cost": cost}
                for row, cost in _sum_by_row(iter_partial_sums(batches))
            )

        cells_df = self.table.select(*pages.columns, lit(False).alias("is_page"))
        combined_df = cells_df.union(pages.withColumn("is_page", lit(True)))
        partitioned_df = _partition_by_shard(
            combined_df, _get_task_count(combined_df, self.shards), "is_page"
        )
        partial_sums_df = map_tasks(
            partitioned_df, process_partition, "row bigint, cost double"
        )
        return partial_sums_df.groupBy("row").agg(F.sum("cost").alias(name))


def count_bits(texts: DataFrame, code: HuffmanCode, size: int) -> BitCounts:
    """Count the Huffman code bits of ``text`` per context. ``size`` is the total bytes of text."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, pages in groupby(_rows(batches), itemgetter("shard")):
            [(events, counts)] = _merge_event_counts(
                concat_in_batches(_decode_page(page, "i8") for page in pages), math.inf
            )
            outcomes = context_hashes(events) | get_event_symbols(events).view(
                np.uint64
            )
            is_short = short_context_mask(events)
            weights = np.broadcast_to(counts, outcomes.shape)
            long_cells = CellTable.counted(
                code, outcomes[~is_short], weights[~is_short]
            )
            short_outcomes, short_counts = totals(outcomes[is_short], weights[is_short])
            distinct_counts, events_per_count = np.unique(counts, return_counts=True)
            yield {
                "shard": [shard],
                "events": [_compress_array(events)],
                "uses": [_compress_array(counts)],
                "keys": [_compress_array(long_cells.keys)],
                "values": [_compress_array(long_cells.states)],
                "short": [short_outcomes.view(np.int64)],
                "short_uses": [short_counts],
                "levels": [distinct_counts],
                "at_level": [events_per_count],
            }

    schema = (
        "shard int, events binary, uses binary, keys binary, values binary, short array<bigint>, "
        "short_uses array<bigint>, levels array<bigint>, at_level array<bigint>"
    )
    shards = max(1, math.ceil(size / _BYTES_PER_SHARD))
    num_tasks = max(
        _get_task_count(texts, shards), math.ceil(shards / _SHARDS_PER_TASK)
    )
    counts_df = materialize(
        map_tasks(
            _partition_by_shard(_count_event_pages(texts, shards), num_tasks),
            count_partition,
            schema,
        )
    )
    short_outcomes_df = counts_df.select(inline(arrays_zip("short", "short_uses")))
    short_totals = (
        short_outcomes_df.groupBy("short").agg(F.sum("short_uses").alias("n")).toArrow()
    )
    short_cells = CellTable.counted(
        code,
        short_totals["short"].to_numpy().view(np.uint64),
        short_totals["n"].to_numpy(),
    )
    return BitCounts(code, short_cells, counts_df, shards)


def build_shard_pages(events: np.ndarray, values: np.ndarray, shards: int) -> Columns:
    """Pack the events and their 64-bit values into one page per non-empty shard."""
    shard_ids = get_event_shards(events, shards)
    order = np.argsort(shard_ids, kind="stable")
    starts, lengths = find_runs(shard_ids[order])
    indices_by_shard = [
        order[start : start + length] for start, length in zip(starts, lengths)
    ]
    return {
        "shard": shard_ids[order[starts]],
        "keys": [_compress_array(events[indices]) for indices in indices_by_shard],
        "values": [_compress_array(values[indices]) for indices in indices_by_shard],
    }


def concat_in_batches(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate the chunks' corresponding arrays into batches of a few million elements."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk[0])
        if size >= _EVENTS_HELD:
            batch = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            size = 0
            yield batch
    if size:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _count_event_pages(texts: DataFrame, shards: int) -> DataFrame:
    """Return pages of events and their counts, combining most duplicates before the shuffle."""

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        event_chunks = (
            extract_events(chunk["text"])[:1]
            for chunk in iter_chunks(batches, CHUNK_BYTES)
        )
        partial_counts = (
            np.unique(events, return_counts=True)
            for (events,) in concat_in_batches(event_chunks)
        )
        for events, counts in _merge_event_counts(partial_counts, _EVENTS_HELD):
            yield build_shard_pages(events, counts, shards)

    return map_tasks(texts, count_events, PAGE_SCHEMA)


def _merge_event_counts(
    partial_counts: Iterable[KeyValueArrays], max_events: float
) -> Iterator[KeyValueArrays]:
    """Merge partial counts, flushing whenever the result reaches ``max_events`` distinct events."""
    merged = None
    for partial in partial_counts:
        merged = totals(
            *(map(np.concatenate, zip(merged, partial)) if merged else partial)
        )
        if len(merged[0]) >= max_events:
            yield merged
            merged = None
    if merged:
        yield merged


def _sum_by_row(partial_sums: Iterable[KeyValueArrays]) -> Iterator[KeyValueArrays]:
    """Yield non-zero sums by row ID, flushing whenever the buffer reaches its block limit."""
    sums_by_block = defaultdict(lambda: np.zeros(_BLOCK_ROWS))

    def flush() -> Iterator[KeyValueArrays]:
        while sums_by_block:
            block_id, sums = sums_by_block.popitem()
            yield block_id * _BLOCK_ROWS + np.flatnonzero(sums), sums[sums != 0]

    for row_ids, values in starmap(totals, concat_in_batches(partial_sums)):
        block_ids, offsets = np.divmod(row_ids, _BLOCK_ROWS)
        for start, length in zip(*find_runs(block_ids)):
            block_slice = slice(start, start + length)
            sums_by_block[block_ids[start]][offsets[block_slice]] += values[block_slice]
            if len(sums_by_block) >= _BLOCKS_HELD:
                yield from flush()
    yield from flush()


def _get_task_count(rows: DataFrame, shards: int) -> int:
    return min(rows.sparkSession.sparkContext.defaultParallelism, shards)


def _partition_by_shard(rows: DataFrame, num_partitions: int, *order: str) -> DataFrame:
    return rows.repartition(num_partitions, "shard").sortWithinPartitions(
        "shard", *order
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _decode_page(page: dict, kind: str) -> KeyValueArrays:
    return _decompress_array(page["keys"], "u8"), _decompress_array(
        page["values"], kind
    )


def _compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress the array, prefixing the result with its uncompressed size."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decompress_array(compressed: bytes, kind: str) -> np.ndarray:
    decompressed = pa.decompress(
        compressed[8:], int.from_bytes(compressed[:8], "little"), "zstd"
    )
    byte_planes = np.frombuffer(decompressed, np.uint8).reshape(
        np.dtype(kind).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).view(kind).ravel()
