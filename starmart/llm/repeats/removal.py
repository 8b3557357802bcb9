"""Exact substring deduplication: find and remove long substrings that occur earlier in a corpus.

A single suffix array would be many times the size of the corpus. Suffixes are instead partitioned
by the anchor of their first bytes, which co-locates all suffixes with a long enough common prefix:

1. Shuffle a few bytes of metadata per run of windows. Runs with a unique key cannot be duplicates
   and are filtered out.
2. Shuffle the text of the remaining runs. Each task sorts its suffixes and uses the
   longest-previous-factor array to identify later occurrences.
3. Join the duplicate spans back to their documents and remove them.

Hashes are only used for partitioning. Equality is always checked on the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from starmart.llm.arrays import (
    binary_array,
    run_start_mask,
    first_occurrence_mask,
    to_byte_buffers,
    list_array,
    merge_spans,
    lengths_to_offsets,
    element_row_indices,
    ranges,
    struct_list_array,
    find_runs,
    make_span_hasher,
)
from starmart.llm.batches import Columns, iter_chunks, map_chunks, map_tasks
from starmart.llm.frames import column
from starmart.llm.repeats.anchors import (
    REPEATED_KEY,
    find_anchor_runs,
    combine_local_runs,
    extract_run_bytes,
)
from starmart.llm.repeats.suffixes import repeated_windows
from starmart.operators.skew import get_shuffle_partitions
from starmart.sources.scratch import materialize

MIN_LENGTH = 8

# An anchor is hot if its number of distinct contexts exceeds this threshold or an eighth of one
# task's runs. Hot anchors are detected by sampling; missed ones are sorted without being split,
# which does not affect correctness.
HOT_ANCHOR_THRESHOLD = 20_000
MAX_HOT_ANCHORS = 1_000_000
_MIN_SAMPLED_PIECES = 8

_RUNS_PER_TASK = 1_000_000
_BATCHES_SIFTED_AT_ONCE = 8
_SCANNED_AT_ONCE = 4 * 1024**2
_SORTED_AT_ONCE = 512 * 1024
_DOCUMENT_KEY = ["id", "variant"]
_ENTRY_COLUMN_TYPES = {
    "id": "bigint",
    "variant": "int",
    "start": "int",
    "windows": "tinyint",
    "tag": "int",
}


def find_repeats(
    docs: DataFrame,
    length: int = 100,
    *,
    key: str = "doc_id",
    text: str = "text",
    sample_share: float = 0.02,
) -> DataFrame:
    """Return each row's ``key``, ``n_bytes``, maximal duplicate ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``length`` bytes that also
    starts earlier in the input, either under a smaller key or at a lower offset in the same text.
    Overlapping occurrences count, and substrings never cross document boundaries. Each span has
    ``start`` and ``end`` byte offsets.

    Null text is treated as empty, and null keys sort last. Texts are never truncated. Rows with
    the same key and text are treated as one document and get the same result. Different texts with
    the same key are ordered by hash. Empty input returns no rows, and other columns are ignored.
    """
    result_df = _remove_repeated_spans(
        docs.select(column(key), column(text)), key, text, length, sample_share, False
    )
    return result_df.select(col("rest")[key].alias(key), "n_bytes", "spans", "kept")


def drop_repeats(
    docs: DataFrame,
    length: int = 100,
    *,
    key: str = "doc_id",
    text: str = "text",
    sample_share: float = 0.02,
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from the text, leaving other columns unchanged.

    Characters only partly covered by a span are kept. Rows whose entire text is removed are dropped.
    """
    stripped_df = _remove_repeated_spans(docs, key, text, length, sample_share, True)
    retained_df = stripped_df.filter((F.length("kept") > 0) | (col("n_bytes") == 0))
    deduped_text = when(col("has_text"), col("kept").cast("string"))
    return retained_df.select(
        [(deduped_text if c == text else col("rest")[c]).alias(c) for c in docs.columns]
    )


def _remove_repeated_spans(
    docs: DataFrame,
    key: str,
    text: str,
    length: int,
    sample_share: float,
    whole_characters: bool,
) -> DataFrame:
    if length < MIN_LENGTH:
        raise ValueError(f"repeats must be at least {MIN_LENGTH} bytes long")
    # Both joins read all of these columns and use non-null join keys, so they reuse one shuffle.
    rows = docs.select(
        coalesce(column(key).cast("bigint"), lit(2**63 - 1)).alias("id"),
        F.hash(column(text)).alias("variant"),
        coalesce(column(text), lit("")).cast("binary").alias("text"),
        isnotnull(column(text)).alias("has_text"),
        struct(*[column(name) for name in docs.columns if name != text]).alias("rest"),
    )
    texts_df = rows.select(*_DOCUMENT_KEY, "text")
    num_tasks, hot_anchors = _estimate_tasks_and_hot_anchors(
        texts_df, length, sample_share
    )
    candidates_df = materialize(
        _find_candidate_runs(texts_df, hot_anchors, length, num_tasks)
    )

    is_confirmed = col("tag") == int(REPEATED_KEY)
    end = (col("start") + col("windows") + length - 1).alias("end")
    confirmed_df = candidates_df.filter(is_confirmed).select(
        *_DOCUMENT_KEY, "start", end
    )
    spans_df = _find_duplicate_spans(
        rows, candidates_df.filter(~is_confirmed), length, num_tasks
    ).union(confirmed_df)
    doc_spans_df = spans_df.groupBy(_DOCUMENT_KEY).agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    passthrough_ddl = rows.select("rest", "has_text").schema.toDDL()
    schema = f"{passthrough_ddl}, n_bytes bigint, spans array<struct<start int, end int>>, kept binary"
    joined_df = rows.join(doc_spans_df, _DOCUMENT_KEY, "left")
    return map_chunks(joined_df, partial(_strip_spans, whole_characters), schema)


def _estimate_tasks_and_hot_anchors(
    texts_df: DataFrame, length: int, sample_share: float
) -> tuple[int, np.ndarray]:
    def fingerprint_runs(chunk: pa.RecordBatch) -> Columns:
        data, offsets = to_byte_buffers(chunk["text"])
        start, windows, key = find_anchor_runs(data, offsets, length)
        piece_hash = make_span_hasher(data)(start, start + windows + length - 1)
        return {"key": key.view(np.int64), "piece": piece_hash.view(np.int64)}

    sample_df = map_chunks(
        texts_df.sample(sample_share, seed=0),
        fingerprint_runs,
        "key bigint, piece bigint",
    )
    counts_df = (
        sample_df.distinct()
        .rollup("key")
        .count()
        .filter(col("count") >= _MIN_SAMPLED_PIECES)
    )
    top_anchors = (
        counts_df.orderBy(desc("count"), "key").limit(MAX_HOT_ANCHORS + 1).toArrow()
    )
    # The first row is the rollup's grand total.
    counts = top_anchors["count"].to_numpy()
    keys = top_anchors["key"][1:].to_numpy().astype(np.int64)
    sampled_runs = int(counts[:1].sum())
    required_tasks = (
        math.ceil(sampled_runs / sample_share / _RUNS_PER_TASK) if sampled_runs else 0
    )
    num_tasks = max(required_tasks, get_shuffle_partitions(texts_df.sparkSession))
    threshold = min(HOT_ANCHOR_THRESHOLD * sample_share, sampled_runs / (8 * num_tasks))
    return num_tasks, keys[counts[1:] > threshold].view(np.uint64)


def _find_candidate_runs(
    texts_df: DataFrame, hot_anchors: np.ndarray, length: int, num_tasks: int
) -> DataFrame:
    """Return the runs whose key, encoded as ``bucket`` and ``tag``, is non-unique or ``REPEATED_KEY``."""

    def bucket_runs(chunk: pa.RecordBatch) -> Columns:
        chunk = _sort_and_deduplicate(chunk, _DOCUMENT_KEY)
        data, offsets = to_byte_buffers(chunk["text"])
        runs = combine_local_runs(
            data, find_anchor_runs(data, offsets, length), hot_anchors, length
        )
        partition_key = np.where(
            runs.key == REPEATED_KEY, runs.start, (runs.key >> 32).astype(np.int64)
        )
        order = np.argsort(partition_key % num_tasks, kind="stable")
        bucket = partition_key[order] % num_tasks
        runs = runs.select(order)
        row_idx = np.searchsorted(offsets, runs.start, "right") - 1
        entries = {
            **{name: chunk[name].take(row_idx) for name in _DOCUMENT_KEY},
            "start": runs.start - offsets[row_idx],
            "windows": runs.windows,
            "tag": runs.key.astype(np.int32),
        }
        bucket_starts, bucket_sizes = find_runs(bucket)
        list_columns = {
            name: list_array(values, lengths_to_offsets(bucket_sizes))
            for name, values in entries.items()
        }
        return {"bucket": bucket[bucket_starts], **list_columns}

    packed_schema = ", ".join(
        [
            "bucket int",
            *(f"{name} array<{dtype}>" for name, dtype in _ENTRY_COLUMN_TYPES.items()),
        ]
    )
    flat_schema = ", ".join(
        [
            "bucket int",
            *(f"{name} {dtype}" for name, dtype in _ENTRY_COLUMN_TYPES.items()),
        ]
    )
    bucketed_df = map_chunks(
        texts_df, bucket_runs, packed_schema, _SCANNED_AT_ONCE
    ).repartitionById(num_tasks, "bucket")
    return map_tasks(bucketed_df, _filter_shared_tags, flat_schema)


def _filter_shared_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield a bucket's entries that share a tag. Only entries not yet matched are buffered."""
    shared_tags = np.array([REPEATED_KEY], np.int32)
    unmatched = []
    while batch_group := list(islice(batches, _BATCHES_SIFTED_AT_ONCE)):
        unpacked = [
            pa.record_batch({name: b[name].flatten() for name in _ENTRY_COLUMN_TYPES})
            for b in batch_group
        ]
        entries = pa.concat_batches([*unmatched, *unpacked])
        tags = np.sort(entries["tag"])
        shared_tags = np.union1d(shared_tags, tags[~run_start_mask(tags)])
        is_shared = np.isin(entries["tag"], shared_tags)
        matched, unmatched = entries.filter(is_shared), [entries.filter(~is_shared)]
        bucket = np.full(len(matched), batch_group[0]["bucket"][0].as_py())
        yield {
            "bucket": bucket,
            **{name: matched[name] for name in _ENTRY_COLUMN_TYPES},
        }


def _find_duplicate_spans(
    rows: DataFrame, candidates_df: DataFrame, length: int, num_tasks: int
) -> DataFrame:
    """Return the spans of candidate runs whose windows have a full-length previous factor."""

    def extract_pieces(chunk: pa.RecordBatch) -> Columns:
        data, offsets = to_byte_buffers(chunk["text"])
        row_idx = element_row_indices(chunk["runs"].value_lengths().to_numpy())
        start, windows, key = (
            field.to_numpy() for field in chunk["runs"].flatten().flatten()
        )
        run_bytes = extract_run_bytes(data, offsets[row_idx] + start, windows, length)
        doc_keys = {name: chunk[name].take(row_idx) for name in _DOCUMENT_KEY}
        return {**doc_keys, "start": start, "key": key, "text": run_bytes}

    run_struct = struct("start", "windows", xxhash64("bucket", "tag"))
    doc_runs_df = candidates_df.groupBy(_DOCUMENT_KEY).agg(
        collect_list(run_struct).alias("runs")
    )
    position_ddl = "id bigint, variant int, start int"
    pieces = map_chunks(
        rows.join(doc_runs_df, _DOCUMENT_KEY),
        extract_pieces,
        f"{position_ddl}, key bigint, text binary",
    )
    partitioned_df = pieces.repartition(num_tasks, "key").sortWithinPartitions("key")
    return map_tasks(
        partitioned_df,
        partial(_compare_sorted_pieces, length),
        f"{position_ddl}, end int",
    )


def _compare_sorted_pieces(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the repeated spans of the pieces, which must be sorted by ``key``.

    An exact duplicate of an earlier piece is emitted immediately as a single span. Only distinct
    pieces are buffered for the suffix array, regardless of how many duplicates a key has.
    """
    pending = []
    for chunk in iter_chunks(batches, _SORTED_AT_ONCE):
        pieces = _sort_and_deduplicate(
            pa.concat_batches([*pending, chunk]), [*_DOCUMENT_KEY, "start"]
        )
        is_first = first_occurrence_mask(pieces["text"])
        duplicates, pieces = pieces.filter(~is_first), pieces.filter(is_first)
        end = pc.add(duplicates["start"], pc.binary_length(duplicates["text"]))
        yield {
            **{name: duplicates[name] for name in [*_DOCUMENT_KEY, "start"]},
            "end": end,
        }

        is_last_key = pieces["key"].to_numpy() == chunk["key"][-1].as_py()
        if not is_last_key.all():
            yield _repeated_spans(pieces.filter(~is_last_key), length)
        pending = [pieces.filter(is_last_key)]
    yield from (_repeated_spans(pieces, length) for pieces in pending if len(pieces))


def _repeated_spans(pieces: pa.RecordBatch, length: int) -> Columns:
    window_counts = pc.binary_length(pieces["text"]).to_numpy() - length + 1
    is_repeated = repeated_windows(pieces["text"], length)
    piece_idx = element_row_indices(window_counts)
    run_starts, run_lengths = find_runs(piece_idx, is_repeated)
    run_starts, run_lengths = (
        run_starts[is_repeated[run_starts]],
        run_lengths[is_repeated[run_starts]],
    )
    start = ranges(pieces["start"].to_numpy(), window_counts)[run_starts]
    doc_keys = {
        name: pieces[name].take(piece_idx[run_starts]) for name in _DOCUMENT_KEY
    }
    return {**doc_keys, "start": start, "end": start + run_lengths + length - 1}


def _sort_and_deduplicate(
    batch: pa.RecordBatch, key_columns: list[str]
) -> pa.RecordBatch:
    """Sort the batch by ``key_columns`` and keep one row per key."""
    key_arrays = [batch[name].to_numpy() for name in key_columns]
    order = np.lexsort(key_arrays[::-1])
    return batch.take(order[run_start_mask(*[values[order] for values in key_arrays])])


def _strip_spans(whole_characters: bool, chunk: pa.RecordBatch) -> Columns:
    texts, spans = chunk["text"], chunk["spans"]
    data, offsets = to_byte_buffers(texts)
    row_idx = element_row_indices(spans.value_lengths().fill_null(0).to_numpy())
    # Leave a one-position gap between texts so that spans from adjacent texts are not merged.
    start, end = (
        field.to_numpy() + offsets[row_idx] + row_idx
        for field in spans.flatten().flatten()
    )
    order = np.argsort(start)
    first_idx, end = merge_spans(start[order], end[order])
    row_idx = row_idx[first_idx]
    start = start[order][first_idx] - row_idx
    end = end - row_idx
    if whole_characters:
        is_continuation_byte = np.append((data & 0xC0) == 0x80, False)
        for _ in range(3):
            start = start + is_continuation_byte[start]
            end = end - is_continuation_byte[end]
    removed_counts = np.bincount(row_idx, end - start, len(texts)).astype(np.int64)
    segment_lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    return {
        "rest": chunk["rest"],
        "has_text": chunk["has_text"],
        "n_bytes": np.diff(offsets),
        "spans": struct_list_array(
            row_idx,
            len(texts),
            start=start - offsets[row_idx],
            end=end - offsets[row_idx],
        ),
        "kept": binary_array(kept_bytes, offsets - lengths_to_offsets(removed_counts)),
    }
