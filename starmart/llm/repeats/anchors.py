"""Split texts into runs of windows so that identical windows get the same key at any position.

A window is the fixed-length substring at a given byte offset. Its anchor (minimizer) is the
shorter fixed-length substring within it that has the smallest hash. Adjacent windows usually share
an anchor, so a single entry represents a run of tens of windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    run_start_mask,
    sliding_uint64_view,
    to_byte_buffers,
    lengths_to_offsets,
    ranges,
    find_runs,
    mix64,
    make_span_hasher,
)
from starmart.llm.repeats.suffixes import repeated_windows

# Sentinel key for runs whose windows are already known to duplicate earlier ones.
REPEATED_KEY = np.uint64(0)

_MAX_RUN_WINDOWS = 127
_HASH_BATCH_SIZE = 32_768


class AnchorRuns(NamedTuple):
    """The starting byte offset, window count and key of each run in a chunk."""

    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray

    def select(self, mask: np.ndarray) -> AnchorRuns:
        return AnchorRuns(*(values[mask] for values in self))


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> AnchorRuns:
    """Return runs that cover each window within a single text exactly once. All keys are odd."""
    anchors = np.zeros(len(data), np.uint64)
    anchor_is_last = np.zeros(len(data), bool)
    for batch_start in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        min_hashes, last_hashes = _compute_anchors(
            data[batch_start : batch_start + _HASH_BATCH_SIZE + length - 1], length
        )
        batch_slice = slice(batch_start, batch_start + len(min_hashes))
        anchors[batch_slice], anchor_is_last[batch_slice] = (
            min_hashes,
            min_hashes == last_hashes,
        )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[offsets] = is_boundary[
        np.maximum(offsets[1:] - length + 1, offsets[:-1])
    ] = True
    # A run whose anchor recurs may contain duplicates. Split it once so that its key occurs twice.
    recurrences = np.flatnonzero(anchor_is_last & ~is_boundary[:-1])
    is_boundary[
        recurrences[
            run_start_mask(np.searchsorted(np.flatnonzero(is_boundary), recurrences))
        ]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    window_counts = np.diff(boundaries)
    within_text = starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
    starts = starts[within_text]
    window_counts = window_counts[within_text]

    num_splits = -(-window_counts // _MAX_RUN_WINDOWS)
    ends = np.repeat(starts + window_counts, num_splits)
    starts = np.repeat(starts, num_splits) + ranges(0, num_splits) * _MAX_RUN_WINDOWS
    return AnchorRuns(
        starts,
        np.minimum(ends - starts, _MAX_RUN_WINDOWS),
        _hashes_to_keys(anchors[starts]),
    )


def combine_local_runs(
    data: np.ndarray, runs: AnchorRuns, hot_keys: np.ndarray, length: int
) -> AnchorRuns:
    """Resolve duplicates locally within a chunk, whose texts must be in order.

    Runs that only duplicate earlier windows in the chunk get ``REPEATED_KEY``. Remaining runs with
    a key in ``hot_keys`` are split into single windows, each keyed by a hash of all its bytes.
    """
    is_hot = np.isin(runs.key, hot_keys)
    _, key_indices, key_counts = np.unique(
        runs.key, return_inverse=True, return_counts=True
    )
    is_candidate = is_hot | (key_counts[key_indices] > 1)
    candidates = runs.select(is_candidate)
    is_hot = is_hot[is_candidate]
    is_repeated_window = repeated_windows(
        extract_run_bytes(data, candidates.start, candidates.windows, length), length
    )
    is_repeated_run = np.logical_and.reduceat(
        is_repeated_window, lengths_to_offsets(candidates.windows)[:-1]
    )
    candidates.key[is_repeated_run] = REPEATED_KEY

    needs_split = is_hot & ~is_repeated_run
    starts = candidates.start[needs_split]
    window_counts = candidates.windows[needs_split]
    run_bytes, offsets = to_byte_buffers(
        extract_run_bytes(data, starts, window_counts, length)
    )
    window_starts = ranges(offsets[:-1], window_counts)
    keys = _hashes_to_keys(
        make_span_hasher(run_bytes)(window_starts, window_starts + length)
    )
    keys[is_repeated_window[np.repeat(needs_split, candidates.windows)]] = REPEATED_KEY
    first_indices, run_lengths = find_runs(keys, np.repeat(starts, window_counts))
    split_runs = AnchorRuns(
        ranges(starts, window_counts)[first_indices], run_lengths, keys[first_indices]
    )
    return AnchorRuns(
        *map(
            np.concatenate,
            zip(
                runs.select(~is_candidate), candidates.select(~needs_split), split_runs
            ),
        )
    )


def extract_run_bytes(
    data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, length: int
) -> pa.Array:
    """Return the bytes covered by each run."""
    sizes = window_counts.astype(np.int64) + length - 1
    view = memoryview(data)
    joined = b"".join(
        [
            view[start:end]
            for start, end in zip(starts.tolist(), (starts + sizes).tolist())
        ]
    )
    return binary_array(np.frombuffer(joined, np.uint8), lengths_to_offsets(sizes))


def _compute_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum and last substring hash. Both loops double their span per pass."""
    hashes = sliding_uint64_view(data) * GOLDEN_RATIO_64
    anchor_size = 8
    hashes ^= hashes >> np.uint64(32)
    while 6 * anchor_size <= length:
        hashes = (
            hashes[:-anchor_size] * (GOLDEN_RATIO_64 + np.uint64(anchor_size))
            + hashes[anchor_size:]
        )
        anchor_size = 2 * anchor_size
    span = 1
    target_span = length - anchor_size + 1
    last_hashes = hashes[length - anchor_size :]
    while span < target_span:
        step = min(span, target_span - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes, last_hashes


def _hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    return mix64(hashes) | np.uint64(1)
