"""Suffix arrays and longest-previous-factor (LPF) arrays over a bounded set of text pieces.

A suffix's longest previous factor is its longest common prefix with any suffix that starts earlier.
In suffix array order, the best match is the nearest earlier-starting suffix to the left or right
(Crochemore and Ilie, "Computing longest previous factor in linear time and applications").
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    sliding_uint64_view,
    first_occurrence_mask,
    to_byte_buffers,
    ranges,
    find_runs,
    slices_by_weight,
)

_WORD_BYTES = 8
_SORTED_AT_ONCE = 65_536


def repeated_windows(pieces: pa.Array, length: int) -> np.ndarray:
    """Return a mask over all ``length``-byte windows, in order, marking those that occur earlier.

    Identical pieces have identical suffixes, so only the first is added to the suffix array.
    """
    is_first = first_occurrence_mask(pieces)
    data, offsets = to_byte_buffers(pieces.filter(is_first))
    starts = ranges(offsets[:-1], np.diff(offsets) - length + 1)
    is_repeated = np.repeat(~is_first, pc.binary_length(pieces).to_numpy() - length + 1)
    is_repeated[~is_repeated] = longest_previous_factors(data, starts, length) == length
    return is_repeated


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the length of each suffix's longest match with an earlier one, capped at ``depth``.

    ``starts`` must be ascending, and each suffix must have at least ``depth`` bytes.
    """
    data = np.append(data, np.zeros(_WORD_BYTES, np.uint8))
    order = suffix_array(data, starts, depth)
    lpf = np.zeros(len(starts), np.int64)
    for scan_order in (order, order[::-1]):
        nearest = previous_smaller(scan_order)
        later = scan_order[nearest >= 0]
        earlier = scan_order[nearest[nearest >= 0]]
        lcp = _common_prefix_lengths(data, starts[later], starts[earlier], depth)
        lpf[later] = np.maximum(lpf[later], lcp)
    return lpf


def suffix_array(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices that sort the suffixes by their first ``depth`` bytes.

    Sorts by the first eight bytes, then breaks ties using the remaining bytes.
    """
    prefixes = sliding_uint64_view(data, ">")[starts].astype(np.uint64)
    order = np.argsort(prefixes)
    run_starts, run_lengths = find_runs(prefixes[order])
    run_starts = run_starts[run_lengths > 1]
    run_lengths = run_lengths[run_lengths > 1]
    windows = np.ndarray(max(len(data) - depth + 1, 0), f"S{depth}", data, strides=(1,))
    for batch_slice in slices_by_weight(run_lengths, _SORTED_AT_ONCE):
        positions = ranges(run_starts[batch_slice], run_lengths[batch_slice])
        tied = order[positions]
        order[positions] = tied[np.argsort(windows[starts[tied]], kind="stable")]
    return order


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value to the left of each element, or -1 if none.

    Each lookup ascends a min segment tree until a left sibling holds a smaller value, then descends.
    """
    levels = [values]
    while len(levels[-1]) > 1:
        children = levels[-1]
        levels.append(np.minimum(children[:-1:2], children[1::2]))
    result = np.full(len(values), -1)
    pending = np.arange(len(values))
    for height, level in enumerate(levels):
        node = pending >> height
        query_values = values[pending]
        has_smaller = (node & 1 == 1) & (
            level.take(node - 1, mode="clip") < query_values
        )
        node = node[has_smaller] - 1
        query_values = query_values[has_smaller]
        for children in reversed(levels[:height]):
            node = 2 * node + (children[2 * node + 1] < query_values)
        result[pending[has_smaller]], pending = node, pending[~has_smaller]
    return result


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    words = sliding_uint64_view(data)
    lengths = np.full(len(left), depth)
    matching = np.arange(len(left))
    for offset in range(0, depth, _WORD_BYTES):
        diff_bits = words[left[matching] + offset] ^ words[right[matching] + offset]
        is_mismatch = diff_bits != 0
        trailing_zeros = np.bitwise_count(
            ~diff_bits[is_mismatch] & (diff_bits[is_mismatch] - np.uint64(1))
        )
        lengths[matching[is_mismatch]] = np.minimum(
            offset + trailing_zeros.astype(int) // 8, depth
        )
        matching = matching[~is_mismatch]
    return lengths
