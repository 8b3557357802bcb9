"""Helpers for ragged arrays, stored as a flat NumPy array of values plus row offsets."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

SPACE = ord(" ")

# The multipliers of the SplitMix64 finalizer, and the 64-bit golden ratio.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def element_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row in double precision. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all columns are constant."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def first_occurrence_mask(values: pa.Array) -> np.ndarray:
    """Return a mask that is true at the first occurrence of each value."""
    codes = values.dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, which must be sorted by start.

    Return the index of the first span in each merged group, and the end position of each group.
    """
    running_max_end = np.maximum.accumulate(ends)
    first_indices = np.flatnonzero(
        starts > np.append(-1, running_max_end[:-1])[: len(starts)]
    )
    return first_indices, np.maximum.reduceat(ends, first_indices)


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_weight``, or a single oversized element."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all inputs."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def make_span_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function mapping span starts and ends to position-independent polynomial hashes."""
    powers = np.cumprod(np.full(len(values) + 1, GOLDEN_RATIO_64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    powers *= np.uint64(pow(int(GOLDEN_RATIO_64), -len(values), 2**64))
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * powers[::-1][starts]
    )


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a zero-copy view that reads each sliding 8-byte window as a uint64."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``to_byte_buffers``. Offsets are measured in elements of ``data``, not in bytes."""
    buffers = [
        offsets.astype(np.int64) * data.itemsize,
        np.ascontiguousarray(data).view(np.uint8),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_list_array(
    rows: np.ndarray, num_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build ``num_rows`` lists of structs. ``rows`` holds each struct's row index, ascending."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return list_array(structs, np.searchsorted(rows, np.arange(num_rows + 1)))


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def normalize_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of ``texts`` and the offset of each text.

    Characters other than letters, marks and digits are replaced with spaces. Character positions
    are preserved, and a trailing space is appended to each text.
    """
    code_points = to_code_points(" ".join([*texts, ""]))
    lookup_table = np.full(
        max(256, int(code_points.max(initial=0)) + 1), SPACE, np.uint32
    )
    for code_point in [
        *range(256),
        *np.flatnonzero(np.bincount(code_points[code_points > 255])).tolist(),
    ]:
        if unicodedata.category(chr(code_point))[0] in "LMN":
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table.take(code_points), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )
