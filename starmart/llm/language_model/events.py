"""Encoding of each byte to predict, together with all its contexts, as a 64-bit *event*.

From the most significant bit, an event holds the target byte, the five preceding bytes (nearest
first), a 13-bit hash of the current word prefix, and a 3-bit count of how many of those five bytes
belong to the word. Identical events get identical predictions, and most events in a few megabytes
of text are duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import GOLDEN_RATIO_64, sliding_uint64_view, ranges, mix64
from starmart.llm.language_model.symbols import tokenize_bytes

# The contexts are the preceding n bytes for each order n, followed by the current word prefix.
ORDERS = (2, 3, 5)
NUM_CONTEXTS = len(ORDERS) + 1

_HISTORY_BYTES = 5
_NO_EVENT = np.uint64(_HISTORY_BYTES + 1)
_SHARD_KEY_BYTES = 3

# Bit masks indexed by n, selecting an event's last n history bytes or a word's first n bytes.
_RECENT_BYTE_MASKS = np.array(
    [2**56 - 2 ** (56 - 8 * n) for n in range(_HISTORY_BYTES + 1)], np.uint64
)
_LEADING_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_SYMBOL = np.uint64(0xFF << 56)
_WORD = np.uint64(0xFFFF)
_DEPTH = np.uint64(7)


class EventCache:
    """Direct-mapped cache from events to numeric values.

    On a hash collision, the first event keeps the slot and the others are cache misses.
    """

    def __init__(self, events: np.ndarray, values: np.ndarray) -> None:
        self._bits = len(events).bit_length() + 1
        self._events = np.full(2**self._bits, _NO_EVENT)
        self._values = np.zeros(2**self._bits, values.dtype)
        slots, first_indices = np.unique(self._places(events), return_index=True)
        self._events[slots], self._values[slots] = (
            events[first_indices],
            values[first_indices],
        )

    def find(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each event's cached value (0 on a miss) and the indices of the misses."""
        slots = self._places(events)
        values = self._values.take(slots)
        is_miss = self._events.take(slots) != events
        values[is_miss] = 0
        return values, np.flatnonzero(is_miss)

    def _places(self, events: np.ndarray) -> np.ndarray:
        hashes = (events ^ events >> np.uint64(32)) * GOLDEN_RATIO_64
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)


def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' events and the text offsets. Contexts never cross text boundaries."""
    data, text_offsets, token_offsets = tokenize_bytes(texts)
    byte_windows = sliding_uint64_view(np.pad(data, 7))
    events = byte_windows[: len(data)] & ~_WORD
    head_lengths = np.minimum(np.diff(text_offsets), _HISTORY_BYTES)
    events[ranges(text_offsets[:-1], head_lengths)] &= (
        _RECENT_BYTE_MASKS[ranges(0, head_lengths)] | _SYMBOL
    )

    token_idx = np.bincount(token_offsets[1:-1], minlength=len(data)).cumsum()
    depth = np.arange(len(data)) - token_offsets.take(token_idx)
    word_prefix = byte_windows[token_offsets[:-1] + 7].take(
        token_idx
    ) & _LEADING_BYTE_MASKS.take(depth, mode="clip")
    events |= (
        (word_prefix * GOLDEN_RATIO_64 + depth.view(np.uint64)) * GOLDEN_RATIO_64
        >> np.uint64(51)
        << np.uint64(3)
    )
    return events | np.minimum(depth, _HISTORY_BYTES).view(np.uint64), text_offsets


def get_event_symbols(events: np.ndarray) -> np.ndarray:
    return (events >> np.uint64(56)).view(np.int64)


def context_hashes(events: np.ndarray) -> np.ndarray:
    """Return one row of hashes per context, ordered from least to most specific.

    The hashes preserve every context bit, so they never collide. Fixed-order contexts are tagged
    with a sentinel depth that no word uses, and the lowest byte is reserved for a node or symbol.
    """
    word_mask = _RECENT_BYTE_MASKS.take((events & _DEPTH).view(np.int64)) | _WORD
    contexts = [
        events & _RECENT_BYTE_MASKS[order] | (np.uint64(order << 3) | _DEPTH)
        for order in ORDERS
    ]
    return np.stack([*contexts, events & word_mask]) << np.uint64(8)


def short_context_mask(events: np.ndarray) -> np.ndarray:
    """Flag the ``context_hashes`` that are shorter than the shard key and so can span shards."""
    context_lengths = [
        *(np.full(len(events), order, np.uint64) for order in ORDERS),
        events & _DEPTH,
    ]
    return np.stack(context_lengths) < _SHARD_KEY_BYTES


def get_event_shards(events: np.ndarray, shards: int) -> np.ndarray:
    """Return each event's shard ID, hashed from only its three preceding bytes."""
    shard_ids = mix64(events & _RECENT_BYTE_MASKS[_SHARD_KEY_BYTES]) % np.uint64(shards)
    return shard_ids.astype(np.min_scalar_type(shards))
