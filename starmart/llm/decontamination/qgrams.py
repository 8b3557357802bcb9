"""Approximate search for benchmark windows using q-gram filtering and banded alignment.

By the q-gram lemma, a window of m characters that occurs with at most k edits shares at least
m + 1 - (k + 1) q of its q-grams with the text, on at most k + 1 adjacent diagonals. Counting shared
q-grams in overlapping bands of diagonals therefore prunes most of a text with no false negatives
(Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given
length").
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    SPACE,
    normalize_code_points,
    merge_spans,
    lengths_to_offsets,
    element_row_indices,
    ranges,
    struct_list_array,
    find_runs,
    slices_by_weight,
)

MATCH_SCHEMA = "array<struct<item_id bigint, start int, end int, edits int>>"

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_SLOT_BITS = 23
_HITS_AT_ONCE = 500_000
_ALIGNMENT_BATCH_SIZE = 8192


@dataclass(frozen=True)
class MatchConfig:
    """Contamination match thresholds. Lengths are in characters, with one space between words.

    Items are split into sliding windows that start every ``stride`` characters, so a passage of
    ``window + stride`` characters always contains a full window. An item shorter than ``window``
    forms a single window, and items shorter than ``min_length`` are ignored. A window allows up to
    ``error_rate`` edits per character, capped so that at least one q-gram stays intact.
    """

    window: int = 64
    stride: int = 16
    error_rate: float = 0.1
    q: int = 8
    min_length: int = 24

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(
            np.floor(self.error_rate * length).astype(int), length // self.q - 1
        )


def normalize_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words, each followed by one space.

    Return the characters, the text offsets, and each character's position in its original text.
    """
    characters, offsets = normalize_code_points(texts)
    in_word = characters != SPACE
    source_positions = np.flatnonzero(in_word | np.roll(in_word, 1))
    bounds = np.searchsorted(source_positions, offsets)
    return (
        characters[source_positions],
        bounds,
        source_positions - np.repeat(offsets[:-1], np.diff(bounds)),
    )


class WindowIndex:
    """Inverted q-gram index over the sliding windows of a set of benchmark items."""

    def __init__(
        self, item_ids: Sequence[int | None], texts: Sequence[str], config: MatchConfig
    ):
        self._matching = config
        self._band_step = int(config.budget(config.window)) + 1
        self._item_ids = pa.array(item_ids, pa.int64())
        self._characters, bounds, _ = normalize_texts(texts)
        self._item_at = element_row_indices(np.diff(bounds)).astype(np.int32)
        self._starts, self._lengths = (
            np.array(list(self._windows(bounds)), int).reshape(-1, 2).T
        )
        self._budgets = config.budget(self._lengths)
        self._needed = self._lengths + 1 - (self._budgets + 1) * config.q
        self._item_needs = np.zeros(len(texts), int)
        self._item_needs[self._item_at[self._starts]] = self._needed

        is_qgram_start = np.zeros(len(self._characters), bool)
        for start, length in zip(self._starts, self._lengths):
            is_qgram_start[start : start + length - config.q + 1] = True
        positions = np.flatnonzero(is_qgram_start).astype(np.int32)
        hashes = _qgram_hashes(self._characters, config.q)[positions]
        order = np.argsort(hashes)
        self._places = positions[order]
        self._hashes = hashes[order]
        slot_bits = min(len(positions).bit_length() + 4, _MAX_SLOT_BITS)
        self._shift = np.uint32(32 - slot_bits)
        slot_sizes = np.bincount(self._hashes >> self._shift, minlength=2**slot_bits)
        self._occupied = slot_sizes > 0
        self._slot_starts = lengths_to_offsets(slot_sizes).astype(np.int32)

    def search(self, texts: Sequence[str]) -> pa.Array:
        """Return each text's matching spans, merged per item, with their minimum edit distance."""
        characters, bounds, source_positions = normalize_texts(texts)
        matches = [np.empty((5, 0), int)]
        for text_positions, item_positions in self._hits(characters):
            regions = self._regions(text_positions, item_positions, bounds)
            for first_idx in range(0, regions.shape[1], _ALIGNMENT_BATCH_SIZE):
                region_batch = regions[:, first_idx : first_idx + _ALIGNMENT_BATCH_SIZE]
                matches.append(self._aligned(characters, bounds, *region_batch))
        text, item, start, end, edits = np.unique(np.hstack(matches), axis=1)
        group_offsets = element_row_indices(find_runs(text, item)[1]) * (
            len(characters) + 1
        )
        first_idx, end = merge_spans(start + group_offsets, end + group_offsets)
        return struct_list_array(
            text[first_idx],
            len(texts),
            item_id=self._item_ids.take(item[first_idx]),
            start=source_positions[start[first_idx]],
            end=source_positions[end - group_offsets[first_idx] - 1] + 1,
            edits=np.minimum.reduceat(edits, first_idx),
        )

    def _windows(self, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the start and length of each window, deduplicated within each item."""
        config = self._matching
        for item_start, item_end in zip(
            bounds[:-1].tolist(), (bounds[1:] - 1).tolist()
        ):
            length = min(config.window, item_end - item_start)
            seen = set()
            if item_end - item_start < max(config.min_length, config.q):
                continue
            for start in [
                *range(item_start, item_end - length, config.stride),
                item_end - length,
            ]:
                content = self._characters[start : start + length].tobytes()
                if content not in seen:
                    seen.add(content)
                    yield start, length

    def _hits(self, characters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text and item positions of shared q-grams, in batches overlapping by one match."""
        hashes = _qgram_hashes(characters, self._matching.q)
        positions = np.flatnonzero(self._occupied.take(hashes >> self._shift))
        slots = hashes[positions] >> self._shift
        slot_starts = self._slot_starts[slots]
        counts = self._slot_starts[slots + 1] - slot_starts
        max_match_length = self._matching.window + self._band_step
        for batch in slices_by_weight(counts, _HITS_AT_ONCE):
            batch = slice(
                np.searchsorted(positions, positions[batch.start] - max_match_length),
                batch.stop,
            )
            text_positions = np.repeat(positions[batch], counts[batch])
            entries = ranges(slot_starts[batch], counts[batch])
            is_hit = hashes[text_positions] == self._hashes[entries]
            yield text_positions[is_hit], self._places[entries[is_hit]]

    def _regions(
        self, text_positions: np.ndarray, item_positions: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the text, window and first diagonal of each band that meets the q-gram threshold.

        Hits are prefiltered by per-item counts, so most are never expanded to individual windows.
        """
        step = self._band_step
        shift = len(self._characters)
        bins = (text_positions - item_positions + shift) // step
        keys = self._item_at[item_positions].astype(np.int64) << 32 | bins
        candidate_bands = _find_candidate_bands(keys, self._item_needs)
        is_candidate = np.isin(keys, np.union1d(candidate_bands, candidate_bands + 1))
        text_positions = text_positions[is_candidate]
        item_positions = item_positions[is_candidate]
        bins = bins[is_candidate]

        first_window = np.searchsorted(
            self._starts + self._lengths, item_positions + self._matching.q
        )
        num_windows = (
            np.searchsorted(self._starts, item_positions, "right") - first_window
        )
        text_indices = np.repeat(
            np.searchsorted(bounds, text_positions, "right") - 1, num_windows
        )
        pairs, pair_idx = np.unique(
            ranges(first_window, num_windows) * len(bounds) + text_indices,
            return_inverse=True,
        )
        window, text = np.divmod(pairs, len(bounds))
        candidate_bands = _find_candidate_bands(
            pair_idx << 32 | np.repeat(bins, num_windows), self._needed[window]
        )
        pair_idx, band = np.divmod(candidate_bands, 2**32)
        return np.stack([text[pair_idx], window[pair_idx], band * step - shift])

    def _aligned(
        self,
        characters: np.ndarray,
        bounds: np.ndarray,
        text: np.ndarray,
        window: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Return the text, item, start, end and edits of regions that align within the edit budget.

        The banded edit distance is vectorized across regions, one window character per step. Each
        DP cell packs its edit count and the alignment's start column as ``edits * width + column``.
        """
        starts = self._starts[window]
        lengths = self._lengths[window]
        width = 4 * self._band_step
        band_start = starts + diagonal - self._band_step
        positions = band_start + np.arange(lengths.max() + width)[:, None]
        in_bounds = (positions >= bounds[text]) & (positions < bounds[text + 1])
        region_chars = np.where(in_bounds, characters.take(positions, mode="clip"), 0)
        columns = np.arange(width, dtype=np.int32)[:, None]
        dp_row = np.tile(columns, len(text))
        insertion_costs = columns * width
        for row in range(lengths.max()):
            is_mismatch = region_chars[row : row + width] != self._characters.take(
                starts + row, mode="clip"
            )
            next_row = dp_row + is_mismatch * np.int32(width)
            np.minimum(next_row[:-1], dp_row[1:] + width, out=next_row[:-1])
            next_row = (
                np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
            )
            dp_row = np.where(row < lengths, next_row, dp_row)
        edits, start_offset = np.divmod(dp_row.min(axis=0), width)
        end_offset = lengths + dp_row.argmin(axis=0)
        span = np.clip(
            band_start + [start_offset, end_offset], bounds[text], bounds[text + 1]
        )
        alignments = np.stack([text, self._item_at[starts], *span, edits])
        return alignments[:, edits <= self._budgets[window]]


def _qgram_hashes(characters: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(characters) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += characters[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _find_candidate_bands(keys: np.ndarray, min_hits: np.ndarray) -> np.ndarray:
    """Return the ``group << 32 | bin`` keys whose hits, plus the next bin's, reach ``min_hits``."""
    keys, counts = np.unique(keys, return_counts=True)
    counts[:-1] += np.where(np.diff(keys) == 1, counts[1:], 0)
    return keys[counts >= min_hits[keys >> 32]]
