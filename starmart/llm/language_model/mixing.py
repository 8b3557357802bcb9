"""Logistic mixing of bit predictors (Mahoney, "Adaptive weighing of context models").

Each predictor has one cell per context and Huffman tree node, which counts the zeros and ones
observed there. The mixer computes a weighted sum of the predictors' log-odds, using a weight set
selected by the confidence of the two most specific predictors. An adaptive probability map (APM)
then corrects the mixed log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from starmart.llm.arrays import lengths_to_offsets, ranges, find_runs, slices_by_weight
from starmart.llm.calibration import sigmoid
from starmart.llm.language_model.events import (
    NUM_CONTEXTS,
    context_hashes,
    short_context_mask,
    get_event_symbols,
)
from starmart.llm.language_model.symbols import HuffmanCode

NUM_NODES = 256

# Counts are quantized to one byte: exact up to 32, then log-scaled with six steps per doubling.
_COUNT_LEVELS = np.append(np.arange(32), 32 * 2 ** (np.arange(224) / 6))
_CONFIDENCE_THRESHOLDS = (1, 2, 4, 8, 16, 48, 128, 512, 4096)
_NUM_CONFIDENCE_LEVELS = 2 * (len(_CONFIDENCE_THRESHOLDS) + 1)
_ADAPTIVE_MAP_BINS = 25
_MAX_LOGIT = 12
_EVENT_BATCH_SIZE = 4096
_EVENTS_PER_STEP = 512
_LOW_BYTE_MASK = np.uint64(0xFF)


@dataclass(frozen=True)
class CellTable:
    """Lookup table of cell ``states``, with sorted ``keys`` combining a context hash and a node."""

    keys: np.ndarray
    states: np.ndarray

    @classmethod
    def empty(cls) -> CellTable:
        return cls(np.empty(0, np.uint64), np.empty(0, np.uint16))

    @classmethod
    def counted(
        cls, code: HuffmanCode, outcomes: np.ndarray, frequencies: np.ndarray
    ) -> CellTable:
        """Build a table of bit counts from ``outcomes``, each a context hash and its next byte."""
        outcomes, frequencies = totals(outcomes, frequencies)
        contexts = outcomes & ~_LOW_BYTE_MASK
        symbols = (outcomes & _LOW_BYTE_MASK).view(np.int64)
        _, run_lengths = find_runs(contexts)
        offsets = lengths_to_offsets(run_lengths)
        tables = [cls.empty()]
        for run_slice in slices_by_weight(run_lengths, _EVENT_BATCH_SIZE):
            batch = slice(offsets[run_slice.start], offsets[run_slice.stop])
            symbol_indices, nodes, bits = code.spell(symbols[batch])
            counts = frequencies[batch].take(symbol_indices)[:, None] * np.column_stack(
                [~bits, bits]
            )
            keys, counts = totals(
                contexts[batch].take(symbol_indices) | nodes.view(np.uint64), counts
            )
            tables.append(cls(keys, quantize_counts(counts.ravel())))
        return cls(
            *map(np.concatenate, zip(*((table.keys, table.states) for table in tables)))
        )

    def states_of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the state for each key, returning the zero-count state for missing keys."""
        if not len(self.keys):
            return np.zeros(len(keys), np.uint16)
        indices = np.searchsorted(self.keys[:-1], keys)
        return self.states.take(indices) * (self.keys.take(indices) == keys)


@dataclass(frozen=True)
class Predictors:
    """Cell tables for one shard's events: all short contexts, plus the shard's long contexts."""

    code: HuffmanCode
    short: CellTable
    long: CellTable

    def decisions(self, events: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the event index, node, bit and per-predictor states of each binary decision."""
        event_indices, nodes, bits = self.code.spell(get_event_symbols(events))
        keys = context_hashes(events).take(event_indices, axis=1) | nodes.view(
            np.uint64
        )
        is_short = short_context_mask(events).take(event_indices, axis=1)
        states = np.empty(keys.shape, np.uint16)
        for table, mask in ((self.short, is_short), (self.long, ~is_short)):
            states[mask] = table.states_of(keys[mask])
        return event_indices, nodes, bits, states


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``counts`` by key, returning the sorted distinct keys and their sums."""
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    run_starts, _ = find_runs(keys)
    return keys.take(run_starts), np.add.reduceat(
        counts.take(order, axis=0), run_starts
    )


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize each cell's counts of zeros and ones, and pack them into a two-byte state."""
    return (
        np.searchsorted((_COUNT_LEVELS[1:] + _COUNT_LEVELS[:-1]) / 2, counts)
        .astype(np.uint8)
        .view("<u2")
    )


class Mixer:
    """Logistic mixer with gated weights and APM corrections indexed by node and mixed log-odds."""

    def __init__(self, parameters: Sequence[float] | None = None) -> None:
        num_weights = NUM_CONTEXTS * _NUM_CONFIDENCE_LEVELS**2
        defaults = np.append(
            np.full(num_weights, 1.2 / NUM_CONTEXTS),
            np.zeros(NUM_NODES * _ADAPTIVE_MAP_BINS),
        )
        self.parameters = np.array(
            defaults if parameters is None else parameters, np.float32
        )
        self._gated = num_weights
        self._squares = np.ones(len(defaults))
        ones, zeros = (_COUNT_LEVELS[byte] for byte in np.divmod(np.arange(2**16), 256))
        self._log_odds = np.log((ones + 0.2) / (zeros + 0.2)).astype(np.float32)
        count_buckets = np.searchsorted(_CONFIDENCE_THRESHOLDS, ones + zeros, "right")
        self._confidence = (2 * count_buckets + (ones * zeros == 0)).astype(np.int16)

    def costs(self, events: np.ndarray, predictors: Predictors) -> np.ndarray:
        """Return the negative log-likelihood of each event, in nats."""
        costs = np.empty(len(events), np.float32)
        for batch in _batch_slices(len(events), _EVENT_BATCH_SIZE):
            event_indices, nodes, bits, states = predictors.decisions(events[batch])
            logits = self._predict(states, nodes)[-1]
            error_logits = logits * (1 - 2 * bits.astype(np.float32))
            costs[batch] = np.bincount(event_indices, np.log(1 + np.exp(error_logits)))
        return costs

    def learn(
        self, events: np.ndarray, frequencies: np.ndarray, predictors: Predictors
    ) -> None:
        """Train on shuffled events, taking one AdaGrad step per mini-batch.

        Identical events have identical gradients, so events are weighted by their ``frequencies``.
        Frequent events are split into several samples so that they cannot dominate a single step.
        Each bit is first subtracted from its cells' counts (leave-one-out), so the predictors are
        evaluated as if on unseen text.
        """
        batches = _batch_slices(len(events), _EVENT_BATCH_SIZE)
        batch_decisions = (predictors.decisions(events[batch])[1:] for batch in batches)
        decisions = [np.hstack(arrays) for arrays in zip(*batch_decisions)]
        code_lengths = predictors.code.lengths.take(get_event_symbols(events))
        offsets = lengths_to_offsets(code_lengths)
        repeats = np.ceil(frequencies / frequencies.mean()).astype(np.int64)
        sample_weights = frequencies / repeats * (repeats.sum() / frequencies.sum())
        order = np.random.default_rng(0).permutation(
            np.repeat(np.arange(len(events)), repeats)
        )
        for batch in _batch_slices(len(order), _EVENTS_PER_STEP):
            event_indices = order[batch]
            decision_indices = ranges(
                offsets[event_indices], code_lengths[event_indices]
            )
            nodes, bits, states = (
                values.take(decision_indices, axis=-1) for values in decisions
            )
            weights = np.repeat(
                sample_weights[event_indices], code_lengths[event_indices]
            )
            loo_states = states.astype(np.int64)
            shift = 8 * bits
            target_counts = loo_states >> shift & 0xFF
            loo_states -= ((target_counts > 0) & (target_counts <= 32)) << shift
            inputs, gates, mixed_logits, apm_indices, logits = self._predict(
                loo_states, nodes
            )
            errors = weights * (bits - sigmoid(mixed_logits))
            weight_grads = [
                np.bincount(gates, row, _NUM_CONFIDENCE_LEVELS**2)
                for row in inputs * errors
            ]
            apm_grad = np.bincount(
                apm_indices,
                weights * (bits - sigmoid(logits)),
                NUM_NODES * _ADAPTIVE_MAP_BINS,
            )
            gradient = np.concatenate([*weight_grads, apm_grad])
            self._squares += gradient**2
            self.parameters += 0.08 * gradient / np.sqrt(self._squares)

    def _predict(self, states: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
        weights, corrections = np.split(self.parameters, [self._gated])
        states = states.astype(np.intp, copy=False)
        inputs = self._log_odds.take(states)
        confidence = self._confidence.take(states[-2:])
        gates = (confidence[0] * _NUM_CONFIDENCE_LEVELS + confidence[1]).astype(np.intp)
        mixed_logits = sum(
            w.take(gates) * x for w, x in zip(weights.reshape(NUM_CONTEXTS, -1), inputs)
        )
        mixed_logits = np.clip(mixed_logits, -_MAX_LOGIT, _MAX_LOGIT)
        apm_indices = nodes * _ADAPTIVE_MAP_BINS + (
            mixed_logits + (_MAX_LOGIT + 0.5)
        ).astype(np.intp)
        return (
            inputs,
            gates,
            mixed_logits,
            apm_indices,
            mixed_logits + corrections.take(apm_indices),
        )


def _batch_slices(count: int, batch_size: int) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))
