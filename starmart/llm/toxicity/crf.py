"""A linear-chain conditional random field (CRF) that tags each word as clean or toxic.

The score of a tag sequence is the sum of the emission scores of its toxic words, plus a coupling
term for each adjacent toxic pair. With two tags, any transition matrix can be reduced to this form.
A batch of texts is processed as a single chain, with zero coupling across text boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from starmart.llm.arrays import (
    SPACE,
    to_code_points,
    normalize_code_points,
    lengths_to_offsets,
    element_row_indices,
    mix64,
    make_span_hasher,
)

# A word's cues (features) are its prefixes of these lengths, plus the full word with a trailing space.
CUE_LENGTHS = (4, 5, 6, 7, 9)

_WEIGHT_BITS = 22
_MAX_EMISSION = 30
_EPOCHS = 5
_MIN_STEPS = 400
_LEARNING_RATE = 0.4


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts: each word's text index and offsets, and a row of hashes per cue type."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    cues: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Words:
        code_points, offsets = normalize_code_points(texts)
        boundaries = np.flatnonzero(np.diff(code_points != SPACE, prepend=False))
        start = boundaries[::2].copy()
        end = boundaries[1::2].copy()
        text_idx = element_row_indices(np.diff(np.searchsorted(start, offsets)))
        cue_ends = [
            *(np.minimum(start + length, end + 1) for length in CUE_LENGTHS),
            end + 1,
        ]
        cues = mix64(make_span_hasher(code_points)(start, np.stack(cue_ends)))
        return cls(text_idx, start - offsets[text_idx], end - offsets[text_idx], cues)

    @property
    def linked(self) -> np.ndarray:
        """Mask over adjacent word pairs, true where both words belong to the same text."""
        return self.text[1:] == self.text[:-1]

    @property
    def slots(self) -> np.ndarray:
        return (self.cues >> np.uint64(64 - _WEIGHT_BITS)).view(np.int64)


def cue_hashes(cues: Sequence[str]) -> np.ndarray:
    """Hash the cues with the same hash function that ``Words`` uses."""
    offsets = lengths_to_offsets([len(cue) for cue in cues])
    return mix64(
        make_span_hasher(to_code_points("".join(cues)))(offsets[:-1], offsets[1:])
    )


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of being toxic, given its full text."""
        emissions = self.bias + self.weights.take(words.slots).sum(axis=0, dtype=float)
        return forward_backward(emissions, self.coupling * words.linked)[0]

    @classmethod
    def fit(cls, batches: Iterable[tuple[Words, np.ndarray]]) -> LinearChainCRF:
        """Maximize the likelihood of the word tags (true means toxic) with mini-batch AdaGrad."""
        encoded_batches = []
        for words, tags in batches:
            slots, inverse = np.unique(words.slots, return_inverse=True)
            encoded_batches.append(
                (slots.astype(np.int32), inverse.astype(np.int32), words.linked, tags)
            )
        tags = np.concatenate([tags for *_, tags in encoded_batches])
        # The last two parameters are the bias and the coupling.
        params = np.zeros(2**_WEIGHT_BITS + 2, np.float32)
        params[-2] = np.log((tags.sum() + 0.01) / ((~tags).sum() + 1))
        squared_grad_sum = np.ones_like(params)
        num_steps = max(_MIN_STEPS, _EPOCHS * len(encoded_batches))
        for slots, inverse, linked, tags in islice(cycle(encoded_batches), num_steps):
            emissions = params[-2] + params[slots][inverse].sum(axis=0, dtype=float)
            word_marginals, pair_marginals = forward_backward(
                emissions, params[-1] * linked
            )
            errors = tags - word_marginals
            pair_errors = (tags[1:] & tags[:-1]) - pair_marginals
            weight_gradient = np.bincount(
                inverse.ravel(), np.tile(errors, len(inverse))
            )
            gradient = np.append(
                weight_gradient, [errors.sum(), pair_errors[linked].sum()]
            )
            update_idx = np.append(slots, [-2, -1])
            squared_grad_sum[update_idx] += gradient**2
            params[update_idx] += (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[update_idx])
            )
        return cls(params[:-2], *params[-2:].tolist())


def forward_backward(
    emissions: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each word, and each adjacent pair, is toxic."""
    odds = np.exp(np.clip(emissions, -_MAX_EMISSION, _MAX_EMISSION))
    pair_potentials = np.exp(couplings)
    forward = odds * _forward_messages(odds, pair_potentials)
    backward = _forward_messages(odds[::-1], pair_potentials[::-1])[::-1]
    posterior_odds = forward * backward
    left, right = forward[:-1], (odds * backward)[1:]
    both_toxic = left * right * pair_potentials
    return posterior_odds / (1 + posterior_odds), both_toxic / (
        1 + left + right + both_toxic
    )


def _forward_messages(odds: np.ndarray, pair_potentials: np.ndarray) -> np.ndarray:
    """Return the forward messages: the factor by which all preceding words scale each word's odds.

    A word with odds x and pair potential p maps the incoming message m to (1 + p x m) / (1 + x m).
    """
    messages = _scan_mobius_maps(
        pair_potentials * odds[:-1], np.ones(len(pair_potentials)), odds[:-1]
    )
    return messages[: len(odds)]


def _scan_mobius_maps(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the prefix scan of the maps m -> (a m + b) / (c m + 1), including the initial value 1.

    Mobius maps are closed under composition, so adjacent pairs are composed recursively instead of
    being applied sequentially.
    """
    values = np.ones(len(a) + 1)
    if len(a) > 1:
        (a1, b1, c1), (a2, b2, c2) = (x[:-1:2] for x in (a, b, c)), (
            x[1::2] for x in (a, b, c)
        )
        scale = 1 / (c2 * b1 + 1)
        values[::2] = _scan_mobius_maps(
            (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
        )
    previous = values[:-1:2]
    values[1::2] = (a[::2] * previous + b[::2]) / (c[::2] * previous + 1)
    return values
