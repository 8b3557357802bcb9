"""Cross-polytope LSH: rotate a unit vector and hash it to the nearest signed axis.

Three passes of random sign flips and a Hadamard transform approximate a random rotation (Andoni
et al., "Practical and optimal LSH for angular distance").
"""

from __future__ import annotations

import numpy as np

_ROTATION_PASSES = 3


class CrossPolytopeTables:
    """LSH tables with ``2 ** bits`` buckets each. Bucket IDs are unique across tables.

    Each table concatenates enough cross-polytope hashes to fill ``bits`` bits. The last hash may
    use fewer axes.
    """

    def __init__(self, dimensions: int, tables: int, bits: int, seed: int = 0) -> None:
        self.tables, self.bits = tables, bits
        self._width = 1 << (dimensions - 1).bit_length()
        num_full_hashes, extra_bits = divmod(bits, self._width.bit_length())
        self._axes = [self._width] * num_full_hashes + (
            [2 ** (extra_bits - 1)] if extra_bits else []
        )
        shape = (tables, len(self._axes), _ROTATION_PASSES, self._width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the ``probes`` nearest buckets per vector and table, primary bucket first."""
        columns = np.zeros((self._width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        bucket_ids = [
            self._probe(columns, signs, probes) + (table << self.bits)
            for table, signs in enumerate(self._signs)
        ]
        return np.stack(bucket_ids, axis=1)

    def _probe(self, columns: np.ndarray, signs: np.ndarray, probes: int) -> np.ndarray:
        """Return a table's top buckets, scored by the sum of the projections onto their axes."""
        num_vectors = columns.shape[1]
        codes = np.zeros((num_vectors, 1), np.int64)
        scores = np.zeros((num_vectors, 1), np.float32)
        for num_axes, pass_signs in zip(self._axes, signs):
            rotated = apply_rotation(columns, pass_signs)[:num_axes].T
            projections, axis_ids = _top_k(np.hstack([rotated, -rotated]), probes)
            candidate_codes = (
                codes[:, :, None] * 2 * num_axes + axis_ids[:, None]
            ).reshape(num_vectors, -1)
            candidate_scores = (scores[:, :, None] + projections[:, None]).reshape(
                num_vectors, -1
            )
            scores, top_indices = _top_k(candidate_scores, probes)
            codes = np.take_along_axis(candidate_codes, top_indices, axis=1)
        return codes


def apply_rotation(columns: np.ndarray, pass_signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors by applying sign flips and a fast Walsh-Hadamard transform per pass."""
    width, num_vectors = columns.shape
    for signs in pass_signs:
        columns = columns * (signs * width**-0.5)
        for level in range(width.bit_length() - 1):
            halves = columns.reshape(-1, 2, num_vectors << level)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = scores.argmax(axis=1)[:, None] if k == 1 else np.argsort(-scores)[:, :k]
    return np.take_along_axis(scores, order, axis=1), order
