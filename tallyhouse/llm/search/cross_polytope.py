"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each hash applies a pseudo-random rotation (three rounds of sign flips and fast Hadamard transforms) to
a unit vector and returns the signed axis nearest to the result. A table's bucket id concatenates
several such hashes. The next-nearest axes give additional buckets for multiprobe search.
"""

from __future__ import annotations

import math

import numpy as np

_ROTATION_ROUNDS = 3


class CrossPolytopeTables:
    """The hash functions of `tables` tables with 2 ** `bits` buckets each, for vectors of up to `dimensions`."""

    def __init__(self, dimensions: int, bits: int, tables: int, seed: int):
        self.dimensions = dimensions
        self.tables = tables
        self.buckets = 2**bits
        self._width = 1 << (dimensions - 1).bit_length()
        # A hash over n axes has 2n values. The last hash uses only enough axes to fill the remaining bits.
        n_full_hashes, remaining_bits = divmod(bits, self._width.bit_length())
        self._axes = [self._width] * n_full_hashes + (
            [2 ** (remaining_bits - 1)] if remaining_bits else []
        )
        shape = (tables, len(self._axes), _ROTATION_ROUNDS, self._width, 1)
        self._signs = np.random.default_rng(seed).choice(
            np.array([-1, 1], np.float32), shape
        )

    def probes(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the top `n_probes` buckets for each unit vector and table, starting with the vector's own bucket.

        Bucket ids are numbered consecutively across tables.
        """
        columns = np.zeros((self._width, len(unit_vectors)), np.float32)
        columns[: self.dimensions] = unit_vectors.T
        buckets = [
            table * self.buckets + self._best(columns, table, n_probes)
            for table in range(self.tables)
        ]
        return np.stack(buckets, axis=1)

    def cost_of(self, n_probes: int) -> int:
        """Estimate the peak number of array elements that `probes` holds in memory per vector."""
        return n_probes * (2 * self._width + self.tables)

    def _best(self, columns: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Find the top buckets by beam search, scoring each as the sum of the vector's coordinates along its axes."""
        n_vectors = columns.shape[1]
        buckets = np.zeros((n_vectors, 1), np.int64)
        scores = np.zeros((n_vectors, 1), np.float32)
        for n_axes, signs in zip(self._axes, self._signs[table]):
            rotated = rotate(columns, signs)[:n_axes].T
            scores = (
                scores[:, :, None] + np.hstack([rotated, -rotated])[:, None, :]
            ).reshape(n_vectors, -1)
            top_idx = _top_k_indices(scores, n_probes)
            beam_idx, axis = np.divmod(top_idx, 2 * n_axes)
            buckets = np.take_along_axis(buckets, beam_idx, axis=1) * 2 * n_axes + axis
            scores = np.take_along_axis(scores, top_idx, axis=1)
        return buckets


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors, applying one round per row of `signs`. The dimension must be a power of two."""
    width = len(columns)
    for flips in signs:
        columns = columns * (flips / math.sqrt(width))
        for level in range(width.bit_length() - 1):
            halves = columns.reshape(2**level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's `k` largest values, largest first."""
    if k == 1:
        return values.argmax(axis=1)[:, None]
    top_idx = np.argpartition(-values, min(k, values.shape[1]) - 1, axis=1)[:, :k]
    return np.take_along_axis(
        top_idx,
        np.argsort(-np.take_along_axis(values, top_idx, axis=1), axis=1),
        axis=1,
    )
