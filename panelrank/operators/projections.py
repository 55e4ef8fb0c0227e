"""Locality-sensitive hashing (LSH) of vectors using random projections with median splits.

Each bit is thresholded at the median of the vectors that share its hash prefix. This keeps buckets balanced for any
data distribution and splits dense clusters more finely. Multi-probe LSH (Lv et al., 2007) also searches the buckets
across the splits closest to a vector, which gives the same recall as several additional hash tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Minimum number of sampled vectors per median. Deeper splits use the sample of their nearest ancestor with enough.
_ROWS_PER_MEDIAN = 16

# Maximum projection jitter relative to the vector's norm: far below float32 precision, far above float64 rounding error.
_JITTER = 1e-11

_DISTANCES_PER_BATCH = 1 << 21


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[indices], self.values[indices])


@dataclass(frozen=True)
class ProjectionHash:
    """One LSH table. Each bit has a projection direction, an ID multiplier for jitter, and a median per tree node."""

    directions: np.ndarray
    multipliers: np.ndarray
    medians: Sequence[np.ndarray] = ()

    @classmethod
    def fit(cls, sample: Vectors, n_bits: int, seed: Sequence[int]) -> "ProjectionHash":
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((sample.values.shape[1], n_bits))
        unfitted = cls(
            directions / np.linalg.norm(directions, axis=0),
            rng.integers(2**62, size=n_bits) * 2 + 1,
        )
        nodes = np.zeros(len(sample.ids), np.int64)
        n_nodes = 1
        medians = []
        for projection in unfitted.project(sample).T:
            sorted_values = projection[np.lexsort([projection, nodes])]
            sizes = np.bincount(nodes, minlength=n_nodes)
            median_indices = sizes.cumsum() - sizes + np.stack([sizes - 1, sizes]) // 2
            medians.append(sorted_values.take(median_indices, mode="clip").mean(axis=0))
            if len(nodes) >= 2 * n_nodes * _ROWS_PER_MEDIAN:
                nodes = 2 * nodes + (projection > medians[-1][nodes])
                n_nodes = 2 * n_nodes
        return cls(unfitted.directions, unfitted.multipliers, medians)

    def project(self, vectors: Vectors) -> np.ndarray:
        """Project vectors onto each direction. ID-based jitter lets median splits separate even duplicate vectors."""
        id_hashes = vectors.ids[:, None] * self.multipliers
        noise = (id_hashes ^ id_hashes >> 32) * self.multipliers / 2.0**63
        norms = np.maximum(
            np.linalg.norm(vectors.values, axis=1, keepdims=True), 1e-100
        )
        return vectors.values @ self.directions + _JITTER * norms * noise

    def buckets(self, vectors: Vectors, n_probes: int = 1) -> np.ndarray:
        """Return up to `n_probes` buckets per vector: its own, then others by ascending sum of squared margins."""
        nodes = np.zeros((len(vectors.ids), 1), np.int64)
        costs = np.zeros((len(vectors.ids), 1))
        for bit, (projection, medians) in enumerate(
            zip(self.project(vectors).T, self.medians, strict=True)
        ):
            margins = projection[:, None] - medians[nodes * len(medians) >> bit]
            near_children = 2 * nodes + (margins > 0)
            nodes = np.hstack([near_children, near_children ^ 1])
            costs = np.hstack([costs, costs + margins**2])
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, :n_probes]
            nodes = np.take_along_axis(nodes, best_indices, 1)
            costs = np.take_along_axis(costs, best_indices, 1)
        return nodes


def find_nearest_points(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's `k` nearest points, or of all points if there are fewer.

    Points are selected with a matrix product. Distances are then computed directly, so they do not depend on batching.
    """
    k = min(k, len(points))
    centre = np.median(queries, axis=0)
    centred = points - centre
    indices = []
    distances = []
    half_squared_norms = (centred**2).sum(axis=1) / 2
    batch_size = max(1, _DISTANCES_PER_BATCH // max(len(points), k * points.shape[1]))
    for batch in (
        queries[start : start + batch_size]
        for start in range(0, len(queries), batch_size)
    ):
        scores = (centre - batch) @ centred.T
        scores += half_squared_norms
        indices.append(np.argpartition(scores, k - 1, axis=1)[:, :k].copy())
        distances.append(
            np.sqrt(((points[indices[-1]] - batch[:, None]) ** 2).sum(axis=2))
        )
    return np.vstack(indices), np.vstack(distances)
