"""Exact nearest-centroid search with a vantage-point tree (Yianilos, 1993).

Each internal node uses one centroid as its *vantage point* and splits the rest at their median distance
to it. Each half lies in a spherical *shell* around that point, so by the triangle inequality a vector's
distance to the shell is a lower bound on its distance to any centroid in it. Leaves hold a few centroids.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from spotheat.llm.vectors import MAX_LONG

# Bounds use square roots. This relative slack on shells and radii keeps rounding from pruning a valid candidate.
_TOLERANCE = 1e-12
_NO_CHILD = -1


class NearestCentroids(NamedTuple):
    """Per-vector results: nearest centroid index, exact squared distance, and number of nodes visited."""

    number: np.ndarray
    distance: np.ndarray
    visits: np.ndarray


class VantageTree:
    """A vantage-point tree over the rows of an integer matrix. Construction is deterministic."""

    def __init__(self, centroids: np.ndarray, leaf_size: int = 4) -> None:
        if leaf_size < 2 or not centroids.size:
            raise ValueError("A tree needs a centroid, and room for two in a leaf.")
        self.centroids = centroids
        # Every node holds a centroid, so there are no more nodes than centroids.
        self._members = np.zeros((len(centroids), leaf_size), np.int64)
        self._sizes = np.zeros(len(centroids), np.int64)
        self._children = np.full((len(centroids), 2), _NO_CHILD)
        self._shells = np.zeros((len(centroids), 2))
        self.nodes = 0
        self._grow(
            centroids.astype(_choose_exact_dtype(centroids)), np.arange(len(centroids))
        )

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Find each vector's nearest centroid by best-first branch and bound. Ties go to the smallest index.

        Each vector's priority queue is a row in two matrices, so every step is vectorized across the batch.
        A step visits the queued node with the smallest lower bound. The search ends only when that bound
        *exceeds* the best distance so far: a node at exactly that radius may hold a tie with a smaller index.
        """
        dtype = _choose_exact_dtype(self.centroids, vectors)
        vectors = vectors.astype(dtype, copy=False)
        centroids = self.centroids.astype(dtype, copy=False)
        count = len(vectors)
        best = NearestCentroids(
            np.full(count, len(centroids)),
            np.zeros(count, dtype),
            np.zeros(count, np.int64),
        )
        active_idx = np.arange(count)
        queues = np.zeros((count, 1), np.int64)
        bounds = np.zeros((count, 1))
        while len(active_idx):
            rows = np.arange(len(active_idx))
            slot = bounds.argmin(axis=1)
            node = queues[rows, slot]
            parent_bound = bounds[rows, slot]
            vantage_dist = _float_sqrt(
                self._open(node, active_idx, vectors, centroids, best)
            )[:, None]

            children = self._children[node]
            child_bounds = np.maximum(
                self._shells[children, 0] - vantage_dist,
                vantage_dist * (1 - _TOLERANCE) - self._shells[children, 1],
            )
            child_bounds = np.where(
                children == _NO_CHILD,
                np.inf,
                np.maximum(child_bounds, parent_bound[:, None]),
            )
            queues[rows, slot], bounds[rows, slot] = children[:, 0], child_bounds[:, 0]
            queues, bounds = _enqueue(
                queues, bounds, children[:, 1], child_bounds[:, 1]
            )

            bounds[
                bounds
                > _float_sqrt(best.distance[active_idx])[:, None] * (1 + _TOLERANCE)
            ] = np.inf
            has_pending = np.isfinite(bounds).any(axis=1)
            active_idx = active_idx[has_pending]
            queues = queues[has_pending]
            bounds = bounds[has_pending]
        return best

    def _open(
        self,
        node: np.ndarray,
        active_idx: np.ndarray,
        vectors: np.ndarray,
        centroids: np.ndarray,
        best: NearestCentroids,
    ) -> np.ndarray:
        """Update ``best`` with each node's centroids. Return the squared distance to the first (the vantage point)."""
        best.visits[active_idx] += 1
        for slot in reversed(range(self._sizes[node].max())):
            is_occupied = self._sizes[node] > slot
            vector_idx = active_idx[is_occupied]
            centroid_idx = self._members[node[is_occupied], slot]
            sq_dist = _squared_norms(vectors[vector_idx] - centroids[centroid_idx])
            wins_tie = (sq_dist == best.distance[vector_idx]) & (
                centroid_idx < best.number[vector_idx]
            )
            is_better = (
                (best.number[vector_idx] == len(centroids))
                | (sq_dist < best.distance[vector_idx])
                | wins_tie
            )
            best.number[vector_idx[is_better]], best.distance[vector_idx[is_better]] = (
                centroid_idx[is_better],
                sq_dist[is_better],
            )
        return sq_dist

    def _grow(self, centroids: np.ndarray, indices: np.ndarray) -> int:
        node, self.nodes = self.nodes, self.nodes + 1
        if len(indices) > self._members.shape[1]:
            # Pick an outlying vantage point, which gives the widest spread of distances to the other centroids.
            vantage_idx = indices[
                _squared_norms(centroids[indices] - centroids[indices[0]]).argmax()
            ]
            remaining_idx = indices[indices != vantage_idx]
            distances = _float_sqrt(
                _squared_norms(centroids[remaining_idx] - centroids[vantage_idx])
            )
            for side, half in enumerate(
                np.array_split(np.argsort(distances, kind="stable"), 2)
            ):
                child = self._children[node, side] = self._grow(
                    centroids, remaining_idx[half]
                )
                self._shells[child] = distances[half[0]] * (1 - _TOLERANCE), distances[
                    half[-1]
                ] * (1 + _TOLERANCE)
            indices = [vantage_idx]
        self._members[node, : len(indices)], self._sizes[node] = indices, len(indices)
        return node


def _enqueue(
    queues: np.ndarray, bounds: np.ndarray, node: np.ndarray, bound: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Push one node onto each queue, growing all queues if any is full. An infinite bound marks a free slot."""
    rows = np.arange(len(node))
    slot = bounds.argmax(axis=1)
    if np.isfinite(bounds[rows, slot]).any():
        return np.column_stack([queues, node]), np.column_stack([bounds, bound])
    queues[rows, slot], bounds[rows, slot] = node, bound
    return queues, bounds


def _choose_exact_dtype(*matrices: np.ndarray) -> type:
    """Return int64 if squared distances between rows cannot overflow it, else ``object`` for Python integers."""
    span = max(int(matrix.max()) for matrix in matrices) - min(
        int(matrix.min()) for matrix in matrices
    )
    return np.int64 if span**2 * matrices[0].shape[1] <= MAX_LONG else object


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _float_sqrt(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(np.float64))
