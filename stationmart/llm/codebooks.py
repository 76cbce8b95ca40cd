"""Codebooks and cell traversal for an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each half of a vector is quantized independently. A cell is a pair of centroids, one from each codebook.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Centroid quality only affects how quickly neighbors are found, since the search depth is calibrated after fitting.
LLOYD_STEPS = 15


class Codebooks(NamedTuple):
    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Codebooks:
        """Fit k-means on each half of the sample vectors. The sample must already be shuffled."""
        return cls(
            *(
                _k_means(subvectors, n_centroids)
                for subvectors in np.hsplit(sample, [sample.shape[1] // 2])
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.front) * len(self.back)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        front_dists, back_dists = self._half_distances(vectors)
        return front_dists.argmin(axis=1) * len(self.back) + back_dists.argmin(axis=1)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell IDs in ascending order of summed distance to `query`, using the multi-sequence algorithm.

        Both centroid lists are sorted by distance, so a pair is pushed only after its predecessor has been popped.
        """
        (front_dists,), (back_dists,) = self._half_distances(query[None])
        front_ids = front_dists.argsort(kind="stable").tolist()
        back_ids = back_dists.argsort(kind="stable").tolist()
        front_dists = front_dists[front_ids].tolist()
        back_dists = back_dists[back_ids].tolist()
        heap = [(front_dists[0] + back_dists[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield front_ids[i] * len(back_ids) + back_ids[j]
            if j + 1 < len(back_ids):
                heapq.heappush(heap, (front_dists[i] + back_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(front_ids):
                heapq.heappush(heap, (front_dists[i + 1] + back_dists[0], i + 1, 0))

    def _half_distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return list(
            map(squared_distances, np.hsplit(vectors, [self.front.shape[1]]), self)
        )


def squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Fast, but loses precision for nearby vectors."""
    return (
        (rows**2).sum(axis=1)[:, None] - 2 * rows @ columns.T + (columns**2).sum(axis=1)
    )


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[:k].copy()
    for _ in range(LLOYD_STEPS):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        for cluster_id in np.unique(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
    return centroids
