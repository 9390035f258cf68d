"""The inverted multi-index of Babenko and Lempitsky (2012), for unit vectors.

Each half of a vector has its own codebook, and a cell pairs one centroid from each. The squared
distance to a cell is the sum over both halves, so cells can be enumerated nearest first without
scanning the whole grid.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple, Self

import numpy as np

_LLOYD_PASSES = 10


class MultiIndex(NamedTuple):
    """Codebooks for the front and back subvectors."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int) -> Self:
        """Fit k-means separately on each subvector of ``sample``, whose rows must be shuffled."""
        return cls(
            *(_fit_kmeans(half, centroids) for half in _split_subvectors(sample))
        )

    @property
    def cells(self) -> int:
        """The number of cells in the grid."""
        return len(self.front) * len(self.back)

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest cells, starting with its assigned cell."""
        return np.column_stack(list(islice(self.traverse(vectors), n_probes)))

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells by increasing distance, using the multi-sequence algorithm.

        With both codebooks sorted by distance, only the first unvisited cell in each row of the
        grid can be next. These cells form the frontier.
        """
        indices = np.arange(len(vectors))
        front_dist, back_dist = map(
            _centroid_distances, _split_subvectors(vectors), self
        )
        back_order = np.argsort(back_dist, axis=1, kind="stable")
        back_dist = np.pad(
            np.sort(back_dist, axis=1), ((0, 0), (0, 1)), constant_values=np.inf
        )
        n_visited = np.zeros(front_dist.shape, np.intp)
        frontier = front_dist + back_dist[:, :1]
        for _ in range(self.cells):
            row = frontier.argmin(axis=1)
            yield row * len(self.back) + back_order[indices, n_visited[indices, row]]
            n_visited[indices, row] += 1
            frontier[indices, row] = (
                front_dist[indices, row] + back_dist[indices, n_visited[indices, row]]
            )

    def depth_for(self, sample: np.ndarray, cosine: float, recall: float) -> int:
        """Estimate the probes needed to reach ``recall`` on pairs with similarity ``cosine``.

        Pairs exactly at the threshold are the hardest matches. Each is generated by rotating a
        sample vector towards another, so the perturbation follows the data distribution.
        """
        noise = np.random.default_rng(0).normal(scale=1e-3, size=sample.shape)
        orthogonal = np.roll(sample, 1, axis=0) + noise
        orthogonal -= sample * (orthogonal * sample).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        rotated = cosine * sample + np.sqrt(1 - cosine**2) * orthogonal
        assigned_cells = next(self.traverse(sample)), next(self.traverse(rotated))
        matched = np.zeros(len(sample), bool)
        for n_probes, (sample_cells, rotated_cells) in enumerate(
            zip(self.traverse(sample), self.traverse(rotated)), 1
        ):
            matched |= (sample_cells == assigned_cells[1]) | (
                rotated_cells == assigned_cells[0]
            )
            if matched.mean() >= recall:
                return n_probes
        return self.cells


def compute_probe_mask(
    query_cells: np.ndarray, candidate_cells: np.ndarray
) -> np.ndarray:
    """Flag the queries that probe each candidate's assigned cell, given `nearest_cells` results."""
    assigned_cells, inverse = np.unique(candidate_cells[:, 0], return_inverse=True)
    positions = np.minimum(
        np.searchsorted(assigned_cells, query_cells), len(assigned_cells) - 1
    )
    rows, columns = np.nonzero(assigned_cells[positions] == query_cells)
    is_probed = np.zeros((len(query_cells), len(assigned_cells)), bool)
    is_probed[rows, positions[rows, columns]] = True
    return is_probed[:, inverse]


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    blocks = np.array_split(points, -(-len(points) // 1024))
    for _ in range(_LLOYD_PASSES):
        labels = np.concatenate(
            [_centroid_distances(block, centroids).argmin(axis=1) for block in blocks]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        np.divide(sums, counts[:, None], out=centroids, where=counts[:, None] > 0)
    return centroids
