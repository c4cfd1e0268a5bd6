"""Centroids and their neighbour graph: the part of a vector index that every task holds in memory.

All vectors are unit length, and all distances are cosine distances (1 - cosine similarity).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 24
# Beam search keeps expanding at least this many of the nearest visited centroids.
BEAM_WIDTH = 24

_SPLIT_PASSES = 4
_REFINING_PASSES = 4
_MAX_MATRIX_CELLS = 1 << 21
# Distances below this are rounding errors.
_MIN_DISTANCE = 1e-6


def fit_balanced_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit at most ``n_lists`` centroids whose clusters are non-empty and similar in size.

    The sample is recursively bisected into balanced clusters, then a few k-means iterations refine
    the centroids. Related centroids stay adjacent in the result.
    """
    centroids = _normalize(
        np.array([cluster.sum(axis=0) for cluster in _bisect_clusters(sample, n_lists)])
    )
    for _ in range(_REFINING_PASSES):
        sums = np.zeros_like(centroids)
        np.add.at(sums, find_nearest_centroids(sample, centroids, 1)[0][:, 0], sample)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _normalize(sums), centroids
        )
    return centroids[np.unique(find_nearest_centroids(sample, centroids, 1)[0])]


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each vector's ``n`` nearest centroids, nearest first."""
    n = min(n, len(centroids))
    indices, distances = [], []
    for block in np.array_split(
        vectors, len(vectors) * len(centroids) // _MAX_MATRIX_CELLS + 1
    ):
        dist_matrix = _cosine_distances(block, centroids.T)
        nearest = (
            dist_matrix.argmin(axis=1)[:, None]
            if n == 1
            else np.argpartition(dist_matrix, n - 1)[:, :n]
        )
        nearest = np.take_along_axis(
            nearest,
            np.lexsort((nearest, np.take_along_axis(dist_matrix, nearest, 1))),
            1,
        )
        indices.append(nearest)
        distances.append(np.take_along_axis(dist_matrix, nearest, 1))
    return np.concatenate(indices), np.concatenate(distances)


def assign_to_lists(
    vectors: np.ndarray, centroids: np.ndarray, max_replicas: int, boundary_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Assign vectors to posting lists, returning parallel arrays of row indices and list ids.

    Each vector is assigned to its nearest centroid and replicated to others within
    ``boundary_ratio`` times that distance. A candidate is skipped if it is closer to an already
    selected centroid than to the vector, because a query would probe both lists.
    """
    candidates, distances = find_nearest_centroids(vectors, centroids, 2 * max_replicas)
    selected = distances <= boundary_ratio * distances[:, :1]
    for rank in range(1, candidates.shape[1]):
        selected[:, rank] &= selected[:, :rank].sum(axis=1) < max_replicas
        candidate_centroids = centroids[candidates[:, rank]]
        for prev_rank in range(rank):
            centroid_distances = 1 - np.einsum(
                "ij,ij->i", candidate_centroids, centroids[candidates[:, prev_rank]]
            )
            selected[:, rank] &= ~(
                selected[:, prev_rank] & (centroid_distances < distances[:, rank])
            )
    return np.nonzero(selected)[0], candidates[selected]


@dataclass(frozen=True)
class CentroidGraph:
    """A graph linking each centroid to its nearest neighbours and to index offsets 1, 2, 4, etc."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build a strongly connected graph over ``centroids``."""
        n = len(centroids)
        skip_links = (np.arange(n)[:, None] + 2 ** np.arange(n.bit_length())) % n
        neighbours, _ = find_nearest_centroids(centroids, centroids, GRAPH_DEGREE + 1)
        return cls(centroids, np.hstack([neighbours, skip_links]).astype(np.int32))

    def lists_for(self, query: np.ndarray, ratio: float, min_lists: int) -> np.ndarray:
        """Find the posting lists to probe for ``query`` using beam search.

        Returns the nearest ``min_lists`` lists, and all within ``ratio`` times the minimum distance.
        """
        visited = self.links[0, -len(self.centroids).bit_length() :]
        visited = np.unique(visited)
        distances = _cosine_distances(self.centroids[visited], query)
        expanded = np.zeros(len(visited), bool)
        while (
            frontier := ~expanded
            & _within_distance_ratio(distances, ratio, max(min_lists, BEAM_WIDTH))
        ).any():
            reached = np.zeros(len(self.centroids), bool)
            reached[self.links[visited[frontier]]] = True
            reached[visited] = False
            new_nodes = np.flatnonzero(reached)
            visited = np.concatenate([visited, new_nodes])
            distances = np.concatenate(
                [distances, _cosine_distances(self.centroids[new_nodes], query)]
            )
            expanded = np.concatenate(
                [expanded | frontier, np.zeros(len(new_nodes), bool)]
            )
        return visited[_within_distance_ratio(distances, ratio, min_lists)]


def _within_distance_ratio(
    distances: np.ndarray, ratio: float, min_count: int
) -> np.ndarray:
    kth = min(min_count, len(distances)) - 1
    return distances <= max(ratio * distances.min(), np.partition(distances, kth)[kth])


def _cosine_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(1 - left @ right, _MIN_DISTANCE)


def _bisect_clusters(vectors: np.ndarray, n_clusters: int) -> Iterator[np.ndarray]:
    if n_clusters == 1:
        yield vectors
        return
    split_index = len(vectors) * (n_clusters // 2) // n_clusters
    for _ in range(_SPLIT_PASSES):
        direction = vectors[split_index:].mean(axis=0) - vectors[:split_index].mean(
            axis=0
        )
        vectors = vectors[np.argpartition(vectors @ direction, split_index)]
    yield from _bisect_clusters(vectors[:split_index], n_clusters // 2)
    yield from _bisect_clusters(vectors[split_index:], n_clusters - n_clusters // 2)


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
