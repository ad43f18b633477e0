"""Hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014) for inner product search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np

ITERATIONS = 8

# A node's search priority is the score of its centroid plus this many standard deviations of its members' scores.
SPREAD_WEIGHT = 2.0


@dataclass(frozen=True)
class KMeansTree:
    """Stores each node's centroid, its members' standard deviation per dimension, and its children. Node 0 is the root."""

    centres: np.ndarray
    spread: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, vectors: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> KMeansTree:
        """Split nodes with k-means until each leaf has at most ``leaf_size`` vectors or only identical ones."""
        rng = np.random.default_rng(seed)
        nodes = [np.arange(len(vectors))]
        children = []
        centroids = []
        std_devs = []
        for indices in nodes:
            members = vectors[indices]
            centroids.append(members.mean(axis=0))
            std_devs.append(np.sqrt(members.var(axis=0).mean()))
            num_half_full_leaves = ceil(2 * len(indices) / leaf_size)
            clusters = (
                _k_means(members, min(branching, num_half_full_leaves), rng)
                if len(indices) > leaf_size
                else []
            )
            children.append(range(len(nodes), len(nodes) + len(clusters)))
            nodes += [indices[cluster] for cluster in clusters]
        return cls(np.array(centroids), np.array(std_devs), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if children := self.children[node]:
                nearest = _nearest(
                    vectors[indices], self.centres[children.start : children.stop]
                )
                stack += [
                    (children[child], indices[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_leaves_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the highest-priority node in the queue."""
        spread_scale = SPREAD_WEIGHT * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                span = slice(children.start, children.stop)
                priorities = (
                    self.centres[span] @ query + spread_scale * self.spread[span]
                )
                for entry in zip((-priorities).tolist(), children):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _k_means(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the member indices of each cluster, or an empty list if fewer than two clusters are found."""
    _, distinct_indices = np.unique(
        (vectors * rng.normal(size=vectors.shape[1])).sum(axis=1), return_index=True
    )
    centroids = vectors[rng.permutation(distinct_indices)[:num_clusters]]
    for _ in range(ITERATIONS):
        nearest = _nearest(vectors, centroids)
        groups = [np.flatnonzero(nearest == cluster) for cluster in np.unique(nearest)]
        centroids = np.array([vectors[group].mean(axis=0) for group in groups])
    return groups if len(groups) > 1 else []


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)
