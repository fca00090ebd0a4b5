"""Hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014) for maximum inner product search."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

_LLOYD_ITERATIONS = 10
_MAX_DEPTH = 32


@dataclass(frozen=True)
class Branch:
    """An internal node. Each child is either another branch or a leaf id."""

    centres: np.ndarray
    # Expected gap between each child's highest vector score and its centroid score, for a unit-length query.
    margins: np.ndarray
    children: list[Branch | int]


@dataclass(frozen=True)
class KMeansTree:
    """Partitions the vector space into ``leaf_count`` leaves, numbered so that siblings are adjacent."""

    root: Branch | int
    leaf_count: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_rows: int, seed: int
    ) -> KMeansTree:
        """Recursively split ``sample`` with k-means until a node has at most ``leaf_rows`` rows or all are identical."""
        rng = np.random.default_rng(seed)
        leaf_ids = count()

        def build_subtree(indices: np.ndarray, depth: int) -> Branch | int:
            if len(indices) <= leaf_rows or depth == _MAX_DEPTH:
                return next(leaf_ids)
            clusters = _k_means(
                sample[indices],
                min(branching, math.ceil(len(indices) / leaf_rows)),
                rng,
            )
            if len(clusters) == 1:
                return next(leaf_ids)
            centroids = np.array(
                [sample[indices[cluster]].mean(axis=0) for cluster in clusters]
            )
            margins = np.array(
                [_expected_maximum(sample[indices[cluster]]) for cluster in clusters]
            )
            return Branch(
                centroids,
                margins,
                [build_subtree(indices[cluster], depth + 1) for cluster in clusters],
            )

        return cls(build_subtree(np.arange(len(sample)), 0), next(leaf_ids))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at each level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, Branch):
                nearest = _nearest_centroid(vectors[indices], node.centres)
                stack += [
                    (node.children[child], indices[nearest == child])
                    for child in np.unique(nearest)
                ]
            else:
                leaves[indices] = node
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, keeping unexplored nodes in a priority queue."""
        unit_query = query / np.linalg.norm(query)
        tie_breaker = count()
        queue = [(0.0, next(tie_breaker), self.root)]
        while queue:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, Branch):
                for priority, child in zip(
                    (node.centres @ unit_query + node.margins).tolist(), node.children
                ):
                    heapq.heappush(queue, (-priority, next(tie_breaker), child))
            else:
                yield node


def _k_means(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm with k-means++ seeding and return the point indices of up to ``max_clusters`` clusters."""
    sq_norms = np.einsum("ij,ij->i", points, points)
    seeds = [rng.integers(len(points))]
    distances = np.inf
    while len(seeds) < max_clusters:
        distances = np.minimum(
            distances,
            (sq_norms - 2 * (points @ points[seeds[-1]]) + sq_norms[seeds[-1]]).clip(0),
        )
        if not distances.any():
            break
        seeds.append(rng.choice(len(points), p=distances / distances.sum()))
    centroids = points[seeds]
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _nearest_centroid(points, centroids)
        cluster_masks = np.unique(nearest)[:, None] == nearest
        centroids = cluster_masks @ points / cluster_masks.sum(axis=1, keepdims=True)
    return [np.flatnonzero(mask) for mask in cluster_masks]


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(
        points @ centroids.T - np.einsum("ij,ij->i", centroids, centroids) / 2, axis=1
    )


def _expected_maximum(points: np.ndarray) -> float:
    """Estimate how far the maximum of n normal scores exceeds their mean: about sqrt(2 ln n) standard deviations."""
    return math.sqrt(2 * math.log(len(points)) * points.var(axis=0).mean())
