"""A forest of random-projection trees, searched with a shared priority queue."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class ProjectionForest:
    """A forest of complete binary trees: node 1 is the root, and node n has children 2n and 2n + 1.

    Leaf ids are consecutive across the whole forest, in tree order.
    """

    normals: np.ndarray
    offsets: np.ndarray
    sample_counts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int = 0) -> Self:
        """Recursively split the sample at the median along the line between two random points."""
        rng = np.random.default_rng(seed)
        n_leaves = 2**depth
        normals = np.zeros((trees, n_leaves, sample.shape[1]))
        offsets = np.zeros((trees, n_leaves))
        sample_counts = []
        for tree in range(trees):
            points_by_node = {1: sample}
            for node in range(1, n_leaves):
                points = points_by_node.pop(node)
                normals[tree, node] = _random_direction(points, rng)
                projections = points @ normals[tree, node]
                offsets[tree, node] = np.median(projections) if len(points) else 0.0
                is_above = projections > offsets[tree, node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    points[~is_above],
                    points[is_above],
                )
            sample_counts += [
                len(points_by_node[n_leaves + leaf]) for leaf in range(n_leaves)
            ]
        return cls(normals, offsets, np.array(sample_counts))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree."""
        n_trees, n_leaves = self.offsets.shape
        leaves = np.empty((len(vectors), n_trees), np.int32)
        for tree in range(n_trees):
            nodes = np.ones(len(vectors), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                projections = np.einsum("ij,ij->i", vectors, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.offsets[tree, nodes])
            leaves[:, tree] = (tree - 1) * n_leaves + nodes
        return leaves

    def search_order(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, ordered by total squared distance to the hyperplanes crossed."""
        n_trees, n_leaves = self.offsets.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = float(
                    self.normals[tree, node] @ query - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node

    def probe(self, query: np.ndarray, leaf_budget: int, min_rows: int) -> list[int]:
        """Return the first `leaf_budget` leaves, plus any needed to guarantee `min_rows` rows."""
        n_trees, n_leaves = self.offsets.shape
        leaves, rows_per_tree = [], [0] * n_trees
        for leaf in self.search_order(query):
            leaves.append(leaf)
            rows_per_tree[leaf // n_leaves] += int(self.sample_counts[leaf])
            if len(leaves) >= leaf_budget and max(rows_per_tree) >= min_rows:
                break
        return leaves


def _random_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the unit vector between two random points, or a random one if they coincide."""
    direction = np.zeros(points.shape[1])
    if len(points):
        direction = np.subtract(*points[rng.integers(len(points), size=2)])
    if not 0 < np.linalg.norm(direction) < np.inf:
        direction = rng.normal(size=points.shape[1])
    return direction / np.linalg.norm(direction)
