"""Overlapping Voronoi cells for unit vectors, fitted with spherical k-means."""

from dataclasses import dataclass
from math import ceil, sqrt
from typing import Self

import numpy as np

from payatlas.llm.vectors import normalize_rows

NO_CORE = -1
_MATMUL_BATCH_ROWS = 512
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VoronoiCells:
    """Cells around unit-norm `centres`, used to find pairs with cosine similarity >= `threshold`.

    A vector is assigned to its nearest cell and to any cell whose boundary is close enough that a
    match could lie across it. `border` sets that margin, in standard deviations of a pair's
    difference along any single direction.
    """

    centres: np.ndarray
    threshold: float
    border: float

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        k: int,
        iterations: int,
        threshold: float,
        border: float,
    ) -> Self:
        """Fit up to `k` cells to shuffled unit-norm `points`, using the first `k` as seeds.

        Near-duplicate seeds are dropped. Otherwise a large cluster of near-duplicates would get
        many centroids and be compared with itself in each of their cells.
        """
        centroids = _drop_near_duplicate_points(points[:k], threshold)
        for _ in range(iterations):
            assignments = [
                (block @ centroids.T).argmax(axis=1) for block in row_blocks(points)
            ]
            sums = np.zeros_like(centroids)
            np.add.at(sums, np.concatenate(assignments), points)
            non_empty = sums.any(axis=1)
            centroids[non_empty] = normalize_rows(sums[non_empty])
        return cls(centroids, threshold, border)

    def place(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit-norm point's cell membership mask and core index (or `NO_CORE`).

        A core is the region within half the threshold angle of a centroid, so every pair of vectors
        in it meets the threshold.
        """
        similarities = points @ self.centres.T
        nearest = similarities.argmax(axis=1)
        max_similarity = similarities.max(axis=1)
        centroid_distances = np.maximum(
            1 - self.centres[nearest] @ self.centres.T, _ROUNDING_TOLERANCE
        )
        # Each vector in a pair accounts for half the distance between their two cells.
        margins = self.border * np.sqrt(
            centroid_distances
            * max(1 - self.threshold, _ROUNDING_TOLERANCE)
            / points.shape[1]
        )
        in_core = max_similarity >= sqrt((1 + self.threshold) / 2) + _ROUNDING_TOLERANCE
        return similarities >= max_similarity[:, None] - margins, np.where(
            in_core, nearest, NO_CORE
        )


def row_blocks(rows: np.ndarray) -> list[np.ndarray]:
    """Split rows into blocks small enough to multiply by the full centroid matrix."""
    return np.array_split(rows, ceil(len(rows) / _MATMUL_BATCH_ROWS))


def _drop_near_duplicate_points(points: np.ndarray, threshold: float) -> np.ndarray:
    """Drop each point that is a near-duplicate of an earlier retained point."""
    keep_mask = np.ones(len(points), bool)
    for i, point in enumerate(points):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= points[i + 1 :] @ point < threshold
    return points[keep_mask]
