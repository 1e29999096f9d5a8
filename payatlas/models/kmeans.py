"""k-means on z-scores, with all restarts and values of k sharing each pass over the data.

MLlib's `KMeans` supports neither restarts nor custom initial centres, and ten separate fits would
scan the data ten times as often. Here a single aggregation evaluates any number of centre sets.
Only centres are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.functions.literals import typed_literal
from payatlas.models.centres import (
    assign_nearest_centre,
    score_columns,
    cross_join_centres,
)
from payatlas.models.scaling import Scaler
from payatlas.models.seeding import seed_centres

MAX_ITERATIONS = 300
# A centre shift below this is only floating-point summation error: no row changed cluster.
CONVERGENCE_TOLERANCE = 1e-12


class TooFewPointsError(ValueError):
    """Raised when there are fewer distinct rows with all features than requested clusters."""


@dataclass(frozen=True)
class Clustering:
    """Result of assigning rows to `centres`: cluster means, sizes and total squared distance.

    Coordinates are z-scores. The mean of an empty cluster is its centre.
    """

    scaler: Scaler
    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float

    @property
    def drift(self) -> float:
        """The maximum shift of any centre along any axis in the next iteration."""
        return np.abs(self.means - self.centres).max()

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the nearest `cluster_id` and its `squared_distance`; null if a feature is missing."""
        z_scores = dict(zip(score_names(self.scaler), self.scaler.scores()))
        centres = typed_literal(self.centres.ravel().tolist(), "array<double>")
        scaled = rows.withColumns({**z_scores, "_centres": centres})
        assigned = assign_nearest_centre(scaled, self.scaler, len(self.centres))
        return assigned.select(*rows.columns, "cluster_id", "squared_distance")


def fit_kmeans(
    rows: DataFrame, features: Sequence[str], k: int, **options: float
) -> Clustering:
    """Fit `k` clusters, or raise `TooFewPointsError`. See `sweep_kmeans` for `options`."""
    clusterings = sweep_kmeans(rows, features, [k], **options)
    if not clusterings:
        raise TooFewPointsError(
            f"Forming {k} clusters needs at least {k} distinct rows with {', '.join(features)}."
        )
    return clusterings[k]


def sweep_kmeans(
    rows: DataFrame,
    features: Sequence[str],
    cluster_counts: Sequence[int],
    seed: int = 42,
    restarts: int = 10,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> dict[int, Clustering]:
    """Return the best of `restarts` fits for each k, skipping any k with too few distinct rows.

    Clusters are numbered in descending order of their centres. `rows` is scanned several times,
    so pass a stored or materialized table.
    """
    trials = fit_restarts(rows, features, cluster_counts, seed, restarts, tolerance)
    trials.sort(
        key=lambda trial: (
            not trial.sizes.all(),
            round(trial.cost / trial.scaler.size, 9),
        )
    )
    best_by_k = {len(trial.centres): trial for trial in reversed(trials)}
    return {
        k: _renumber_clusters(best_by_k[k]) for k in cluster_counts if k in best_by_k
    }


def fit_restarts(
    rows: DataFrame,
    features: Sequence[str],
    cluster_counts: Sequence[int],
    seed: int = 42,
    restarts: int = 10,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> list[Clustering]:
    """Fit every restart for each feasible k, initializing and iterating on the full dataset."""
    scaler = Scaler.fit(rows, features)
    seed_sets = seed_centres(rows, scaler, max(cluster_counts), restarts, seed)
    centre_sets = [
        centres[:k]
        for k in cluster_counts
        for centres in seed_sets
        if k <= len(centres)
    ]
    points = _standardize_points(rows, scaler)
    return (
        _iterate_until_converged(
            points, _evaluate_centres(points, scaler, centre_sets), tolerance
        )
        if centre_sets
        else []
    )


def refine_centres(
    rows: DataFrame,
    features: Sequence[str],
    centres: np.ndarray,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> Clustering:
    """Run Lloyd's algorithm from the initial `centres`, given as z-scores.

    Ties go to the first centre, and the centre of an empty cluster is left unchanged.
    """
    scaler = Scaler.fit(rows, features)
    points = _standardize_points(rows, scaler)
    return _iterate_until_converged(
        points, _evaluate_centres(points, scaler, [centres]), tolerance
    )[0]


def _iterate_until_converged(
    points: DataFrame, clusterings: list[Clustering], tolerance: float
) -> list[Clustering]:
    """Update centres to their cluster means until none shifts by more than `tolerance`."""
    states = dict(enumerate(clusterings))
    points.persist()
    try:
        for _ in range(1, MAX_ITERATIONS):
            unconverged = {
                i: state.means for i, state in states.items() if state.drift > tolerance
            }
            if not unconverged:
                break
            updated = _evaluate_centres(
                points, clusterings[0].scaler, list(unconverged.values())
            )
            states.update(zip(unconverged, updated))
    finally:
        points.unpersist()
    return list(states.values())


def _evaluate_centres(
    points: DataFrame, scaler: Scaler, centre_sets: list[np.ndarray]
) -> list[Clustering]:
    """Assign points and compute cluster statistics for every centre set in a single pass."""
    means_sql = ", ".join(f"avg({column})" for column in points.columns)
    stats_expr = F.expr(f"struct(array({means_sql}), count(*), sum(squared_distance))")
    assigned = assign_nearest_centre(
        cross_join_centres(points, centre_sets), scaler, max(map(len, centre_sets))
    )

    means = [centres.copy() for centres in centre_sets]
    sizes = [np.zeros(len(centres), dtype=np.int64) for centres in centre_sets]
    costs = [np.zeros(len(centres)) for centres in centre_sets]
    for trial, cluster, stats in (
        assigned.groupBy("trial", "cluster_id").agg(stats_expr).collect()
    ):
        means[trial][cluster], sizes[trial][cluster], costs[trial][cluster] = stats
    results = zip(centre_sets, means, sizes, map(math.fsum, costs))
    return [Clustering(scaler, *result) for result in results]


def _renumber_clusters(clustering: Clustering) -> Clustering:
    order = np.lexsort(-clustering.means.round(9).T[::-1])
    reordered = (
        clustering.centres[order],
        clustering.means[order],
        clustering.sizes[order],
    )
    return Clustering(clustering.scaler, *reordered, clustering.cost)


def _standardize_points(rows: DataFrame, scaler: Scaler) -> DataFrame:
    columns = score_names(scaler)
    return scaler.transform(rows, columns).select(*columns)


def score_names(scaler: Scaler) -> list[str]:
    return [f"_score_{axis}" for axis in range(len(scaler.features))]
