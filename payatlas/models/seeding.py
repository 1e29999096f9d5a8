"""Greedy k-means++ initialization over the full dataset, with one pass per centre.

Each centre is sampled with probability proportional to its squared distance from the nearest
existing centre. Taking the point with the smallest exponential sampling key at that rate gives
exactly this distribution, so sampling is a plain aggregation. The keys are derived from hashes of
the features and do not depend on partitioning.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.models.centres import (
    assign_nearest_centre,
    score_columns,
    cross_join_centres,
)
from payatlas.models.scaling import Scaler
from payatlas.storage import materialize

_CANDIDATES_PER_CENTRE = 4


def seed_centres(
    df: DataFrame, scaler: Scaler, k: int, restarts: int, seed: int
) -> list[np.ndarray]:
    """Select `k` distinct standardized points per restart, or all points if there are fewer.

    Any prefix of a restart's centres is a valid initialization for that smaller number of clusters.
    """
    point_counts = df.groupBy(*scaler.features).count()
    points = materialize(scaler.transform(point_counts, score_columns(scaler)))
    centre_sets = [np.empty((0, len(scaler.features)))] * restarts
    trials = centre_sets
    while scaler.size:
        costs, candidates = _compute_costs_and_candidates(
            points, scaler, trials, k, seed
        )
        trial_ids_by_restart = np.arange(len(trials)).reshape(restarts, -1)
        best_ids = [
            min(trial_ids, key=costs.__getitem__) for trial_ids in trial_ids_by_restart
        ]
        centre_sets = [trials[i] for i in best_ids]
        if len(centre_sets[0]) == k or None in candidates[best_ids[0]]:
            break
        trials = [
            np.vstack([trials[i], point]) for i in best_ids for point in candidates[i]
        ]
    return centre_sets


def _compute_costs_and_candidates(
    points: DataFrame, scaler: Scaler, trials: list[np.ndarray], k: int, seed: int
) -> tuple[list[float], list[list]]:
    """Return each trial's mean squared distance and the candidates for its next centre.

    Candidates are aggregated one coordinate at a time. An array in the aggregation buffer would
    force a sort-based aggregate over a copy of all points for every trial.
    """
    features_sql = ", ".join(f"`{feature}`" for feature in scaler.features)
    key_columns = [f"_wait_{i}" for i in range(_CANDIDATES_PER_CENTRE)]

    def sampling_key_sql(candidate_idx: int) -> str:
        hashed = (
            f"xxhash64({seed}, {candidate_idx}, trial, size(_centres), {features_sql})"
        )
        uniform = f"(pmod({hashed}, {2**52}) + 1) / {2**52}"
        return f"try_divide(-ln({uniform}), rate) AS {key_columns[candidate_idx]}"

    def candidate_sql(key_column: str) -> str:
        point = ", ".join(
            f"min_by({column}, {key_column})" for column in score_columns(scaler)
        )
        return f"if(count({key_column}) > 0, array({point}), NULL)"

    assigned = assign_nearest_centre(cross_join_centres(points, trials), scaler, k)
    weighted = assigned.withColumn(
        "rate", F.expr("count * coalesce(squared_distance, 1)")
    )
    keyed = weighted.selectExpr(
        "*", *map(sampling_key_sql, range(_CANDIDATES_PER_CENTRE))
    )
    candidates = F.expr(f"array({', '.join(map(candidate_sql, key_columns))})")
    results = sorted(keyed.groupBy("trial").agg(F.sum("rate"), candidates).collect())
    return [round(row[1] / scaler.size, 9) for row in results], [
        row[2] for row in results
    ]
