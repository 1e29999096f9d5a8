"""Distances between standardized points and cluster centres."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.functions.literals import typed_literal
from payatlas.models.scaling import Scaler


def score_columns(scaler: Scaler) -> list[str]:
    """Return the z-score column names, one per feature."""
    return [f"_score_{axis}" for axis in range(len(scaler.features))]


def cross_join_centres(
    points: DataFrame, centre_sets: Sequence[np.ndarray]
) -> DataFrame:
    """Cross join points with a small number of centre sets (`_centres`), indexed by `trial`."""
    flattened = typed_literal(
        [centres.ravel().tolist() for centres in centre_sets], "array<array<double>>"
    )
    return points.select("*", F.posexplode(flattened).alias("trial", "_centres"))


def assign_nearest_centre(points: DataFrame, scaler: Scaler, k: int) -> DataFrame:
    """Assign each row to the nearest of up to `k` centres in its flattened `_centres` array.

    The distance expressions are unrolled because higher-order array functions lack codegen.
    """
    columns = score_columns(scaler)

    def squared_distance_sql(centre_idx: int) -> str:
        indexed_columns = enumerate(columns, start=centre_idx * len(columns))
        diffs = (
            f"({column} - get(_centres, {offset}))"
            for offset, column in indexed_columns
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = f"array({', '.join(map(squared_distance_sql, range(k)))}) AS _distances"
    return points.selectExpr("*", distances).selectExpr(
        "*",
        "array_min(_distances) AS squared_distance",
        "int(array_position(_distances, array_min(_distances))) - 1 AS cluster_id",
    )
