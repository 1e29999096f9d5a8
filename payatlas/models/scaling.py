"""Z-score scaling with the population stddev. Spark's `StandardScaler` uses the sample stddev."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payatlas.functions.money import difference


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and standard deviation, over the `size` rows with no missing features."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    size: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Compute the feature statistics in a single pass."""
        stats = F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
        row_count, means, stddevs = (
            df.dropna(subset=features).agg(F.count("*"), *stats).first()
        )
        return cls(tuple(features), tuple(means), tuple(stddevs), row_count)

    def scores(self) -> list[Column]:
        """Return a z-score expression for each feature. Constant features scale to 0."""
        return [
            difference(F.col(feature), mean or 0.0) / (stddev or 1.0)
            for feature, mean, stddev in zip(self.features, self.means, self.deviations)
        ]

    def transform(self, df: DataFrame, output_columns: Sequence[str]) -> DataFrame:
        """Drop rows with missing features and add the z-scores as `output_columns`."""
        return df.dropna(subset=self.features).withColumns(
            dict(zip(output_columns, self.scores()))
        )

    def unscale(self, points: np.ndarray) -> np.ndarray:
        """Convert standardized points back to the original feature units."""
        return points * self.deviations + self.means
