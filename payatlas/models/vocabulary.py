"""Categorical encoders for the cities, levels, industries and work modes seen in training."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.functions.literals import typed_literal
from payatlas.operators.tallies import pooled_mean_salary
from payatlas.schemas import PROFILE_COLUMNS


@dataclass(frozen=True)
class Vocabulary:
    """Known values of each `PROFILE_COLUMNS` field. One-hot indices follow that order, from 0."""

    values: dict[str, list[str]]

    @classmethod
    def learn(cls, postings: DataFrame) -> Self:
        """Collect the distinct non-null values of each field, in code point order."""
        field_values = (
            postings.unpivot([], list(PROFILE_COLUMNS), "field", "value")
            .dropna()
            .distinct()
        )
        rows = sorted(field_values.collect())
        return cls(
            {
                field: [row.value for row in rows if row.field == field]
                for field in PROFILE_COLUMNS
            }
        )

    @property
    def size(self) -> int:
        """The number of one-hot features."""
        return sum(map(len, self.values.values()))

    def active_features(self) -> Column:
        """Return a row's one-hot indices in ascending order, skipping null and unseen values."""
        indices, offset = [], 0
        for field, values in self.values.items():
            indices.append(_value_index(field, values) + offset)
            offset += len(values)
        return F.array_compact(F.array(indices))


@dataclass(frozen=True)
class PayRanking:
    """Ordinal encoding of each field by ascending mean salary, with None at the overall mean.

    The rank carries the same information as a one-hot encoding. A one-hot split isolates a single
    value, so a tree would need one level per city, whereas a rank split can halve the values. Null
    and unseen values take the rank of None, which groups them with average-salary values.
    """

    values: dict[str, list[str | None]]

    @classmethod
    def learn(cls, aggregates: DataFrame) -> Self:
        """Rank values by mean salary from per-profile aggregates, breaking ties by code point."""
        field_values = aggregates.unpivot(
            ["postings", "salary_units"], list(PROFILE_COLUMNS), "field", "value"
        )
        rollup_rows = (
            field_values.rollup("field", "value")
            .agg(pooled_mean_salary(), F.grouping_id())
            .collect()
        )
        ranked = sorted(
            (salary, value is None, value, field)
            for field, value, salary, grouping_id in rollup_rows
            if grouping_id == 1 or value is not None
        )
        return cls(
            {
                field: [row[2] for row in ranked if row[3] == field]
                for field in PROFILE_COLUMNS
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a ranking written by `save`."""
        return cls(dict(spark.read.parquet(path).collect()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ranking to Parquet, one row per field."""
        fields = F.explode(typed_literal(self.values, "map<string, array<string>>"))
        spark.range(1, numPartitions=1).select(fields).write.parquet(path, "overwrite")

    def encode(self, df: DataFrame) -> DataFrame:
        """Assemble the four ranks into a `features` vector column."""
        ranks = {f"_{field}_rank": self._rank(field) for field in PROFILE_COLUMNS}
        assembler = VectorAssembler(inputCols=list(ranks), outputCol="features")
        return assembler.transform(df.withColumns(ranks)).drop(*ranks)

    def _rank(self, field: str) -> Column:
        values = self.values[field]
        return F.coalesce(_value_index(field, values), F.lit(values.index(None))).cast(
            "double"
        )


def encode_requests(requests: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each request's active one-hot indices and the total feature count."""
    return requests.select(
        "request_id",
        F.lit(vocabulary.size).alias("feature_count"),
        vocabulary.active_features().alias("active_features"),
    )


def _value_index(field: str, values: list[str | None]) -> Column:
    known_values = typed_literal(values, "array<string>")
    return F.nullifzero(F.array_position(known_values, F.col(field))).cast("int") - 1
