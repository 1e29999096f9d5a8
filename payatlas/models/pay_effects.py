"""Partial effects of each skill, title, city, level, industry and work mode on salary.

A skill's mean salary is confounded by the jobs that require it. A ridge regression of log salary
on all terms jointly controls for this. Only the coefficients are collected to the driver.
"""

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.functions.literals import create_single_row_df
from payatlas.operators.staging import distinct_skills
from payatlas.schemas import PROFILE_COLUMNS
from payatlas.storage import materialize

_FIELDS = ("job_title", *PROFILE_COLUMNS)
_MAX_ITERATIONS = 5000


def pay_effects(
    raw: DataFrame, min_postings: int = 5, penalty: float = 1.0
) -> DataFrame:
    """Estimate the `effect` on log salary and the `premium_pct` of each `field` and `value`.

    The effects minimise the sum of squared residuals plus an L2 term weighted by `penalty`. Uses
    only rows with a city and a positive salary, and terms with at least `min_postings` postings.
    """
    field_terms = F.array_compact(
        F.array(*(F.concat(F.lit(f"{name}="), name) for name in _FIELDS))
    )
    skill_terms = F.transform(
        distinct_skills(), lambda skill: F.concat(F.lit("skill="), skill)
    )
    valid_postings = raw.filter(F.col("city").isNotNull() & (F.col("salary_lpa") > 0))
    training_df = materialize(
        valid_postings.select(
            F.concat(field_terms, skill_terms).alias("terms"),
            F.ln("salary_lpa").alias("label"),
        )
    )
    term_counts = (
        training_df.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    term_counts = materialize(term_counts.filter(F.col("count") >= min_postings))
    terms = sorted(term_counts.select("term").toArrow()["term"].to_pylist())
    effects = pa.array(
        _fit_ridge(training_df, terms, penalty) if terms else [], pa.float64()
    )
    coefficients = pa.table({"term": pa.array(terms, pa.string()), "effect": effects})
    field, value = (F.split("term", "=", 2)[i] for i in (0, 1))
    return term_counts.join(
        raw.sparkSession.createDataFrame(coefficients), "term"
    ).select(
        field.alias("field"),
        value.alias("value"),
        F.col("count").alias("postings"),
        "effect",
        (100 * F.expm1("effect")).alias("premium_pct"),
    )


def _fit_ridge(df: DataFrame, terms: list[str], penalty: float) -> list[float]:
    row_count, mean, stddev = df.agg(
        F.count("*"), F.avg("label"), F.stddev_pop("label")
    ).first()
    if stddev < 1e-12:
        return [0.0] * len(terms)
    # MLlib ignores constant features. An all-zero row prevents that and has no other effect.
    zero_row = create_single_row_df(
        df.sparkSession, "terms array<string>, label double", terms=[], label=0.0
    )
    centred = df.withColumn("label", F.col("label") - mean).union(zero_row)
    encoder = CountVectorizerModel.from_vocabulary(
        terms, "terms", "features", binary=True
    )
    estimator = LinearRegression(
        solver="l-bfgs",
        fitIntercept=False,
        standardization=False,
        # MLlib averages the loss and divides the penalty by the label's standard deviation.
        regParam=penalty * stddev / (row_count + 1),
        tol=1e-14,
        maxIter=_MAX_ITERATIONS,
    )
    return estimator.fit(encoder.transform(centred)).coefficients.toArray().tolist()
