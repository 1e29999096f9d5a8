"""Batch city recommendations.

A request has a target salary, an industry, a work mode and an optional filter set. All fields but
the target form its *segment*. Salary, savings and openings are scored once per segment and city,
and cities are ranked once per segment and target, so each request only needs a lookup join.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payatlas.functions.labels import money_label
from payatlas.functions.money import round_half_up
from payatlas.functions.scores import (
    match_score,
    min_max_score,
    salary_fit,
    salary_score,
)
from payatlas.operators.costs import fill_cost_defaults, join_costs
from payatlas.operators.estimates import Scorer, deduplicate_requests
from payatlas.operators.filters import aggregate_by_filter
from payatlas.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    repartition_across_cores,
)
from payatlas.operators.ranking import top_k
from payatlas.schemas import PROFILE_COLUMNS, REMOTE
from payatlas.storage import materialize

# Default values for cities without a profile.
PROFILE_DEFAULTS = {"tier": "Tier 2", "archetype": "Budget Growth Zones"}

_SEGMENT_KEY = ("filter_id", "industry", "work_mode")
_REQUEST_KEY = (*_SEGMENT_KEY, "expected_salary")
_SCORE_COLUMNS = ("salary_score", "savings_score", "jobs_score", "match_score")
_METRIC_COLUMNS = (
    "jobs_count",
    "predicted_salary",
    "expenses",
    "expected_savings",
    *_SCORE_COLUMNS,
)


def segment_job_counts(postings: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Count openings per filter set, industry, work mode and candidate city, including zeros."""
    aggregates = aggregate_by_filter(
        postings, filter_sets, "industry", "work_mode", "city"
    )
    counts = materialize(
        aggregates.select(*_SEGMENT_KEY, "city", F.col("postings").alias("jobs_count"))
    )
    segments = counts.select(*_SEGMENT_KEY).dropna().distinct()
    cities = (
        counts.select("filter_id", _candidate_city().alias("city")).dropna().distinct()
    )
    grid = segments.join(cities, "filter_id")
    return grid.join(counts, [*_SEGMENT_KEY, "city"], "left").fillna({"jobs_count": 0})


@dataclass(frozen=True)
class CityRecommender:
    """Scores cities for requests. Build it once with `of` and reuse it across batches.

    `applied_id` identifies the filter set applied to a request. It is null (unfiltered) if the
    request's `filter_id` is null or unknown.
    """

    openings: DataFrame
    filter_sets: DataFrame
    costs: DataFrame
    scorer: Scorer

    @classmethod
    def of(
        cls,
        postings: DataFrame,
        filter_sets: DataFrame,
        costs: DataFrame,
        scorer: Scorer,
    ) -> Self:
        """Materialize posting counts per filter set and profile to avoid rescanning postings."""
        aggregates = aggregate_by_filter(
            postings, filter_sets, *PROFILE_COLUMNS, unfiltered=True
        )
        openings = aggregates.select(
            F.col("filter_id").alias("applied_id"), *PROFILE_COLUMNS, "postings"
        )
        return cls(materialize(openings), filter_sets, costs, scorer)

    def candidate_grid(self, requests: DataFrame) -> DataFrame:
        """Build the model input: one profile per segment, `target_city` and experience level.

        Cities and levels come from the postings that match the segment's filter set, or from all
        postings if it is unknown. Remote salaries are always predicted with the city `Remote`.
        """
        options = self.openings.groupBy("applied_id").agg(
            F.collect_set(_candidate_city()).alias("cities"),
            # Wrap the level in a struct so that collect_set keeps nulls.
            F.collect_set(F.struct("experience_level")).alias("levels"),
        )
        known_filters = self.filter_sets.select(
            "filter_id", F.col("filter_id").alias("applied_id")
        )
        segments = (
            requests.select(*_SEGMENT_KEY)
            .distinct()
            .join(known_filters, "filter_id", "left")
        )
        salary_city = F.when(F.col("work_mode") == REMOTE, REMOTE).otherwise(
            F.col("target_city")
        )
        return (
            repartition_across_cores(
                join_null_safe(segments, options, ["applied_id"]), *_SEGMENT_KEY
            )
            .withColumn("target_city", F.explode("cities"))
            .select("*", salary_city.alias("city"), F.inline(F.sort_array("levels")))
            .drop("cities", "levels")
        )

    def candidate_salaries(self, requests: DataFrame) -> DataFrame:
        """Predict the salary per segment and candidate city as the unweighted mean over levels."""
        return self._candidates(requests).drop("applied_id")

    def match_scores(self, requests: DataFrame) -> DataFrame:
        """Score every candidate city for every request."""
        deduplicated = repartition_across_cores(
            deduplicate_requests(requests, *_REQUEST_KEY), "request_id"
        )
        return self._score(deduplicated, requests).select(
            "request_id", "city", *_METRIC_COLUMNS
        )

    def recommend(
        self, requests: DataFrame, profiles: DataFrame | None = None, k: int = 3
    ) -> DataFrame:
        """Return the top `k` cities for each request, with their rank, metrics and scores.

        If city `profiles` are given, also add the tier, archetype, salary fit and verdict.
        """
        request_keys = requests.select(*_REQUEST_KEY).distinct()
        unique_requests = materialize(
            request_keys.withColumn("question", F.monotonically_increasing_id())
        )
        scored = self._score(
            repartition_across_cores(unique_requests, "question"), unique_requests
        )
        top_cities = top_k(scored, ["question"], [F.desc("match_score"), "city"], k)
        if profiles is None:
            recommendations = top_cities.select(
                *_REQUEST_KEY, "rank", "city", *_METRIC_COLUMNS
            )
        else:
            recommendations = _enrich_recommendations(top_cities, profiles)
        lookup = broadcast_if_small(recommendations)
        joined = join_null_safe(
            deduplicate_requests(requests, *_REQUEST_KEY), lookup, _REQUEST_KEY
        )
        return joined.drop(*_REQUEST_KEY)

    def _candidates(self, requests: DataFrame) -> DataFrame:
        # Round to nine decimals so that floating-point summation order does not break ties.
        avg_salary = round_half_up(F.avg("predicted_salary"), 9)
        return (
            self.scorer(self.candidate_grid(requests))
            .groupBy(*_SEGMENT_KEY, "applied_id", F.col("target_city").alias("city"))
            .agg(
                F.count("*").cast("int").alias("level_count"),
                avg_salary.alias("predicted_salary"),
            )
        )

    def _segment_scores(self, requests: DataFrame) -> DataFrame:
        """Compute the metrics per segment and city that do not depend on the target salary."""
        join_keys = ["applied_id", "industry", "work_mode", "city"]
        job_counts = (
            self.openings.dropna(subset=["industry", "work_mode"])
            .groupBy(*join_keys)
            .agg(F.sum("postings").alias("jobs_count"))
        )
        candidates = join_null_safe(
            self._candidates(requests), job_counts, join_keys, "left"
        )
        savings = round_half_up(F.col("predicted_salary") - F.col("expenses"), 9)
        segment_window = Window.partitionBy(*_SEGMENT_KEY)
        return (
            fill_cost_defaults(
                join_costs(candidates.fillna({"jobs_count": 0}), self.costs)
            )
            .withColumnRenamed("estimated_expenses_lpa", "expenses")
            .withColumn("expected_savings", savings)
            .withColumn(
                "savings_score",
                min_max_score(F.col("expected_savings"), segment_window),
            )
            .withColumn(
                "jobs_score", min_max_score(F.log1p("jobs_count"), segment_window)
            )
            .drop("applied_id", "level_count", "cost_of_living_index")
        )

    def _score(self, partitioned_requests: DataFrame, requests: DataFrame) -> DataFrame:
        candidates = broadcast_if_small(self._segment_scores(requests))
        pay_score = salary_score(F.col("predicted_salary"), F.col("expected_salary"))
        overall_score = match_score(
            pay_score, F.col("savings_score"), F.col("jobs_score"), F.col("work_mode")
        )
        return (
            join_null_safe(partitioned_requests, candidates, _SEGMENT_KEY)
            .withColumns({"salary_score": pay_score, "match_score": overall_score})
            .withColumns(
                {name: round_half_up(F.col(name), 6) for name in _SCORE_COLUMNS}
            )
        )


def _enrich_recommendations(
    recommendations: DataFrame, profiles: DataFrame
) -> DataFrame:
    city_attributes = profiles.select(
        "city", F.col("location_tier").alias("tier"), "archetype"
    )
    fit = salary_fit(F.col("predicted_salary"), F.col("expected_salary"))
    enriched = recommendations.join(city_attributes, "city", "left").fillna(
        PROFILE_DEFAULTS
    )
    return enriched.withColumn("salary_fit", fit).select(
        *_REQUEST_KEY,
        "rank",
        "city",
        "tier",
        "archetype",
        "numbeo_index",
        *_METRIC_COLUMNS,
        "salary_fit",
        _verdict_text().alias("verdict"),
    )


def _verdict_text() -> Column:
    amounts = map(
        money_label, map(F.col, ("predicted_salary", "expenses", "expected_savings"))
    )
    budget_text = F.format_string(
        "%s (%s): pay of %s less expenses of %s leaves savings of %s",
        "city",
        "archetype",
        *amounts,
    )
    fit_text = F.format_string(
        "; salary fit is '%s' for a target of %s, with %d %s openings.",
        "salary_fit",
        money_label(F.col("expected_salary")),
        "jobs_count",
        F.when(F.col("work_mode") == "Hybrid", "hybrid").otherwise("on-site"),
    )
    suffix = F.when(F.col("work_mode") == REMOTE, " when working remotely.").otherwise(
        fit_text
    )
    return F.concat(budget_text, suffix)


def _candidate_city() -> Column:
    """Return the posting's city, or null for `Remote`, which is not a physical location."""
    return F.nullif("city", F.lit(REMOTE))
