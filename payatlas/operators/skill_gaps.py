"""Skill-gap analysis: core, niche and highest-paying skills per job title and filter set."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payatlas.functions.money import rounded_sort_key
from payatlas.operators.filters import join_filter_sets, aggregate_by_filter
from payatlas.operators.joins import join_skewed
from payatlas.operators.mentions import MENTION_MEASURES
from payatlas.operators.ranking import top_k
from payatlas.operators.tallies import mean_salary, sum_columns
from payatlas.storage import materialize

_ROLE_KEY = ["filter_id", "job_title"]
_SKILL_CATEGORIES = ("core", "niche", "premium")
_HOT_TITLE_MIN_POSTINGS = 10_000


@dataclass(frozen=True)
class RoleSkills:
    """Skill mentions per filter set and job title.

    Results are reported per title, so a filter set's title list is ignored. Sets with the same
    levels and modes are computed once, and `twins` maps the result back to each original set.
    """

    mentions: DataFrame
    postings: DataFrame
    twins: DataFrame

    @classmethod
    def of(
        cls, mention_aggregates: DataFrame, postings: DataFrame, filter_sets: DataFrame
    ) -> Self:
        """Build from mentions aggregated by title, level and mode, and their source postings."""
        criteria_window = Window.partitionBy(
            _sorted_distinct("levels"), _sorted_distinct("modes")
        )
        filter_mapping = filter_sets.select(
            F.col("filter_id").alias("twin_id"),
            F.min("filter_id").over(criteria_window).alias("filter_id"),
            F.lit(None).cast("array<string>").alias("titles"),
            "levels",
            "modes",
        )
        distinct_sets = filter_mapping.filter(F.col("twin_id") == F.col("filter_id"))
        matched = join_filter_sets(
            mention_aggregates.dropna(subset="job_title"), distinct_sets
        )
        return cls(
            matched.groupBy(*_ROLE_KEY, "skill").agg(*sum_columns(*MENTION_MEASURES)),
            aggregate_by_filter(postings, distinct_sets, "job_title").select(
                *_ROLE_KEY, "postings"
            ),
            filter_mapping.select("filter_id", "twin_id"),
        )

    def materialized(self) -> Self:
        """Return a copy with the counts materialized, for reuse across several skill lists."""
        return replace(
            self,
            mentions=materialize(self.mentions),
            postings=materialize(self.postings),
        )

    def frequency(self) -> DataFrame:
        """Return each skill's mentions per 100 postings of a title. Can exceed 100 with duplicates."""
        # Common titles skew the join because they have a row for most skills.
        is_hot_key = F.col("postings") >= _HOT_TITLE_MIN_POSTINGS
        joined = join_skewed(self.mentions, self.postings, _ROLE_KEY, is_hot_key)
        df = joined.withColumn("frequency", _frequency())
        return self._for_every_filter(df, "skill", "mentions", "postings", "frequency")

    def core(self, k: int = 10) -> DataFrame:
        """Return the `k` most mentioned skills for each title."""
        df = self._with_frequency(
            top_k(self.mentions, _ROLE_KEY, [F.desc("mentions"), "skill"], k)
        )
        return self._for_every_filter(df, "rank", "skill", "mentions", "frequency")

    def niche(self, k: int = 10) -> DataFrame:
        """Return the rarest skills with multiple mentions, ranking all skills if none qualify."""
        rarest = _top_k_with_fallback(
            self.mentions, F.col("mentions") > 1, 1, ["mentions", "skill"], k
        )
        df = self._with_frequency(rarest)
        return self._for_every_filter(df, "rank", "skill", "mentions", "frequency")

    def premium(
        self, k: int = 10, min_mentions: int = 3, min_skills: int = 5
    ) -> DataFrame:
        """Return the highest-paying skills with at least `min_mentions` mentions.

        Falls back to ranking all of a title's skills if fewer than `min_skills` qualify.
        """
        salaries = self.mentions.withColumn("avg_salary", mean_salary("mentions"))
        order_by = [rounded_sort_key(F.col("avg_salary")).desc(), "skill"]
        df = _top_k_with_fallback(
            salaries, F.col("mentions") >= min_mentions, min_skills, order_by, k
        )
        return self._for_every_filter(df, "rank", "skill", "mentions", "avg_salary")

    def report(self) -> DataFrame:
        """Union the core, niche and premium lists, labelled by `list_name`."""
        roles = self.materialized()
        core, niche, premium = (
            df.select(F.lit(name).alias("list_name"), "*")
            for name, df in zip(
                _SKILL_CATEGORIES, (roles.core(), roles.niche(), roles.premium())
            )
        )
        return core.unionByName(niche).unionByName(premium, allowMissingColumns=True)

    def _with_frequency(self, df: DataFrame) -> DataFrame:
        return df.join(self.postings, _ROLE_KEY).withColumn("frequency", _frequency())

    def _for_every_filter(self, df: DataFrame, *columns: str) -> DataFrame:
        expanded = df.join(self.twins, "filter_id")
        return expanded.select(
            F.col("twin_id").alias("filter_id"), "job_title", *columns
        )


def _frequency() -> Column:
    return 100.0 * F.col("mentions") / F.col("postings")


def _sorted_distinct(column: str) -> Column:
    return F.sort_array(F.array_distinct(F.coalesce(column, F.array())))


def _top_k_with_fallback(
    df: DataFrame,
    is_preferred: Column,
    min_preferred: int,
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return each role's top `k` preferred rows, ranking all if fewer than `min_preferred` qualify.

    The top preferred and non-preferred rows are sufficient for either case, so no window has to
    process all skills of a title.
    """
    flagged = df.withColumn("_preferred", is_preferred)
    candidates = top_k(
        flagged, [*_ROLE_KEY, "_preferred"], order_by, max(k, min_preferred)
    )
    use_fallback = (
        F.count_if("_preferred").over(Window.partitionBy(*_ROLE_KEY)) < min_preferred
    )
    eligible = candidates.withColumn(
        "_eligible", F.col("_preferred") | use_fallback
    ).filter("_eligible")
    return top_k(eligible, _ROLE_KEY, order_by, k)
