"""Skill mentions: each listed skill joined to every staged posting with the same `job_id`.

This is the library's only join of two large tables. It is many-to-many: an ID with t listed skills
and p postings produces t * p mentions. IDs use one of two join strategies, both exact:

* Non-hot IDs are joined before their skills are exploded, which shuffles one row per posting.
* Hot IDs are pre-aggregated on both sides, and the counts are multiplied in a salted join.

`skill_lists` is any table with `job_id` and `skills_required`, usually the raw postings.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.functions.money import to_units
from payatlas.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    repartition_across_cores,
)
from payatlas.operators.staging import (
    SKILL_TOKENS,
    explode_skills,
    explode_posting_skills,
)
from payatlas.operators.tallies import sum_columns

FACT_COLUMNS = (
    "skill",
    "salary_lpa",
    "city",
    "experience_level",
    "work_mode",
    "job_title",
)
MENTION_MEASURES = ("mentions", "salary_units")

# Approximate row count, across both sides of the join, at which an ID is considered hot.
_HOT_ID_MIN_ROWS = 200
_SALT_BUCKETS = 64


class _JoinInputs(NamedTuple):
    lists: DataFrame
    postings: DataFrame


def skill_facts(skill_lists: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per mention, with the posting's salary, city, level, mode and title."""
    non_hot, hot = _split_by_hot_ids(skill_lists, postings)
    facts = _join_skill_lists(non_hot)
    if hot:
        facts = facts.unionByName(_salted_join(explode_skills(hot.lists), hot.postings))
    return facts.select(*FACT_COLUMNS)


def skill_facts_by_row(raw: DataFrame) -> DataFrame:
    """Like `skill_facts`, but explode only each row's own skills, which avoids a shuffle."""
    return explode_posting_skills(raw).select(*FACT_COLUMNS)


def aggregate_mentions(
    skill_lists: DataFrame, postings: DataFrame, *keys: str
) -> DataFrame:
    """Sum `mentions` and `salary_units` by skill and the posting columns in `keys`."""
    measures = sum_columns(*MENTION_MEASURES)
    weighted = postings.withColumns(
        {"mentions": F.lit(1).cast("bigint"), "salary_units": to_units("salary_lpa")}
    )
    non_hot, hot = _split_by_hot_ids(
        skill_lists, weighted.select("job_id", *keys, *MENTION_MEASURES)
    )
    joined = _join_skill_lists(non_hot)
    if hot:
        skill_counts = explode_skills(hot.lists).groupBy("job_id", "skill").count()
        posting_totals = hot.postings.groupBy("job_id", *keys).agg(*measures)
        products = {name: F.col(name) * F.col("count") for name in MENTION_MEASURES}
        joined = joined.unionByName(
            _salted_join(skill_counts, posting_totals)
            .withColumns(products)
            .drop("count")
        )
    return joined.groupBy(*keys, "skill").agg(*measures)


def mentions_per_title(skill_lists: DataFrame, postings: DataFrame) -> DataFrame:
    """Count `mentions` per job title, omitting titles with none. Only list lengths are shuffled."""
    num_skills = F.array_size(F.expr(SKILL_TOKENS))
    skill_counts = (
        skill_lists.groupBy("job_id")
        .agg(F.sum(num_skills).alias("listed_skills"))
        .dropna()
    )
    posting_counts = (
        postings.dropna(subset="job_title").groupBy("job_id", "job_title").count()
    )
    mentions = F.sum(F.col("listed_skills") * F.col("count"))
    joined = posting_counts.hint("merge").join(skill_counts, "job_id")
    return joined.groupBy("job_title").agg(mentions.alias("mentions"))


def _split_by_hot_ids(
    skill_lists: DataFrame, postings: DataFrame
) -> tuple[_JoinInputs, _JoinInputs | None]:
    """Split both tables by ID into (non-hot, hot) inputs. The latter is None if no IDs are hot."""
    skill_lists = skill_lists.select("job_id", "skills_required")
    ids = skill_lists.select("job_id").union(postings.select("job_id")).dropna()
    hot_ids = find_hot_keys(ids, "job_id", _HOT_ID_MIN_ROWS)
    if hot_ids is None:
        return _JoinInputs(skill_lists, postings), None
    hot_ids = broadcast_if_small(hot_ids)

    def filter_inputs(how: str) -> _JoinInputs:
        return _JoinInputs(
            *(df.join(hot_ids, "job_id", how) for df in (skill_lists, postings))
        )

    return filter_inputs("left_anti"), filter_inputs("left_semi")


def _join_skill_lists(inputs: _JoinInputs) -> DataFrame:
    """Sort-merge join on `job_id`, then explode the skills.

    Both sides scale with the number of postings, so neither is broadcast.
    """
    return explode_skills(inputs.lists.hint("merge").join(inputs.postings, "job_id"))


def _salted_join(skills: DataFrame, postings: DataFrame) -> DataFrame:
    """Join on a salted `job_id` to distribute each ID's skills across tasks."""
    salted = skills.withColumn("_salt", F.pmod(F.hash("skill"), F.lit(_SALT_BUCKETS)))
    replicated = postings.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    keys = ["job_id", "_salt"]
    return (
        repartition_across_cores(salted, *keys)
        .join(repartition_across_cores(replicated, *keys), keys)
        .drop("_salt")
    )
