"""Staging transformations for the postings and skills used by all downstream analysis.

The rules are SQL fragments, so that the DataFrame functions and the published views share them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payatlas.functions.text import strip_whitespace
from payatlas.schemas import POSTING_TYPES

HAS_PAY_AND_CITY = "salary_lpa IS NOT NULL AND city IS NOT NULL"
SKILL_TOKENS = "split(nullif(skills_required, ''), ',')"

POSTINGS_VIEW_SQL = (
    f"SELECT {', '.join(POSTING_TYPES)} FROM {{raw}} WHERE {HAS_PAY_AND_CITY}"
)
SKILLS_VIEW_SQL = f"""
SELECT job_id, trim(token) AS skill FROM {{raw}} LATERAL VIEW explode({SKILL_TOKENS}) AS token
"""


def filter_valid_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows with a non-null salary and city, keeping all columns."""
    return raw.filter(HAS_PAY_AND_CITY)


def stage_postings(raw: DataFrame) -> DataFrame:
    """Return the valid rows without their skill list. Nothing is trimmed, parsed or deduplicated."""
    return filter_valid_rows(raw).selectExpr(*POSTING_TYPES)


def explode_skills(df: DataFrame) -> DataFrame:
    """Explode to one row per `skill`, trimming spaces. Empty and duplicate skills are kept."""
    exploded = df.selectExpr(
        "* EXCEPT (skills_required)", f"explode({SKILL_TOKENS}) AS skill"
    )
    return exploded.withColumn("skill", F.trim("skill"))


def stage_skills(raw: DataFrame) -> DataFrame:
    """Return one (job_id, skill) row per listed skill, even for rows `stage_postings` drops."""
    return explode_skills(raw.select("job_id", "skills_required"))


def distinct_skills() -> Column:
    """Return a row's distinct, non-empty skills, stripped of all surrounding whitespace."""
    stripped = F.transform(F.expr(SKILL_TOKENS), lambda token: strip_whitespace(token))
    return F.coalesce(F.array_remove(F.array_distinct(stripped), ""), F.array())


def explode_posting_skills(raw: DataFrame) -> DataFrame:
    """Explode valid rows to one row per listed `skill`, stripped of all surrounding whitespace."""
    exploded = filter_valid_rows(raw).withColumn(
        "skill", F.explode(F.expr(SKILL_TOKENS))
    )
    return exploded.withColumn("skill", strip_whitespace("skill"))
