"""Options and default values for the dashboard selectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.operators.ranking import add_global_rank
from payatlas.schemas import REMOTE

SELECTOR_FIELDS = ("job_title", "experience_level", "work_mode", "city", "industry")
# Default title for the skill-gap analysis when no skill mention has a job title.
FALLBACK_TITLE = "Software Engineer"


def filter_options(postings: DataFrame, title_mentions: DataFrame) -> DataFrame:
    """Return the distinct values of each selector `field`, ranked in code point order.

    Besides the posting columns, the fields include `trend_city` (cities excluding `Remote`) and
    `skill_title` (the titles in `title_mentions`; see `mentions.mentions_per_title`).
    """
    fields = postings.select(
        *SELECTOR_FIELDS, F.nullif("city", F.lit(REMOTE)).alias("trend_city")
    )
    posting_options = (
        fields.unpivot([], fields.columns, "field", "value").dropna().distinct()
    )
    title_options = title_mentions.select(F.lit("skill_title"), "job_title")
    ranked = add_global_rank(posting_options.union(title_options), ["field", "value"])
    offsets = ranked.groupBy("field").agg((F.min("rank") - 1).alias("before"))
    # Safe to broadcast: there is one offset for each of the seven fields.
    return ranked.join(F.broadcast(offsets), "field").select(
        "field", "value", (F.col("rank") - F.col("before")).alias("rank")
    )


def default_title(title_mentions: DataFrame) -> DataFrame:
    """Return one row for the title with the most skill mentions (not necessarily most postings)."""
    top_title = F.min(F.struct(-F.col("mentions"), "job_title", "mentions"))
    return title_mentions.agg(
        F.coalesce(top_title["job_title"], F.lit(FALLBACK_TITLE)).alias("job_title"),
        F.coalesce(top_title["mentions"], F.lit(0)).alias("mentions"),
    )
