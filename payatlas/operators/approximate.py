"""Approximate aggregations using mergeable sketches and sampling, for expensive metrics."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.functions.dates import parse_posting_date, quarter_label, quarter_number
from payatlas.functions.money import exact_mean
from payatlas.functions.text import clean_employer_name
from payatlas.operators.costs import with_expenses
from payatlas.operators.joins import broadcast_if_small
from payatlas.operators.ranking import top_k
from payatlas.operators.staging import explode_posting_skills

PERCENTILES = (25, 50, 75, 90)
# Number of intermediate groups that per-partition sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def salary_quantiles(
    postings: DataFrame, costs: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate salary percentiles and median disposable income per city and experience level.

    Each percentile is an observed salary, with a relative rank error of at most 1 / `accuracy`.
    """
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.percentile_approx("salary_lpa", probabilities, accuracy)
    quantiles = postings.groupBy("city", "experience_level").agg(
        F.count("*").alias("postings"),
        *(
            estimates[i].alias(f"p{percentile}")
            for i, percentile in enumerate(PERCENTILES)
        ),
    )
    with_costs = with_expenses(quantiles, costs, default=None)
    return with_costs.withColumn("median_disposable", F.col("p50") - F.col("expenses"))


def distinct_employers(postings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct employer and job counts per city, by quarter and for the period `all`.

    Uses HyperLogLog sketches with 2 ** `precision` registers (0.8% standard error by default).
    Quarterly sketches are merged to produce `all`, so the postings are scanned only once.
    """
    dated = postings.withColumn("quarter", quarter_number(parse_posting_date())).dropna(
        subset="quarter"
    )
    sketches = dated.groupBy("city", "quarter").agg(
        F.count("*").alias("postings"),
        F.hll_sketch_agg(clean_employer_name("company"), precision).alias("employers"),
        F.hll_sketch_agg("job_id", precision).alias("jobs"),
    )
    periods = F.array(quarter_label(F.col("quarter")), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("city", "period")
        .agg(
            F.sum("postings").alias("postings"),
            F.hll_sketch_estimate(F.hll_union_agg("employers")).alias("employers"),
            F.hll_sketch_estimate(F.hll_union_agg("jobs")).alias("jobs"),
        )
    )


def dominant_skills(
    raw: DataFrame, support: float = 0.005, epsilon: float = 0.001
) -> DataFrame:
    """Find skills with at least a `support` fraction of all mentions, using bounded memory.

    No skill below `support - epsilon` is returned. Count error is within `epsilon / 2` of the total.
    """
    # A frequent-items sketch tracking n items has an error below 3 / n of the total count.
    max_tracked = math.ceil(6 / epsilon)
    threshold = support - epsilon / 2
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("skill"), F.lit(max_tracked)
    )
    partial_sketches = (
        explode_posting_skills(raw)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("mentions"))
    )
    # Group by a constant: in a global aggregation, empty partitions would emit invalid sketches.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
        ).alias("sketch"),
        F.sum("mentions").alias("total_mentions"),
    )
    max_results = F.lit(math.ceil(1 / (support - epsilon)))
    top_skills = F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
    estimates = merged.select(
        F.inline(top_skills).alias("skill", "estimated_mentions"), "total_mentions"
    )
    return estimates.filter(
        F.col("estimated_mentions") >= threshold * F.col("total_mentions")
    )


def sample_per_city(postings: DataFrame, size: int = 500, seed: int = 42) -> DataFrame:
    """Uniformly sample `size` postings per city, adding the city's total count as `postings`.

    Assigns each posting a random key and keeps the lowest per city. Keys well above the expected
    cutoff are filtered before the shuffle; the probability that too few remain is below 1e-20.
    """
    oversample_size = size + 10 * math.sqrt(size) + 100
    counts = broadcast_if_small(
        postings.groupBy("city").agg(F.count("*").alias("postings"))
    )
    randomized = postings.withColumn("_draw", F.rand(seed)).join(counts, "city")
    candidates = randomized.filter(F.col("_draw") * F.col("postings") < oversample_size)
    return top_k(candidates, ["city"], ["_draw"], size).select(
        *postings.columns, "postings"
    )


def sampled_city_salaries(sample: DataFrame, costs: DataFrame) -> DataFrame:
    """Estimate salary and disposable income per city from the output of `sample_per_city`."""
    city_stats = sample.groupBy("city", "postings").agg(
        F.count("*").alias("sample_size"),
        exact_mean("salary_lpa").alias("estimated_salary"),
    )
    with_costs = with_expenses(city_stats, costs, default=None)
    return with_costs.withColumn(
        "estimated_disposable", F.col("estimated_salary") - F.col("expenses")
    )
