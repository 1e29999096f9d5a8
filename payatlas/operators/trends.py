"""Hiring and salary time series. Unless noted, postings with no valid date get a null period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payatlas.functions.dates import (
    month_label,
    month_number,
    period_label,
    period_number,
    parse_posting_date,
    quarter_label,
    quarter_number,
)
from payatlas.functions.money import exact_mean, mean_of_units, percent_difference
from payatlas.operators.filters import (
    FILTER_FIELDS,
    filter_markets,
    passes_filter_set,
    aggregate_by_filter,
)
from payatlas.operators.joins import broadcast_if_small
from payatlas.operators.locations import EmployerLocations, aggregate_by_resolved_city
from payatlas.operators.staging import explode_posting_skills, filter_valid_rows
from payatlas.operators.tallies import mean_salary, roll_up
from payatlas.storage import materialize


def monthly_salary_by_mode(postings: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Return the mean salary per filter set, month and work mode."""
    with_month = _with_month(postings.dropna(subset="work_mode"))
    return aggregate_by_filter(with_month, filter_sets, "month", "work_mode").select(
        "filter_id",
        month_label(F.col("month")).alias("month"),
        "work_mode",
        mean_salary().alias("avg_salary"),
    )


def market_trends(
    postings: DataFrame,
    locations: EmployerLocations,
    views: DataFrame,
    filter_sets: DataFrame,
) -> DataFrame:
    """Return hiring volume and mean salary per saved view, period, and city or industry.

    A view specifies `cities` and `industries` (an empty list matches nothing), an optional filter
    set, a `split_by` dimension, and a monthly or quarterly `grain`. Gaps are not filled.
    """
    view_markets = views.select(
        "*",
        F.explode(F.array_distinct("cities")).alias("city"),
        F.explode(F.array_distinct("industries")).alias("industry"),
    )
    matched = (
        aggregate_by_resolved_city(
            _with_month(postings), locations, "industry", "month", *FILTER_FIELDS
        )
        .join(view_markets, ["city", "industry"])
        .join(filter_sets, "filter_id", "left")
        .filter(passes_filter_set(*FILTER_FIELDS))
    )
    return _aggregate_time_series(matched, "view_id")


def market_trend(
    postings: DataFrame,
    locations: EmployerLocations,
    cities: Sequence[str],
    industries: Sequence[str],
    split_by: str = "city",
    grain: str = "M",
) -> DataFrame:
    """Compute `market_trends` for a single view defined by the arguments."""
    aggregates = aggregate_by_resolved_city(
        _with_month(postings), locations, "industry", "month"
    )
    view_columns = {"split_by": F.lit(split_by), "grain": F.lit(grain)}
    return _aggregate_time_series(
        filter_markets(aggregates, cities, industries).withColumns(view_columns)
    )


def aggregate_by_city_month(
    postings: DataFrame, locations: EmployerLocations
) -> DataFrame:
    """Aggregate by city and month number, assigning remote jobs to their employer's location."""
    return roll_up(
        aggregate_by_resolved_city(_with_month(postings), locations, "month"),
        "city",
        "month",
    )


def hiring_growth(postings: DataFrame, locations: EmployerLocations) -> DataFrame:
    """Return monthly hiring volume, growth and three-month rolling mean salary per city.

    Each city's series is gap-filled from the first to the last month of the whole market.
    """
    monthly = materialize(aggregate_by_city_month(postings, locations)).dropna(
        subset="month"
    )
    month_range = monthly.agg(F.sequence(F.min("month"), F.max("month"))).scalar()
    date_spine = (
        monthly.select("city").distinct().withColumn("month", F.explode(month_range))
    )
    series = date_spine.join(monthly, ["city", "month"], "left").fillna({"jobs": 0})

    city_window = Window.partitionBy("city").orderBy("month")
    window_3m = city_window.rowsBetween(-2, 0)
    volume = F.col("jobs")
    avg_salary_3m = mean_of_units(
        F.sum("salary_units").over(window_3m), F.sum("postings").over(window_3m)
    )
    return series.select(
        "city",
        "month",
        volume.alias("hiring_volume"),
        percent_difference(volume, F.lag(volume, 1).over(city_window)).alias(
            "monthly_growth_pct"
        ),
        percent_difference(volume, F.lag(volume, 12).over(city_window)).alias(
            "yearly_growth_pct"
        ),
        avg_salary_3m.alias("avg_salary_3m"),
    ).withColumn("month", month_label(F.col("month")))


def skill_demand_trends(raw: DataFrame) -> DataFrame:
    """Return quarterly mentions, mean salary, frequency and previous-quarter frequency per skill.

    The previous frequency is 0 if that quarter has postings but none with the skill, and null if
    it has no postings. Postings without a valid date are excluded.
    """
    with_quarter = filter_valid_rows(raw).withColumn(
        "number", quarter_number(parse_posting_date())
    )
    quarter_counts = broadcast_if_small(
        with_quarter.groupBy("number").agg(F.count("*").alias("postings"))
    )
    prev_quarter_counts = quarter_counts.select(
        (F.col("number") + 1).alias("number"),
        F.col("postings").alias("earlier_postings"),
    )
    demand = (
        explode_posting_skills(with_quarter)
        .groupBy("number", "skill")
        .agg(
            F.count("*").alias("mentions"), exact_mean("salary_lpa").alias("avg_salary")
        )
    )
    prev_quarter_window = (
        Window.partitionBy("skill").orderBy("number").rangeBetween(-1, -1)
    )
    prev_mentions = F.coalesce(F.sum("mentions").over(prev_quarter_window), F.lit(0))
    return (
        demand.withColumn("earlier_mentions", prev_mentions)
        .join(quarter_counts, "number")
        .join(prev_quarter_counts, "number", "left")
        .select(
            quarter_label(F.col("number")).alias("quarter"),
            "skill",
            "mentions",
            "avg_salary",
            (100.0 * F.col("mentions") / F.col("postings")).alias("frequency"),
            (100.0 * F.col("earlier_mentions") / F.col("earlier_postings")).alias(
                "previous_frequency"
            ),
        )
    )


def _aggregate_time_series(aggregates: DataFrame, *keys: str) -> DataFrame:
    """Roll up aggregates using their `month` and their view's `split_by` and `grain` columns."""
    split_value = F.when(F.col("split_by") == "industry", F.col("industry")).otherwise(
        F.col("city")
    )
    period = period_number(F.col("month"), F.col("grain")).alias("period")
    return roll_up(
        aggregates, *keys, "grain", period, split_value.alias("split_value")
    ).select(
        *keys,
        period_label(F.col("period"), F.col("grain")).alias("period"),
        "split_value",
        F.col("jobs").alias("hiring_volume"),
        mean_salary().alias("avg_salary"),
    )


def _with_month(postings: DataFrame) -> DataFrame:
    return postings.withColumn("month", month_number(parse_posting_date()))
