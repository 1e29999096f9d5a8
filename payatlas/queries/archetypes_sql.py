"""DuckDB reference SQL for the `archetypes` queries that require no model fitting."""

from payatlas.queries.cities_sql import CITY_ECONOMICS
from payatlas.queries.shared_sql import POSTINGS, snap_to_zero


def _standard_score(column: str) -> str:
    deviation = snap_to_zero(f"{column} - avg({column}) OVER ()")
    return f"coalesce({deviation} / nullif(stddev_pop({column}) OVER (), 0), 0)"


CITY_FEATURE_SCORES = f"""
SELECT city, location_tier,
       {_standard_score("avg_salary_lpa")} AS salary_z,
       {_standard_score("estimated_expenses_lpa")} AS expenses_z,
       {_standard_score("total_jobs")} AS jobs_z,
       {_standard_score("avg_company_rating")} AS rating_z
FROM ({CITY_ECONOMICS})
WHERE estimated_expenses_lpa IS NOT NULL AND avg_company_rating IS NOT NULL
"""

MEDIAN_SPLIT_ARCHETYPES = f"""
WITH mart AS (
    SELECT city, p.location_tier, count(job_id) AS total_jobs, avg(salary_lpa) AS avg_salary_lpa,
           numbeo_index, cost_of_living_index, estimated_expenses_lpa,
           {snap_to_zero("avg(salary_lpa) - estimated_expenses_lpa")} AS avg_disposable_income_lpa,
           avg(salary_lpa) / nullif(cost_of_living_index, 0) AS purchasing_power_ratio,
           avg(company_rating) AS avg_company_rating
    FROM {POSTINGS} p LEFT JOIN city_costs USING (city)
    WHERE p.location_tier IS NOT NULL
    GROUP BY city, p.location_tier, numbeo_index, cost_of_living_index, estimated_expenses_lpa
)
SELECT *, ['High-Yield Hidden Gems', 'Cost-of-Living Traps'][cluster_id + 1] AS archetype
FROM (SELECT *, CASE WHEN round(avg_disposable_income_lpa, 9)
                          > round(median(avg_disposable_income_lpa) OVER (), 9)
                     THEN 0 ELSE 1 END AS cluster_id
      FROM mart)
"""

CITY_PROFILES = f"""
SELECT city, location_tier, numbeo_index, cost_of_living_index, estimated_expenses_lpa,
       cluster_id, archetype
FROM ({MEDIAN_SPLIT_ARCHETYPES})
QUALIFY location_tier = min(location_tier) OVER (PARTITION BY city)
"""
