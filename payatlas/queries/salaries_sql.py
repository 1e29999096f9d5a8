"""DuckDB SQL equivalents of the `salaries` queries that do not require model fitting."""

from payatlas.queries.shared_sql import (
    POSTED_CITY_COSTS,
    POSTINGS,
    snap_to_zero,
    passes_filter_set,
    percent_above,
)

MARKET_SALARY = f"(SELECT avg(salary_lpa) FROM {POSTINGS})"
PROFILE_SALARIES = f"""(
SELECT city, experience_level, industry, work_mode, avg(salary_lpa) AS salary
FROM {POSTINGS} GROUP BY ALL)"""

ENCODE_SALARY_PROFILES = f"""
WITH vocabulary AS (
    SELECT *, row_number() OVER (ORDER BY field, value)::INT - 1 AS number
    FROM (SELECT DISTINCT unnest([1, 2, 3, 4]) AS field,
                 unnest([city, experience_level, industry, work_mode]) AS value
          FROM {POSTINGS})
    WHERE value IS NOT NULL
)
SELECT request_id, (SELECT count(*) FROM vocabulary)::INT AS feature_count,
       coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS active_features
FROM (SELECT DISTINCT request_id, unnest([1, 2, 3, 4]) AS field,
             unnest([city, experience_level, industry, work_mode]) AS value
      FROM salary_profiles) r
LEFT JOIN vocabulary USING (field, value)
GROUP BY request_id
"""

SALARY_ESTIMATES_GROUP_MEAN = f"""
WITH averages AS (
    SELECT filter_id, avg(salary_lpa) AS salary
    FROM {POSTINGS} p JOIN filter_sets f ON {passes_filter_set()} GROUP BY filter_id
), answers AS (
    SELECT request_id, coalesce(m.salary, {MARKET_SALARY}) AS predicted_salary,
           coalesce(a.salary, {MARKET_SALARY}) AS average_salary,
           coalesce(c.estimated_expenses_lpa, 4) AS expenses,
           coalesce(c.numbeo_index, 20) AS numbeo_index
    FROM (SELECT DISTINCT * FROM salary_profiles) r
    LEFT JOIN {PROFILE_SALARIES} m USING (city, experience_level, industry, work_mode)
    LEFT JOIN averages a USING (filter_id)
    LEFT JOIN {POSTED_CITY_COSTS} c USING (city)
)
SELECT request_id, predicted_salary, average_salary,
       {percent_above("predicted_salary", "average_salary")} AS diff_pct,
       CASE WHEN diff_pct >= 0 THEN 'above' WHEN diff_pct < 0 THEN 'below' END AS direction,
       expenses, numbeo_index, {snap_to_zero("predicted_salary - expenses")} AS savings,
       savings > 0 AS has_savings
FROM answers
"""
