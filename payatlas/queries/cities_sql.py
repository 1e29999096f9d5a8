"""DuckDB reference SQL for the `cities` queries."""

from payatlas.queries.postings_sql import RESOLVED_POSTINGS
from payatlas.queries.shared_sql import (
    POSTED_CITY_COSTS,
    POSTINGS,
    snap_to_zero,
    to_millionths,
    passes_filter_set,
    percent_above,
    rounded_mean,
    rounded_quotient,
    strip_whitespace,
)
from payatlas.queries.skills_sql import SKILL_SALARY_STATS

CITY_ECONOMICS = f"""
SELECT city, s.location_tier, total_jobs, avg_salary_lpa,
       numbeo_index, cost_of_living_index, estimated_expenses_lpa,
       {rounded_quotient(to_millionths("avg_salary_lpa - estimated_expenses_lpa"), "1000000")}
           AS avg_disposable_income_lpa,
       {rounded_quotient(to_millionths("avg_salary_lpa"), to_millionths("cost_of_living_index"))}
           AS purchasing_power_ratio,
       avg_company_rating
FROM (SELECT city, location_tier, count(job_id) AS total_jobs,
             {rounded_mean("salary_lpa")} AS avg_salary_lpa,
             {rounded_mean("company_rating")} AS avg_company_rating
      FROM {POSTINGS} GROUP BY city, location_tier) s
LEFT JOIN city_costs USING (city)
"""


def _ranked_cities_sql(list_name: str, sort_direction: str) -> str:
    return f"""
SELECT '{list_name}' AS list_name,
       row_number() OVER (ORDER BY avg_disposable_income_lpa {sort_direction} NULLS LAST,
                                   city, location_tier NULLS LAST)::INT AS rank,
       city AS name, location_tier, total_jobs AS job_count,
       avg_salary_lpa, estimated_expenses_lpa, avg_disposable_income_lpa
FROM ({CITY_ECONOMICS}) QUALIFY rank <= 5"""


MARKET_INSIGHTS = f"""
{_ranked_cities_sql("hidden_gems", "DESC")}
UNION ALL {_ranked_cities_sql("value_traps", "ASC")}
UNION ALL SELECT 'top_skills', rank, skill, NULL, job_count, avg_salary_lpa, NULL, NULL
FROM ({SKILL_SALARY_STATS}) WHERE rank <= 5
"""

GEO_ECONOMICS = f"""
SELECT * EXCLUDE (avg_company_rating),
       {snap_to_zero("avg_salary_lpa - estimated_expenses_lpa")} AS avg_disposable_income_lpa,
       avg_salary_lpa / nullif(cost_of_living_index, 0) AS purchasing_power_ratio,
       avg_company_rating
FROM (SELECT filter_id, p.city, p.location_tier, count(job_id) AS total_jobs,
             avg(salary_lpa) AS avg_salary_lpa,
             coalesce(c.numbeo_index, 20) AS numbeo_index,
             coalesce(c.cost_of_living_index, 1) AS cost_of_living_index,
             coalesce(c.estimated_expenses_lpa, 4) AS estimated_expenses_lpa,
             avg(company_rating) AS avg_company_rating
      FROM {RESOLVED_POSTINGS} p JOIN filter_sets f ON {passes_filter_set()}
      LEFT JOIN {POSTED_CITY_COSTS} c ON c.city = p.city
      WHERE p.location_tier IS NOT NULL GROUP BY ALL)
"""

GEO_MAP_POINTS = f"""
SELECT filter_id, city, location_tier, lat, lon, total_jobs, avg_salary_lpa, numbeo_index,
       estimated_expenses_lpa, avg_disposable_income_lpa
FROM ({GEO_ECONOMICS}) g JOIN city_coordinates USING (city)
WHERE lat IS NOT NULL AND lon IS NOT NULL
"""


def _round_half_even(column: str) -> str:
    return f"round_even({column}::DECIMAL(28, 10)::VARCHAR::DOUBLE * 100, 0) / 100"


CITY_TABLE = f"""
SELECT filter_id, city, tier, rank, ((rank + 9) // 10)::INT AS page, jobs, salary, numbeo_index,
       expenses, disposable_income, ratio,
       CASE WHEN disposable_income >= 16 THEN 'high' WHEN disposable_income < 13.5 THEN 'low' END
           AS income_band
FROM (SELECT *, row_number() OVER (PARTITION BY filter_id
                                   ORDER BY disposable_income DESC, city, tier)::INT AS rank
      FROM (SELECT filter_id, city, location_tier AS tier, total_jobs AS jobs,
                   {_round_half_even("avg_salary_lpa")} AS salary,
                   {_round_half_even("numbeo_index")} AS numbeo_index,
                   {_round_half_even("estimated_expenses_lpa")} AS expenses,
                   {_round_half_even("avg_disposable_income_lpa")} AS disposable_income,
                   {_round_half_even("purchasing_power_ratio")} AS ratio
            FROM ({GEO_ECONOMICS})))
"""

OVERALL_KPIS = f"""
WITH best AS (
    SELECT city, avg_disposable_income_lpa AS income FROM ({CITY_ECONOMICS})
    ORDER BY income DESC NULLS LAST, city LIMIT 1
)
SELECT count(*) AS total_jobs, coalesce(avg(salary_lpa), 0) AS avg_salary_lpa,
       coalesce((SELECT city FROM best), 'N/A') AS top_city,
       CASE WHEN count(*) = 0 THEN 0 ELSE (SELECT income FROM best) END AS top_income_lpa,
       printf('%,d', count(*)) AS jobs_label,
       printf('%.2f LPA', coalesce({rounded_mean("salary_lpa")}, 0)) AS salary_label
FROM {POSTINGS}
"""

FILTERED_KPIS = f"""
WITH totals AS (
    SELECT filter_id, count(*) AS jobs, avg(salary_lpa) AS salary
    FROM {POSTINGS} p JOIN filter_sets f ON {passes_filter_set()} GROUP BY filter_id
), best AS (
    SELECT filter_id, city, avg_disposable_income_lpa AS income FROM ({GEO_ECONOMICS})
    QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY round(income, 9) DESC, city) = 1
        AND max(total_jobs) OVER (PARTITION BY filter_id) > 0
)
SELECT filter_id, coalesce(jobs, 0) AS total_jobs, coalesce(salary, 0) AS avg_salary_lpa,
       coalesce(city, 'N/A') AS top_city, coalesce(income, 0) AS top_income_lpa
FROM filter_sets LEFT JOIN totals USING (filter_id) LEFT JOIN best USING (filter_id)
"""

KPIS_FOR_ALL_FILTERS = f"""
WITH cities AS (
    SELECT job_title, experience_level, work_mode, p.city, p.location_tier AS tier,
           count(*) AS postings, count(job_id) AS jobs, sum(salary_lpa) AS paid,
           {snap_to_zero("avg(salary_lpa) - coalesce(min(c.estimated_expenses_lpa), 4)")} AS income
    FROM {RESOLVED_POSTINGS} p LEFT JOIN {POSTED_CITY_COSTS} c ON c.city = p.city
    GROUP BY p.city, p.location_tier, CUBE (job_title, experience_level, work_mode)
    HAVING (job_title IS NOT NULL OR grouping(job_title) = 1)
       AND (experience_level IS NOT NULL OR grouping(experience_level) = 1)
       AND (work_mode IS NOT NULL OR grouping(work_mode) = 1)
), selections AS (
    SELECT job_title, experience_level, work_mode, sum(postings)::BIGINT AS total_jobs,
           sum(paid) / sum(postings) AS avg_salary_lpa,
           CASE WHEN sum(jobs) FILTER (tier IS NOT NULL) > 0
                THEN first({{'city': city, 'income': income}} ORDER BY round(income, 9) DESC, city)
                     FILTER (tier IS NOT NULL) END AS best
    FROM cities GROUP BY job_title, experience_level, work_mode
)
SELECT * EXCLUDE (best), coalesce(best.city, 'N/A') AS top_city,
       coalesce(best.income, 0) AS top_income_lpa
FROM selections
"""

_TITLE_CITY_INCOMES = f"""
SELECT *, {snap_to_zero("avg_salary - expenses")} AS disposable_income
FROM (SELECT job_title, city, count(*) AS postings, avg(salary_lpa) AS avg_salary,
             coalesce(estimated_expenses_lpa, 4) AS expenses
      FROM {RESOLVED_POSTINGS} p LEFT JOIN city_costs USING (city)
      WHERE job_title IS NOT NULL GROUP BY ALL)
"""

BEST_CITIES_BY_TITLE = f"""
SELECT job_title,
       row_number() OVER (PARTITION BY job_title
                          ORDER BY round(disposable_income, 9) DESC, city)::INT AS rank,
       city, postings, avg_salary, expenses, disposable_income
FROM ({_TITLE_CITY_INCOMES}) WHERE postings >= 5 QUALIFY rank <= 5
"""

UNAFFORDABLE_CITIES_BY_TITLE = f"""
SELECT job_title, count(*) AS cities, count(*) FILTER (income < 0) AS unaffordable_cities,
       first(city ORDER BY income, city) AS worst_city, min(income) AS worst_income
FROM (SELECT *, round(disposable_income, 9) AS income FROM ({_TITLE_CITY_INCOMES}))
GROUP BY job_title
"""

REMOTE_PAY_GAP = f"""
SELECT *, {percent_above("remote_salary", "local_salary")} AS gap_pct
FROM (SELECT city, experience_level,
             count(*) FILTER (posted_city = 'Remote') AS remote_jobs,
             count(*) FILTER (posted_city <> 'Remote') AS local_jobs,
             avg(salary_lpa) FILTER (posted_city = 'Remote') AS remote_salary,
             avg(salary_lpa) FILTER (posted_city <> 'Remote') AS local_salary
      FROM {RESOLVED_POSTINGS} WHERE experience_level IS NOT NULL GROUP BY ALL)
"""

EMPLOYER_PAY_PREMIUM = f"""
SELECT *, {percent_above("avg_salary", "avg_peer_salary")} AS premium_pct
FROM (SELECT employer, count(*) AS postings, avg(salary_lpa) AS avg_salary,
             avg(peer_salary) AS avg_peer_salary
      FROM (SELECT {strip_whitespace("company")} AS employer, salary_lpa,
                   avg(salary_lpa) OVER (PARTITION BY job_title, experience_level, city)
                       AS peer_salary
            FROM {POSTINGS})
      WHERE employer <> '' GROUP BY employer HAVING count(*) >= 5)
"""
