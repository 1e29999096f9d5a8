"""DuckDB reference SQL for the `recommendations` queries that require no model fitting."""

from payatlas.queries.archetypes_sql import CITY_PROFILES
from payatlas.queries.salaries_sql import MARKET_SALARY, PROFILE_SALARIES
from payatlas.queries.shared_sql import POSTINGS, passes_filter_set

SEGMENT_JOB_COUNTS = f"""
WITH passing AS (
    SELECT filter_id, industry, work_mode, city, count(*) AS jobs
    FROM {POSTINGS} p JOIN filter_sets f ON {passes_filter_set()} GROUP BY ALL
)
SELECT filter_id, industry, work_mode, city, coalesce(jobs, 0) AS jobs_count
FROM (SELECT DISTINCT filter_id, industry, work_mode FROM passing
      WHERE industry IS NOT NULL AND work_mode IS NOT NULL) s
JOIN (SELECT DISTINCT filter_id, city FROM passing WHERE city <> 'Remote') c USING (filter_id)
LEFT JOIN passing USING (filter_id, industry, work_mode, city)
"""

# Postings matching each requested filter set. A null or unknown `filter_id` matches all postings.
_REQUESTED_POSTINGS = f"""(
SELECT f.filter_id, p.*
FROM (SELECT * FROM (SELECT DISTINCT filter_id FROM city_requests) r
      LEFT JOIN filter_sets USING (filter_id)) f
JOIN {POSTINGS} p ON {passes_filter_set()})"""


def _round_decimal(expr: str, scale: int) -> str:
    return f"round(({expr})::DECIMAL(28, 12), {scale})::DOUBLE"


CANDIDATE_CITY_SALARIES = f"""
SELECT s.filter_id, s.industry, s.work_mode, c.city, count(*)::INT AS level_count,
       {_round_decimal(f"avg(coalesce(m.salary, {MARKET_SALARY}))", 9)} AS predicted_salary
FROM (SELECT DISTINCT filter_id, industry, work_mode FROM city_requests) s
JOIN (SELECT DISTINCT filter_id, city FROM {_REQUESTED_POSTINGS} WHERE city <> 'Remote') c
  ON c.filter_id IS NOT DISTINCT FROM s.filter_id
JOIN (SELECT DISTINCT filter_id, experience_level FROM {_REQUESTED_POSTINGS}) l
  ON l.filter_id IS NOT DISTINCT FROM s.filter_id
LEFT JOIN {PROFILE_SALARIES} m
  ON m.city = CASE WHEN s.work_mode = 'Remote' THEN 'Remote' ELSE c.city END
 AND m.experience_level = l.experience_level
 AND m.industry = s.industry AND m.work_mode = s.work_mode
GROUP BY s.filter_id, s.industry, s.work_mode, c.city
"""


def _min_max_scale(expr: str) -> str:
    min_expr = f"min({expr}) OVER rivals"
    max_expr = f"max({expr}) OVER rivals"
    return f"coalesce(100 * ({expr} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 100)"


_MATCH_SCORE = """CASE WHEN work_mode = 'Remote' THEN 0.3 * pay + 0.7 * savings
                 ELSE 0.4 * pay + 0.4 * savings + 0.2 * openings END"""

CITY_MATCH_SCORES = f"""
WITH candidates AS (
    SELECT r.request_id, r.expected_salary, r.work_mode, s.city, coalesce(j.jobs, 0) AS jobs_count,
           s.predicted_salary, coalesce(c.estimated_expenses_lpa, 4) AS expenses,
           {_round_decimal("s.predicted_salary - expenses", 9)} AS expected_savings
    FROM (SELECT DISTINCT * FROM city_requests) r
    JOIN ({CANDIDATE_CITY_SALARIES}) s
      ON s.filter_id IS NOT DISTINCT FROM r.filter_id
     AND s.industry IS NOT DISTINCT FROM r.industry
     AND s.work_mode IS NOT DISTINCT FROM r.work_mode
    LEFT JOIN (SELECT filter_id, city, industry, work_mode, count(*) AS jobs
               FROM {_REQUESTED_POSTINGS} GROUP BY ALL) j
      ON j.filter_id IS NOT DISTINCT FROM r.filter_id
     AND j.city = s.city AND j.industry = r.industry AND j.work_mode = r.work_mode
    LEFT JOIN city_costs c ON c.city = s.city
), scored AS (
    SELECT *, least(100, greatest(0, 100 * predicted_salary / expected_salary)) AS pay,
           {_min_max_scale("expected_savings")} AS savings, {_min_max_scale("ln(1 + jobs_count)")} AS openings
    FROM candidates WINDOW rivals AS (PARTITION BY request_id)
)
SELECT request_id, city, jobs_count, predicted_salary, expenses, expected_savings,
       {_round_decimal("pay", 6)} AS salary_score, {_round_decimal("savings", 6)} AS savings_score,
       {_round_decimal("openings", 6)} AS jobs_score, {_round_decimal(_MATCH_SCORE, 6)} AS match_score
FROM scored
"""

RECOMMEND_CITIES_GROUP_MEAN = f"""
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY match_score DESC, city)::INT AS rank,
       city, coalesce(p.location_tier, 'Tier 2') AS tier,
       coalesce(p.archetype, 'Budget Growth Zones') AS archetype,
       coalesce(c.numbeo_index, 20) AS numbeo_index, s.* EXCLUDE (request_id, city),
       CASE WHEN predicted_salary >= expected_salary THEN 'meets'
            WHEN predicted_salary >= expected_salary * 4 / 5 THEN 'slightly below'
            ELSE 'lower' END AS salary_fit
FROM ({CITY_MATCH_SCORES}) s
JOIN (SELECT DISTINCT request_id, expected_salary FROM city_requests) r USING (request_id)
LEFT JOIN ({CITY_PROFILES}) p USING (city)
LEFT JOIN city_costs c USING (city)
QUALIFY rank <= 3
"""
