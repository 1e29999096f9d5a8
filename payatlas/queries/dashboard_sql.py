"""DuckDB reference SQL for the `dashboard` queries."""

from payatlas.queries import cities_sql, skills_sql, trends_sql
from payatlas.queries.shared_sql import POSTINGS

FILTER_OPTIONS = f"""
SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY value)::INT AS rank
FROM (SELECT 'job_title' AS field, job_title AS value FROM {POSTINGS}
      UNION SELECT 'experience_level', experience_level FROM {POSTINGS}
      UNION SELECT 'work_mode', work_mode FROM {POSTINGS}
      UNION SELECT 'city', city FROM {POSTINGS}
      UNION SELECT 'industry', industry FROM {POSTINGS}
      UNION SELECT 'trend_city', city FROM {POSTINGS} WHERE city <> 'Remote'
      UNION SELECT 'skill_title', job_title FROM ({skills_sql.SKILL_FACTS}))
WHERE value IS NOT NULL
"""

DEFAULT_TITLE = f"""
SELECT job_title, count(*) AS mentions FROM ({skills_sql.SKILL_FACTS})
WHERE job_title IS NOT NULL GROUP BY job_title
UNION ALL SELECT 'Software Engineer', 0
ORDER BY mentions DESC, job_title LIMIT 1
"""

DEFAULT_SKILL_GAPS = f"""
WITH filter_sets AS (
    SELECT 1 AS filter_id, []::VARCHAR[] AS titles, []::VARCHAR[] AS levels, []::VARCHAR[] AS modes
)
SELECT * EXCLUDE (filter_id)
FROM (SELECT 'core' AS list_name, * FROM ({skills_sql.CORE_SKILLS})
      UNION ALL BY NAME SELECT 'niche' AS list_name, * FROM ({skills_sql.NICHE_SKILLS})
      UNION ALL BY NAME SELECT 'premium' AS list_name, * FROM ({skills_sql.PREMIUM_SKILLS}))
WHERE job_title = (SELECT job_title FROM ({DEFAULT_TITLE}))
"""

SNAPSHOT_DATASETS = {
    "geo_economics": cities_sql.GEO_ECONOMICS,
    "geo_map_points": cities_sql.GEO_MAP_POINTS,
    "city_table": cities_sql.CITY_TABLE,
    "filtered_kpis": cities_sql.FILTERED_KPIS,
    "monthly_salary_by_mode": trends_sql.MONTHLY_SALARY_BY_MODE,
    "top_paying_skills": skills_sql.TOP_PAYING_SKILLS,
    "top_demand_skills": skills_sql.TOP_DEMAND_SKILLS,
    "core_skills": skills_sql.CORE_SKILLS,
    "niche_skills": skills_sql.NICHE_SKILLS,
    "premium_skills": skills_sql.PREMIUM_SKILLS,
}

DASHBOARD_SNAPSHOT = "\nUNION ALL\n".join(
    f"""
SELECT '{name}' AS dataset, f.filter_id, count(d.filter_id) AS row_count
FROM filter_sets f LEFT JOIN ({query}) d ON d.filter_id = f.filter_id GROUP BY f.filter_id"""
    for name, query in SNAPSHOT_DATASETS.items()
)
