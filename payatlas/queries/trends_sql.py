"""DuckDB SQL equivalents of the `trends` queries."""

from payatlas.queries.postings_sql import RESOLVED_POSTINGS
from payatlas.queries.shared_sql import (
    MONTH,
    POSTING_SKILL_MENTIONS,
    POSTED_ON,
    POSTINGS,
    QUARTER,
    passes_filter_set,
)

MONTHLY_SALARY_BY_MODE = f"""
SELECT filter_id, {MONTH} AS month, work_mode, avg(salary_lpa) AS avg_salary
FROM {POSTINGS} p JOIN filter_sets f ON {passes_filter_set()}
WHERE work_mode IS NOT NULL GROUP BY ALL
"""

MARKET_TRENDS = f"""
SELECT view_id, CASE WHEN grain = 'Q' THEN {QUARTER} ELSE {MONTH} END AS period,
       CASE WHEN split_by = 'industry' THEN industry ELSE city END AS split_value,
       count(job_id) AS hiring_volume, avg(salary_lpa) AS avg_salary
FROM (SELECT * FROM trend_views LEFT JOIN filter_sets USING (filter_id)) f
JOIN {RESOLVED_POSTINGS} p
  ON list_contains(f.cities, p.city) AND list_contains(f.industries, p.industry) AND {passes_filter_set()}
GROUP BY ALL
"""

HIRING_GROWTH = f"""
WITH kept AS (
    SELECT city, job_id, salary_lpa, date_trunc('month', {POSTED_ON}) AS start
    FROM {RESOLVED_POSTINGS} WHERE start IS NOT NULL
), slots AS (
    SELECT city,
           unnest((SELECT generate_series(min(start), max(start), INTERVAL 1 MONTH) FROM kept))
               AS start
    FROM (SELECT DISTINCT city FROM kept)
), series AS (
    SELECT city, start, count(job_id) AS volume FROM slots LEFT JOIN kept USING (city, start)
    GROUP BY ALL
)
SELECT s.city, strftime(s.start, '%Y-%m') AS month, s.volume AS hiring_volume,
       100 * (s.volume - m.volume) / nullif(m.volume, 0) AS monthly_growth_pct,
       100 * (s.volume - y.volume) / nullif(y.volume, 0) AS yearly_growth_pct,
       (SELECT avg(salary_lpa) FROM kept k
        WHERE k.city = s.city AND k.start BETWEEN s.start - INTERVAL 2 MONTH AND s.start)
           AS avg_salary_3m
FROM series s
LEFT JOIN series m ON m.city = s.city AND m.start = s.start - INTERVAL 1 MONTH
LEFT JOIN series y ON y.city = s.city AND y.start = s.start - INTERVAL 12 MONTH
"""

SKILL_DEMAND_TRENDS = f"""
WITH sizes AS (
    SELECT date_trunc('quarter', {POSTED_ON}) AS start, count(*) AS postings
    FROM {POSTINGS} GROUP BY ALL
), demand AS (
    SELECT *, 100 * mentions / postings AS frequency
    FROM (SELECT date_trunc('quarter', {POSTED_ON}) AS start, {QUARTER} AS quarter, skill,
                 count(*) AS mentions, avg(salary_lpa) AS avg_salary
          FROM {POSTING_SKILL_MENTIONS} GROUP BY ALL) m
    JOIN sizes USING (start)
)
SELECT d.quarter, d.skill, d.mentions, d.avg_salary, d.frequency,
       CASE WHEN s.start IS NOT NULL THEN coalesce(e.frequency, 0) END AS previous_frequency
FROM demand d
LEFT JOIN sizes s ON s.start = d.start - INTERVAL 3 MONTH
LEFT JOIN demand e ON e.start = s.start AND e.skill = d.skill
"""
