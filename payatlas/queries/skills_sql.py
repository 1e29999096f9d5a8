"""DuckDB SQL equivalents of the `skills` queries."""

from payatlas.queries.postings_sql import STAGE_SKILLS
from payatlas.queries.shared_sql import (
    POSTING_SKILL_MENTIONS,
    POSTINGS,
    passes_filter_set,
    percent_above,
    rounded_mean,
    strip_whitespace,
)

SKILL_FACTS = f"""
SELECT skill, salary_lpa, city, experience_level, work_mode, job_title
FROM ({STAGE_SKILLS}) s JOIN {POSTINGS} p USING (job_id)
"""

SKILL_FACTS_BY_ROW = f"""
SELECT skill, salary_lpa, city, experience_level, work_mode, job_title FROM {POSTING_SKILL_MENTIONS}
"""

SKILL_SALARY_STATS = f"""
SELECT *, row_number() OVER (ORDER BY avg_salary_lpa DESC, skill)::INT AS rank
FROM (SELECT skill, count(*) AS job_count, {rounded_mean("salary_lpa")} AS avg_salary_lpa
      FROM ({SKILL_FACTS}) GROUP BY skill)
"""

SKILL_PREMIUM_OVER_AVERAGE = f"""
SELECT *, {percent_above("avg_salary", "market_salary")} AS diff_pct,
       CASE WHEN diff_pct >= 0 THEN 'above' WHEN diff_pct < 0 THEN 'below' END AS direction
FROM (SELECT skill, count(*) AS mentions, avg(salary_lpa) AS avg_salary,
             (SELECT avg(salary_lpa) FROM {POSTINGS}) AS market_salary
      FROM ({SKILL_FACTS}) GROUP BY skill)
"""

FILTERED_SKILL_STATS = f"""
SELECT filter_id, skill, count(*) AS job_count, avg(salary_lpa) AS avg_salary
FROM ({SKILL_FACTS}) p JOIN filter_sets f ON {passes_filter_set()}
GROUP BY ALL
"""

TOP_PAYING_SKILLS = f"""
SELECT filter_id,
       row_number() OVER (PARTITION BY filter_id ORDER BY round(avg_salary, 9) DESC, skill)::INT
           AS rank,
       skill, job_count, avg_salary
FROM ({FILTERED_SKILL_STATS}) WHERE job_count >= 5 QUALIFY rank <= 15
"""

TOP_DEMAND_SKILLS = f"""
SELECT filter_id,
       row_number() OVER (PARTITION BY filter_id ORDER BY job_count DESC, skill)::INT AS rank,
       skill, job_count, avg_salary
FROM ({FILTERED_SKILL_STATS}) QUALIFY rank <= 15
"""

_ROLE = "PARTITION BY filter_id, job_title"
_ROLE_MENTIONS = f"""
SELECT filter_id, job_title, skill, count(*) AS mentions, avg(salary_lpa) AS avg_salary
FROM ({SKILL_FACTS}) p JOIN filter_sets f ON {passes_filter_set("levels", "modes")}
WHERE job_title IS NOT NULL GROUP BY ALL
"""

ROLE_SKILL_FREQUENCY = f"""
SELECT filter_id, job_title, skill, mentions, postings, 100 * mentions / postings AS frequency
FROM ({_ROLE_MENTIONS}) m
JOIN (SELECT filter_id, job_title, count(*) AS postings
      FROM {POSTINGS} p JOIN filter_sets f ON {passes_filter_set("levels", "modes")} GROUP BY ALL) t
USING (filter_id, job_title)
"""

CORE_SKILLS = f"""
SELECT filter_id, job_title, row_number() OVER ({_ROLE} ORDER BY mentions DESC, skill)::INT AS rank,
       skill, mentions, frequency
FROM ({ROLE_SKILL_FREQUENCY}) QUALIFY rank <= 10
"""

NICHE_SKILLS = f"""
SELECT filter_id, job_title, row_number() OVER ({_ROLE} ORDER BY mentions, skill)::INT AS rank,
       skill, mentions, frequency
FROM (SELECT * FROM ({ROLE_SKILL_FREQUENCY})
      QUALIFY mentions > 1 OR max(mentions) OVER ({_ROLE}) = 1)
QUALIFY rank <= 10
"""

PREMIUM_SKILLS = f"""
SELECT filter_id, job_title,
       row_number() OVER ({_ROLE} ORDER BY round(avg_salary, 9) DESC, skill)::INT AS rank,
       skill, mentions, avg_salary
FROM (SELECT * FROM ({_ROLE_MENTIONS})
      QUALIFY mentions >= 3 OR count(*) FILTER (mentions >= 3) OVER ({_ROLE}) < 5)
QUALIFY rank <= 10
"""

# One row per posting and distinct, non-empty skill in that posting's `skills_required`.
_POSTING_SKILLS = f"""
SELECT DISTINCT posting, salary_lpa, {strip_whitespace("token")} AS skill
FROM (SELECT posting, salary_lpa, unnest(string_split(skills_required, ',')) AS token
      FROM (SELECT *, row_number() OVER () AS posting FROM {POSTINGS}))
WHERE skill <> ''
"""

SKILL_PAIR_SALARIES = f"""
WITH listed AS MATERIALIZED ({_POSTING_SKILLS}),
alone AS (SELECT skill, avg(salary_lpa) AS salary FROM listed GROUP BY skill),
pairs AS (
    SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings,
           avg(a.salary_lpa) AS avg_salary
    FROM listed a JOIN listed b ON a.posting = b.posting AND a.skill < b.skill
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT pairs.*, a.salary AS avg_salary_a, b.salary AS avg_salary_b
FROM pairs JOIN alone a ON a.skill = skill_a JOIN alone b ON b.skill = skill_b
"""

FREQUENT_SKILL_SETS = f"""
WITH RECURSIVE listed AS MATERIALIZED ({_POSTING_SKILLS}),
market AS MATERIALIZED (
    SELECT count(*) AS total, greatest(10, (count(*) + 499) // 500) AS needed FROM {POSTINGS}
),
occurrences AS (
    SELECT posting, salary_lpa, skill AS skills, skill AS last_skill, 1 AS set_size
    FROM listed QUALIFY count(*) OVER (PARTITION BY skill) >= (SELECT needed FROM market)
    UNION ALL
    SELECT o.posting, o.salary_lpa, o.skills || ',' || l.skill, l.skill, o.set_size + 1
    FROM occurrences o JOIN listed l ON l.posting = o.posting AND l.skill > o.last_skill
    QUALIFY count(*) OVER (PARTITION BY o.skills, l.skill) >= (SELECT needed FROM market)
)
SELECT skills, set_size, count(*) AS postings, count(*) / (SELECT total FROM market) AS support,
       avg(salary_lpa) AS avg_salary
FROM occurrences WHERE set_size > 1 GROUP BY skills, set_size
"""

CAREER_MOVES = f"""
WITH titled AS MATERIALIZED (
    SELECT row_number() OVER () AS posting, * FROM {POSTINGS} WHERE job_title IS NOT NULL
), pay AS (
    SELECT job_title, avg(salary_lpa) AS pay FROM titled GROUP BY ALL HAVING count(*) >= 5
), counts AS (
    SELECT job_title, pay, {strip_whitespace("token")} AS skill, count(DISTINCT posting) AS n
    FROM (SELECT *, unnest(string_split(skills_required, ',')) AS token FROM titled)
    JOIN pay USING (job_title) WHERE skill <> '' GROUP BY ALL
), profiles AS (
    SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY job_title)) AS share FROM counts
), commonest AS (
    SELECT job_title, list(skill ORDER BY n DESC, skill)[:10] AS skills FROM counts GROUP BY ALL
), moves AS (
    SELECT a.job_title, b.job_title AS target_title, b.pay - a.pay AS salary_gain,
           sum(a.share * b.share) AS similarity
    FROM profiles a JOIN profiles b USING (skill)
    WHERE round(b.pay, 9) > round(a.pay, 9) GROUP BY ALL
)
SELECT m.job_title, row_number() OVER (
           PARTITION BY m.job_title ORDER BY round(similarity, 9) DESC, target_title)::INT AS rank,
       target_title, similarity, salary_gain,
       list_filter(t.skills, lambda skill: NOT list_contains(own.skills, skill)) AS missing_skills
FROM moves m JOIN commonest own USING (job_title) JOIN commonest t ON t.job_title = target_title
QUALIFY rank <= 3
"""
