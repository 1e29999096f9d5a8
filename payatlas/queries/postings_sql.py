"""DuckDB reference SQL for the `postings` queries."""

from payatlas.queries.shared_sql import POSTED_ON, POSTINGS, strip_whitespace

STAGE_POSTINGS = f"SELECT * EXCLUDE (skills_required, received_at) FROM {POSTINGS}"

STAGE_SKILLS = """
SELECT job_id, trim(unnest(string_split(skills_required, ',')), ' ') AS skill
FROM raw_postings WHERE skills_required <> ''
"""

# Parse each CSV data line into fields, convert missing values to null, and flag valid lines.
PARSED_LINES = r"""
WITH split AS (
    SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS written
    FROM posting_lines WHERE line_no > 1 AND line_text <> ''
), unquoted AS (
    SELECT *, [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN written] AS texts
    FROM split
), parsed AS (
    SELECT *, [CASE WHEN NOT list_contains([
                   '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null',
                   'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
               ], f) THEN f END FOR f IN texts] AS fields
    FROM unquoted
)
SELECT file_name, fields,
       len(regexp_extract_all(line_text, '"')) % 2 = 0 AND len(fields) <= 13
       AND (fields[1] IS NULL OR (regexp_full_match(fields[1], '[+-]?\d+')
                                  AND try_cast(fields[1] AS BIGINT) IS NOT NULL))
       AND list_bool_and([f IS NULL OR regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                          FOR f IN [fields[9], fields[10]]]) AS accepted
FROM parsed
"""

LOAD_REPORT = f"""
SELECT h.file_name,
       len(string_split(h.line_text, ','))::INT AS column_count,
       lower(replace(h.line_text, '"', '')) AS column_names,
       count(d.file_name) AS data_lines,
       count(*) FILTER (NOT d.accepted) AS rejected_lines,
       count(*) FILTER (d.accepted) AS row_count
FROM posting_lines h LEFT JOIN ({PARSED_LINES}) d ON d.file_name = h.file_name
WHERE h.line_no = 1
GROUP BY ALL
"""

LOAD_SUMMARY = """
SELECT (SELECT count(*) FROM raw_postings) AS row_count, count(*)::INT AS column_count,
       string_agg(name, ',' ORDER BY cid) AS column_names
FROM pragma_table_info('raw_postings')
"""

BUILD_MODELS = f"""
SELECT 'city_cost_of_living' AS model, 'table' AS materialized, count(*) AS row_count,
       5 AS column_count
FROM city_costs
UNION ALL SELECT 'stg_salaries', 'view', count(*), 11 FROM {POSTINGS}
UNION ALL SELECT 'stg_skills', 'view', count(*), 2 FROM ({STAGE_SKILLS})
UNION ALL SELECT 'mart_city_economics', 'table', count(*), 10
FROM (SELECT DISTINCT city, location_tier FROM {POSTINGS})
"""

POSTING_QUALITY_REPORT = f"""
WITH counts AS (
    SELECT count(*) AS total_rows,
           count(*) - count(job_id) AS missing_job_id,
           count(*) - count(salary_lpa) AS missing_salary,
           count(*) - count(city) AS missing_city,
           count(*) - count(location_tier) AS missing_tier,
           count(*) - count(nullif(skills_required, '')) AS missing_skills,
           count(*) FILTER (salary_lpa <= 0) AS non_positive_salary,
           count(*) - count({POSTED_ON}) AS bad_date,
           count(city) FILTER (city NOT IN (SELECT city FROM city_costs)) AS city_without_costs,
           count(job_id) - count(DISTINCT job_id) AS repeated_job_id,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_postings)) AS repeated_row
    FROM raw_postings
)
SELECT check_name, failing_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failing_rows)
"""

# Postings with `city` resolved: remote jobs map to the employer's headquarters or a fallback city.
RESOLVED_POSTINGS = f"""(
SELECT p.* EXCLUDE (city, name), p.city AS posted_city,
       CASE WHEN p.city <> 'Remote' THEN p.city ELSE coalesce(h.city, b.city) END AS city,
       CASE WHEN p.city <> 'Remote' THEN 'posting' WHEN p.company IS NULL THEN 'default'
            WHEN h.city IS NULL THEN 'fallback' ELSE 'headquarters' END AS resolved_by
FROM (SELECT *, {strip_whitespace("company")} AS name FROM {POSTINGS}) p
LEFT JOIN company_headquarters h ON h.company = p.name
LEFT JOIN fallback_cities b ON b.slot = CASE WHEN p.name IS NULL THEN 1 WHEN p.name = '' THEN 0
    ELSE list_sum([unicode(c) FOR c IN regexp_extract_all(p.name, '(?s).')]) % 16 END)"""

RESOLVE_REMOTE_CITIES = f"""
SELECT job_id, company, posted_city, location_tier, city, resolved_by FROM {RESOLVED_POSTINGS}
"""
