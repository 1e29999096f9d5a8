"""Input table schemas and column groups shared across jobs.

Monetary amounts are in LPA: 100,000 currency units per year.
"""

from collections.abc import Mapping

REMOTE = "Remote"

POSTING_TYPES = {
    "job_id": "bigint",
    "job_title": "string",
    "company": "string",
    "industry": "string",
    "city": "string",
    "location_tier": "string",
    "experience_level": "string",
    "work_mode": "string",
    "salary_lpa": "double",
    "company_rating": "double",
    "date_posted": "string",
}
EXPORT_TYPES = {**POSTING_TYPES, "skills_required": "string", "job_summary": "string"}

TABLE_TYPES = {
    "raw_postings": {
        **POSTING_TYPES,
        "skills_required": "string",
        "received_at": "timestamp_ntz",
    },
    "posting_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "company_headquarters": {"company": "string", "city": "string"},
    "city_costs": {
        "city": "string",
        "location_tier": "string",
        "numbeo_index": "double",
        "cost_of_living_index": "double",
        "estimated_expenses_lpa": "double",
    },
    "city_coordinates": {"city": "string", "lat": "double", "lon": "double"},
    "fallback_cities": {"slot": "bigint", "city": "string"},
    "filter_sets": {
        "filter_id": "bigint",
        "titles": "array<string>",
        "levels": "array<string>",
        "modes": "array<string>",
    },
    "trend_views": {
        "view_id": "bigint",
        "filter_id": "bigint",
        "cities": "array<string>",
        "industries": "array<string>",
        "split_by": "string",
        "grain": "string",
    },
    "salary_profiles": {
        "request_id": "bigint",
        "city": "string",
        "experience_level": "string",
        "industry": "string",
        "work_mode": "string",
        "filter_id": "bigint",
        "requested_at": "timestamp_ntz",
    },
    "city_requests": {
        "request_id": "bigint",
        "expected_salary": "double",
        "industry": "string",
        "work_mode": "string",
        "filter_id": "bigint",
        "requested_at": "timestamp_ntz",
    },
}

# Composite key of the city mart. A city with postings in multiple tiers has one row per tier.
CITY_KEY = ("city", "location_tier")
# Feature columns for salary prediction.
PROFILE_COLUMNS = ("city", "experience_level", "industry", "work_mode")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Render column types as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


def table_schema(table_name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return to_ddl(TABLE_TYPES[table_name])
