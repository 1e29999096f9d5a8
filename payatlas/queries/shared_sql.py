"""Reusable DuckDB SQL fragments shared by the other `_sql` modules."""

POSTINGS = (
    "(SELECT * FROM raw_postings WHERE salary_lpa IS NOT NULL AND city IS NOT NULL)"
)

POSTED_ON = """
CASE WHEN regexp_full_match(date_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
     THEN try_cast(date_posted AS DATE) END"""
MONTH = f"strftime({POSTED_ON}, '%Y-%m')"
QUARTER = f"(year({POSTED_ON}) || 'Q' || quarter({POSTED_ON}))"


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from `expr`."""
    whitespace = r"[\p{Z}\x09-\x0d\x1c-\x1f\x85]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def passes_filter_set(*filter_names: str) -> str:
    """Return a predicate matching row `p` against the named filters of `f` (default: all three)."""
    columns = {
        "titles": "job_title",
        "levels": "experience_level",
        "modes": "work_mode",
    }
    return " AND ".join(
        f"(coalesce(len(f.{name}), 0) = 0 OR list_contains(f.{name}, p.{columns[name]}))"
        for name in filter_names or columns
    )


def to_millionths(amount: str) -> str:
    """Return SQL that scales `amount` to integer millionths for exact arithmetic."""
    return f"round(({amount}) * 1e6)::HUGEINT"


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Return SQL that divides an integer by a positive integer.

    The result is rounded to two decimal places, half away from zero.
    """
    cents = f"(200 * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0)"
    return f"(sign({dividend}) * ({cents}) / 100.0)::DOUBLE"


def rounded_mean(column: str) -> str:
    """Return a SQL aggregate for the exact mean, rounded to two decimals, half away from zero."""
    return rounded_quotient(
        f"sum({to_millionths(column)})", f"(1000000 * count({column}))"
    )


def snap_to_zero(value: str) -> str:
    """Return SQL that replaces `value` with 0 if its absolute value is below 1e-9."""
    return f"(CASE WHEN abs({value}) < 1e-9 THEN 0 ELSE {value} END)"


def percent_above(value: str, baseline: str) -> str:
    """Return SQL for the percentage by which `value` exceeds `baseline`."""
    return f"(100 * {snap_to_zero(f'{value} - {baseline}')} / nullif({baseline}, 0))"


POSTING_SKILL_MENTIONS = f"""(
SELECT * EXCLUDE (token), {strip_whitespace("token")} AS skill
FROM (SELECT *, unnest(string_split(skills_required, ',')) AS token
      FROM {POSTINGS} WHERE skills_required <> ''))"""

POSTED_CITY_COSTS = (
    f"(SELECT * FROM city_costs WHERE city IN (SELECT city FROM {POSTINGS}))"
)
