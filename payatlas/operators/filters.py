"""Filter postings by lists of allowed values, or by a whole table of saved filter sets at once.

A filter set has a `filter_id` and the lists `titles`, `levels` and `modes`. A null or empty list
matches every value, including null; a non-empty list never matches null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payatlas.functions.literals import create_single_row_df
from payatlas.operators.tallies import with_measures, roll_up
from payatlas.schemas import table_schema

# Maps each posting column to the filter set column that lists its allowed values.
FILTER_LISTS = {
    "job_title": "titles",
    "experience_level": "levels",
    "work_mode": "modes",
}
FILTER_FIELDS = tuple(FILTER_LISTS)


def filter_postings(
    rows: DataFrame,
    titles: Sequence[str] | None = None,
    levels: Sequence[str] | None = None,
    modes: Sequence[str] | None = None,
) -> DataFrame:
    """Filter rows by title, level and work mode. The predicates are pushed down to the scan."""
    for field, values in zip(FILTER_FIELDS, (titles, levels, modes)):
        if values:
            rows = rows.filter(F.col(field).isin(*values))
    return rows


def filter_markets(
    rows: DataFrame, cities: Sequence[str] | None, industries: Sequence[str] | None
) -> DataFrame:
    """Filter rows by city and industry. Unlike in filter sets, an empty list matches nothing."""
    return rows.filter(
        F.col("city").isin(*cities or ()) & F.col("industry").isin(*industries or ())
    )


def build_filter_set(
    spark: SparkSession,
    titles: Sequence[str] | None = None,
    levels: Sequence[str] | None = None,
    modes: Sequence[str] | None = None,
    filter_id: int = 1,
) -> DataFrame:
    """Build a single-row DataFrame for operators that take a table of filter sets."""
    criteria = zip(FILTER_LISTS.values(), (titles, levels, modes))
    allowed_values = {name: list(values or ()) for name, values in criteria}
    return create_single_row_df(
        spark, table_schema("filter_sets"), filter_id=filter_id, **allowed_values
    )


def passes_filter_set(*fields: str) -> Column:
    """Return a predicate that checks a row's `fields` against the filter set joined to it."""
    list_cols = {field: FILTER_LISTS[field] for field in fields}
    predicates = (
        f"({_is_unrestricted_sql(name)} OR array_contains({name}, {f}))"
        for f, name in list_cols.items()
    )
    return F.expr(" AND ".join(predicates))


def join_filter_sets(
    rows: DataFrame, filter_sets: DataFrame, unfiltered: bool = False
) -> DataFrame:
    """Return each row once per matching filter set, with that set's `filter_id`.

    An equi-join pairs each row with the sets that list its title or have no title restriction, and
    only those are checked on level and mode. With `unfiltered`, each row also gets a sentinel join
    key that matches no set, producing one extra copy with a null `filter_id`.
    """
    title_keys = "transform(array_distinct(titles), title -> concat('=', title))"
    rule_keys = f"explode(if({_is_unrestricted_sql('titles')}, array('any'), {title_keys})) AS _key"
    rules = filter_sets.selectExpr("filter_id", "levels", "modes", rule_keys)
    row_keys = "'any', concat('=', job_title)" + (", 'none'" if unfiltered else "")
    keyed = rows.selectExpr("*", f"explode(array({row_keys})) AS _key")
    joined = keyed.join(rules, "_key", "left").filter(
        "filter_id IS NOT NULL OR _key = 'none'"
    )
    return joined.filter(passes_filter_set("experience_level", "work_mode")).drop(
        "_key", "levels", "modes"
    )


def merge_equivalent_titles(rows: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Map all `job_title` values that match the same filter sets to one canonical value.

    Rows still match the same sets, but the long tail of titles collapses to a few values, which
    keeps cardinality low when aggregating by title.
    """
    canonical_title = F.min("job_title").over(Window.partitionBy("named_by"))
    title_mapping = (
        filter_sets.select("filter_id", F.explode("titles").alias("job_title"))
        .groupBy("job_title")
        .agg(F.sort_array(F.collect_set("filter_id")).alias("named_by"))
        .select("job_title", canonical_title.alias("_stand_in"))
    )
    joined = rows.join(title_mapping, "job_title", "left").drop("job_title")
    return joined.withColumnRenamed("_stand_in", "job_title")


def roll_up_by_filter(
    aggregates: DataFrame, filter_sets: DataFrame, *keys: str, unfiltered: bool = False
) -> DataFrame:
    """Roll up partial aggregates by `filter_id` and `keys`, in one pass for all filter sets.

    With `unfiltered`, the unfiltered totals are included under a null `filter_id`.
    """
    if "job_title" not in keys:
        aggregates = merge_equivalent_titles(aggregates, filter_sets)
    partials = roll_up(aggregates, *dict.fromkeys(FILTER_FIELDS + keys))
    return roll_up(
        join_filter_sets(partials, filter_sets, unfiltered), "filter_id", *keys
    )


def aggregate_by_filter(
    postings: DataFrame, filter_sets: DataFrame, *keys: str, unfiltered: bool = False
) -> DataFrame:
    """Aggregate postings by `filter_id` and `keys`. See `roll_up_by_filter`."""
    return roll_up_by_filter(
        with_measures(postings), filter_sets, *keys, unfiltered=unfiltered
    )


def _is_unrestricted_sql(list_col: str) -> str:
    """Return a SQL predicate that is true if the list is null or empty (matches everything)."""
    return f"coalesce(array_size({list_col}), 0) = 0"
