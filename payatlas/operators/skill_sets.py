"""Frequent itemset mining for co-occurring skills and their salaries.

A posting's basket holds the distinct, non-empty entries of its skill list. Itemsets are extended
one skill at a time in sorted order, and only if frequent: no superset of an infrequent itemset can
be frequent (Agrawal and Srikant, "Fast Algorithms for Mining Association Rules", 1994).
"""

import itertools
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.functions.text import strip_whitespace
from payatlas.operators.joins import broadcast_if_small, repartition_across_cores
from payatlas.operators.staging import SKILL_TOKENS, filter_valid_rows
from payatlas.operators.tallies import mean_salary, sum_columns, aggregate_postings
from payatlas.storage import materialize

# Skill lists longer than this are pruned and repartitioned before pair generation.
_LONG_LIST_THRESHOLD = 32
_MEASURES = ("postings", "salary_units")


def skill_pair_salaries(raw: DataFrame, min_postings: int = 5) -> DataFrame:
    """Return skill pairs in at least `min_postings` postings, with mean salary per pair and skill."""
    baskets = _build_baskets(raw)
    frequent_items = broadcast_if_small(
        _frequent_itemsets(_extend_itemsets(baskets), min_postings)
    )
    pairs = _frequent_itemsets(
        _candidate_pairs(baskets, frequent_items), min_postings
    ).select(
        F.substring_index("skills", ",", 1).alias("skill_a"),
        F.substring_index("skills", ",", -1).alias("skill_b"),
        "postings",
        mean_salary().alias("avg_salary"),
    )
    for side in ("a", "b"):
        skill_salaries = frequent_items.select(
            F.col("skills").alias(f"skill_{side}"),
            mean_salary().alias(f"avg_salary_{side}"),
        )
        pairs = pairs.join(skill_salaries, f"skill_{side}").select(
            *pairs.columns, f"avg_salary_{side}"
        )
    return pairs


def frequent_skill_sets(
    raw: DataFrame, min_support: float = 0.002, min_postings: int = 10
) -> DataFrame:
    """Return all frequent itemsets of two or more skills, with their support and mean salary.

    An itemset must meet both `min_postings` and `min_support`, a fraction of all postings including
    those without skills. Each itemset size takes one pass over the distinct skill lists.
    """
    baskets = _build_baskets(raw)
    total_postings = baskets.agg(F.sum("postings")).first()[0] or 0
    min_count = max(
        min_postings, math.ceil(Fraction(str(min_support)) * total_postings)
    )

    frequent_items = broadcast_if_small(
        _frequent_itemsets(_extend_itemsets(baskets), min_count)
    )
    pairs = _candidate_pairs(baskets, frequent_items, prune_all=True)
    all_itemsets = itemsets = broadcast_if_small(_frequent_itemsets(pairs, min_count))
    for size in itertools.count(2):
        # A larger frequent itemset would have more than `size` frequent subsets of this size.
        if len(itemsets.take(size + 1)) <= size:
            break
        occurrences = _find_itemset_occurrences(
            baskets.filter(F.array_size("rest") > size), itemsets, size
        )
        itemsets = broadcast_if_small(
            _frequent_itemsets(_extend_itemsets(occurrences, frequent_items), min_count)
        )
        all_itemsets = all_itemsets.unionByName(itemsets)
    return all_itemsets.select(
        "skills",
        F.array_size(F.split("skills", ",")).alias("set_size"),
        "postings",
        (F.col("postings") / max(total_postings, 1)).alias("support"),
        mean_salary().alias("avg_salary"),
    )


def _build_baskets(raw: DataFrame) -> DataFrame:
    """Build one basket per distinct skill list, with an empty itemset and all skills in `rest`."""
    skill_names = F.array_remove(
        F.transform(F.expr(SKILL_TOKENS), strip_whitespace), ""
    )
    baskets = aggregate_postings(filter_valid_rows(raw), "skills_required").select(
        F.monotonically_increasing_id().alias("list_id"),
        F.lit(None).cast("string").alias("skills"),
        F.sort_array(F.array_distinct(skill_names)).alias("rest"),
        *_MEASURES,
    )
    return materialize(baskets)


def _extend_itemsets(
    occurrences: DataFrame, frequent_items: DataFrame | None = None
) -> DataFrame:
    """Extend each occurrence by each remaining skill, restricted to `frequent_items` if given.

    An itemset is encoded as a sorted, comma-separated string of skill names.
    """
    exploded = occurrences.selectExpr("*", "posexplode(rest) AS (at, skill)")
    if frequent_items is not None:
        exploded = exploded.join(
            frequent_items.selectExpr("skills AS skill"), "skill", "left_semi"
        )
    itemset_exprs = (
        "concat_ws(',', skills, skill) AS skills",
        "slice(rest, at + 2, size(rest)) AS rest",
    )
    return exploded.selectExpr(*itemset_exprs, *_MEASURES)


def _frequent_itemsets(occurrences: DataFrame, min_count: int) -> DataFrame:
    totals = occurrences.groupBy("skills").agg(*sum_columns(*_MEASURES))
    return totals.filter(F.col("postings") >= min_count)


def _candidate_pairs(
    baskets: DataFrame, frequent_items: DataFrame, prune_all: bool = False
) -> DataFrame:
    """Generate candidate pair occurrences, including all pairs of `frequent_items`.

    Pair generation is quadratic in list length, so long lists are first pruned of infrequent
    skills and repartitioned by the first skill of the pair. Also pruning short lists (`prune_all`)
    is only worthwhile if `frequent_items` is guaranteed to be small.
    """
    is_long = F.array_size("rest") > _LONG_LIST_THRESHOLD
    pruned = (
        baskets.filter(is_long)
        .select("list_id", F.explode("rest").alias("skills"), *_MEASURES)
        .join(frequent_items, "skills", "left_semi")
        .groupBy("list_id", *_MEASURES)
        .agg(F.sort_array(F.collect_list("skills")).alias("rest"))
        .withColumn("skills", F.lit(None).cast("string"))
    )
    long_list_prefixes = repartition_across_cores(
        _extend_itemsets(pruned), "skills", "rest"
    )
    allowed = frequent_items if prune_all else None
    return _extend_itemsets(
        _extend_itemsets(baskets.filter(~is_long), allowed).unionByName(
            long_list_prefixes
        ),
        allowed,
    )


def _find_itemset_occurrences(
    baskets: DataFrame, itemsets: DataFrame, size: int
) -> DataFrame:
    """Find occurrences of `itemsets` of the given size, extending only matching prefixes."""
    prefixes_expr = (
        f"transform(sequence(1, {size}), n -> substring_index(skills, ',', n))"
    )
    prefixes = itemsets.selectExpr(f"explode({prefixes_expr}) AS skills")
    occurrences = baskets
    for _ in range(size):
        occurrences = _extend_itemsets(occurrences).join(
            prefixes, "skills", "left_semi"
        )
    return occurrences
