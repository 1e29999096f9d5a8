"""Resolve remote postings to their employer's city, and geocode cities."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.functions.text import codepoint_bucket, strip_whitespace
from payatlas.operators.joins import broadcast_if_small, find_hot_keys, join_null_safe
from payatlas.operators.tallies import MEASURES, with_measures, roll_up
from payatlas.schemas import REMOTE

_HOT_EMPLOYER_MIN_POSTINGS = 20_000


@dataclass(frozen=True)
class EmployerLocations:
    """Known headquarters (company, city), and cities (slot, city) to share other employers among.

    The slots run from 0 to `slots - 1`. Postings without a company go to `default_slot`.
    """

    headquarters: DataFrame
    fallback_cities: DataFrame
    slots: int = 16
    default_slot: int = 1


def with_company_city(df: DataFrame, locations: EmployerLocations) -> DataFrame:
    """Set `city` from each row's `company`, recording the resolution method in `resolved_by`."""
    headquarters = locations.headquarters.select(
        F.col("company").alias("_name"), F.col("city").alias("_headquarters")
    )
    fallbacks = locations.fallback_cities.select(
        F.col("slot").alias("_slot"), F.col("city").alias("_fallback")
    )
    missing_name = F.col("_name").isNull()
    missing_hq = F.col("_headquarters").isNull()
    slot = F.when(missing_name, locations.default_slot).when(
        missing_hq, codepoint_bucket("_name", locations.slots)
    )
    resolved_by = (
        F.when(missing_name, "default")
        .when(missing_hq, "fallback")
        .otherwise("headquarters")
    )
    return (
        df.withColumn("_name", strip_whitespace("company"))
        .join(headquarters, "_name", "left")
        .withColumn("_slot", slot)
        .join(fallbacks, "_slot", "left")
        .withColumns(
            {
                "city": F.coalesce("_headquarters", "_fallback"),
                "resolved_by": resolved_by,
            }
        )
        .drop("_name", "_headquarters", "_slot", "_fallback")
    )


def resolve_remote_cities(
    postings: DataFrame, locations: EmployerLocations
) -> DataFrame:
    """Replace a `Remote` or null city with the employer's city.

    The original city is kept as `posted_city`. The tier is unchanged and the work mode is ignored.
    The headquarters table may be too large to broadcast, so only remote rows are joined to it. To
    avoid skew, employers that are hot keys are resolved once and broadcast instead.
    """
    local, remote = _split_local_and_remote(postings)
    resolved = local.withColumn("resolved_by", F.lit("posting"))
    hot_employers = find_hot_keys(remote, "company", _HOT_EMPLOYER_MIN_POSTINGS)
    if hot_employers is not None:
        hot_lookup = broadcast_if_small(with_company_city(hot_employers, locations))
        resolved = resolved.unionByName(
            join_null_safe(remote.drop("city"), hot_lookup, ["company"])
        )
        remote = join_null_safe(
            remote, hot_lookup.select("company"), ["company"], "left_anti"
        )
    return resolved.unionByName(with_company_city(remote, locations))


def aggregate_by_resolved_city(
    postings: DataFrame, locations: EmployerLocations, *keys: str
) -> DataFrame:
    """Return partial aggregates by resolved `city`, `posted_city` and `keys`.

    Cities are resolved as in `resolve_remote_cities`. Remote postings are pre-aggregated before the
    lookup, so even the largest employer contributes only a few rows to the join.
    """
    local, remote = _split_local_and_remote(with_measures(postings))
    resolved = with_company_city(
        roll_up(remote, "company", "posted_city", *keys), locations
    )
    columns = ("city", "posted_city", *keys, *MEASURES)
    return local.selectExpr(*columns).union(resolved.selectExpr(*columns))


def geocode_cities(df: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Add `lat` and `lon`, dropping rows whose city is missing either coordinate."""
    return df.join(coordinates.dropna(subset=["lat", "lon"]), "city")


def _split_local_and_remote(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    city = F.col("city")
    df = postings.withColumn("posted_city", city)
    return df.filter(city != REMOTE), df.filter((city == REMOTE) | city.isNull())
