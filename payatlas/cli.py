"""Run the library's jobs and queries from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.explorer import Explorer
from payatlas.market import Market
from payatlas.models.archetypes import city_profiles
from payatlas.models.salary import SalaryModel
from payatlas.operators.estimates import format_estimate_cards, salary_estimates
from payatlas.operators.recommendations import CityRecommender
from payatlas.plans.analysis import run_analysis
from payatlas.plans.application import exports_to_dashboard, serve_dashboard_tabs
from payatlas.plans.dashboard import load_dashboard, write_snapshot
from payatlas.plans.deliveries import IndustryTrends, LatestPostings
from payatlas.plans.refresh import (
    open_tables,
    open_warehouse,
    refresh_database_mart,
    refresh_from_csv,
)
from payatlas.queries import (
    archetypes,
    cities,
    dashboard,
    postings,
    previews,
    recommendations,
    salaries,
    skills,
    trends,
)
from payatlas.schemas import table_schema
from payatlas.session import build_session
from payatlas.sources.database import Database
from payatlas.sources.tables import CITY_CLUSTERS
from payatlas.streaming import answers, marts
from payatlas.streaming.archetype_changes import track_archetype_changes
from payatlas.streaming.ingest import ingest_exports
from payatlas.streaming.jobs import StreamJob, read_table_stream

_QUERY_MODULES = (
    postings,
    cities,
    trends,
    skills,
    archetypes,
    salaries,
    recommendations,
    dashboard,
    previews,
)
QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_VIEWS = {
    "kpis": Explorer.kpis,
    "cities": Explorer.city_table,
    "map": Explorer.map_points,
    "months": Explorer.monthly_salaries,
    "top-paying-skills": Explorer.top_paying_skills,
    "top-demand-skills": Explorer.top_demand_skills,
}
_MAX_DISPLAY_ROWS = 50
_PATH_ARG_HELP = {
    "data": "folder of the input tables, or of a warehouse",
    "exports": "CSV file or folder of posting exports",
    "costs": "CSV file of living costs",
    "warehouse": "folder of the built tables",
    "model": "folder of the salary model",
    "postings": "Parquet file or folder of raw postings",
    "inbox": "folder in which new files arrive",
    "store": "folder for the job's tables and progress",
}


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made queries."""
    return QUERIES[args.name](spark, args.data)


def explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show one view of the postings with the chosen titles, levels and modes."""
    return _VIEWS[args.view](_build_explorer(spark, args))


def skill_gaps(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the core, niche and premium skills of one job title."""
    return _build_explorer(spark, args).skill_gaps(args.role)


def trend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Track hiring and pay over time for chosen cities and industries."""
    return _build_explorer(spark, args).trend(
        args.cities, args.industries, args.split_by, args.grain
    )


def city_archetypes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show pay against expenses for the chosen postings, with each city's stored archetype."""
    return _build_explorer(spark, args).archetypes(_read_city_clusters(spark, args))


def estimate_one(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the estimate card of one city, level, industry and work mode, with a stored model."""
    scorer = SalaryModel.load(spark, args.model).score
    profile = args.city, args.level, args.industry, args.mode
    answer = _build_explorer(spark, args).estimate(scorer, *profile)
    return format_estimate_cards(answer.withColumn("request_id", F.lit(0))).drop(
        "request_id"
    )


def recommend_one(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the best cities for one target salary, industry and work mode."""
    scorer = SalaryModel.load(spark, args.model).score
    clusters = _read_city_clusters(spark, args)
    return _build_explorer(spark, args).recommend(
        scorer, clusters, args.target, args.industry, args.mode
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV exports and build the city mart in a warehouse, which may be a JDBC URL."""
    tables = open_tables(spark, args.warehouse)
    return refresh_from_csv(tables, args.exports, args.costs, args.irregular)


def run_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load, build and analyse, and show the city view for all saved filter sets."""
    tables = open_tables(spark, args.warehouse)
    return exports_to_dashboard(tables, args.exports, args.costs, args.data)


def tabs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer all dashboard tabs from the tables at $PAYATLAS_WAREHOUSE, or else from the files."""
    data = load_dashboard(spark, args.exports, args.costs)
    return serve_dashboard_tabs(data.market(args.data), open_tables(spark, args.store))


def refresh_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the city mart from the raw table of a database, and store it there."""
    return refresh_database_mart(Database.from_environment(spark, args.url))


def analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank, cluster and explain the cities of a warehouse, which may be a JDBC URL."""
    return run_analysis(open_tables(spark, args.warehouse)).orderBy("rank")


def snapshot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the dashboard's datasets for all saved filter sets."""
    return write_snapshot(
        Market(spark, args.data), open_warehouse(spark, args.warehouse)
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the salary model and store it."""
    SalaryModel.fit(Market(spark, args.data).postings).save(spark, args.model)


def estimate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer all salary requests with a stored model."""
    market = Market(spark, args.data)
    model = SalaryModel.load(spark, args.model)
    context = market.profile_tallies, market.costs, market.filter_sets
    return salary_estimates(market.table("salary_profiles"), model.score, *context)


def recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer all city requests with a stored model and stored archetypes."""
    profiles = city_profiles(_read_city_clusters(spark, args))
    requests = Market(spark, args.data).table("city_requests")
    return _build_recommender(spark, args).recommend(requests, profiles)


def deliver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge one delivery into the latest postings and the quarterly industry trends."""
    raw = spark.read.schema(table_schema("raw_postings")).parquet(args.postings)
    LatestPostings(spark, f"{args.store}/latest_postings").add(args.name, raw)
    industry_trends = IndustryTrends(spark, f"{args.store}/industry_trends")
    industry_trends.add(args.name, raw)
    return industry_trends.read()


def stream_exports(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    """Load CSV exports as they arrive."""
    return ingest_exports(spark, args.inbox, args.store, args.files_per_batch)


def stream_postings(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    """Keep a table current as raw postings arrive."""
    market = Market(spark, args.data)
    raw = read_table_stream(spark, "raw_postings", args.inbox, args.files_per_batch)
    match args.table:
        case "cities":
            return marts.track_city_economics(raw, market.costs, args.store)
        case "trends":
            return marts.track_market_trends(raw, market.locations, args.store)
        case "skills":
            return marts.track_skill_demand(raw, args.store)
        case _:
            return track_archetype_changes(raw, market.costs, args.store)


def stream_requests(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    """Answer salary or city requests as they arrive, with a stored model."""
    requests = read_table_stream(spark, args.table, args.inbox, args.files_per_batch)
    if args.table == "city_requests":
        return answers.serve_city_requests(
            requests, _build_recommender(spark, args), args.store
        )
    return answers.serve_salary_requests(
        requests, SalaryModel.load(spark, args.model), args.store
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser, with one subcommand per function above."""
    parser = argparse.ArgumentParser(prog="payatlas", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *paths: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for path in paths:
            options.add_argument(f"--{path}", required=True, help=_PATH_ARG_HELP[path])
        options.add_argument(
            "--out", help="write the result to this new Parquet folder"
        )
        return options

    def add_selection(command: Callable, *paths: str) -> argparse.ArgumentParser:
        options = add(command, "data", *paths)
        for values in ("titles", "levels", "modes"):
            options.add_argument(
                f"--{values}", nargs="+", default=(), help="default: all"
            )
        return options

    def add_stream(command: Callable, *paths: str) -> argparse.ArgumentParser:
        options = add(command, "inbox", "store", *paths)
        options.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        options.add_argument("--files-per-batch", type=int)
        return options

    add(query, "data").add_argument("name", choices=sorted(QUERIES), metavar="name")
    add(refresh, "exports", "costs", "warehouse").add_argument(
        "--irregular",
        action="store_true",
        help="files differ in columns, or records span lines",
    )
    add(run_all, "exports", "costs", "warehouse", "data")
    add(tabs, "exports", "costs", "data", "store")
    add(refresh_database).add_argument(
        "--url", help="JDBC URL; default: $PAYATLAS_JDBC_URL"
    )
    add(analyse, "warehouse")
    add(snapshot, "data", "warehouse")
    add(train, "data", "model")
    add(estimate, "data", "model")
    add(recommend, "data", "model", "warehouse")
    add(deliver, "postings", "store").add_argument(
        "name", help="a name that counts only once"
    )

    add_selection(explore).add_argument("view", choices=_VIEWS)
    add_selection(skill_gaps).add_argument(
        "--role", help="default: the most mentioned title"
    )
    add_selection(city_archetypes, "warehouse")
    card = add_selection(estimate_one, "model")
    for field in ("city", "level", "industry", "mode"):
        card.add_argument(f"--{field}", required=True)
    wish = add_selection(recommend_one, "model", "warehouse")
    wish.add_argument(
        "--target", type=float, required=True, help="target salary in LPA"
    )
    for field in ("industry", "mode"):
        wish.add_argument(f"--{field}", required=True)
    view = add_selection(trend)
    for values in ("cities", "industries"):
        view.add_argument(f"--{values}", nargs="+", required=True)
    view.add_argument("--split-by", choices=("city", "industry"), default="city")
    view.add_argument(
        "--grain", choices=("M", "Q"), default="M", help="months or quarters"
    )

    add_stream(stream_exports)
    tracked = ("cities", "trends", "skills", "archetypes")
    asked = ("salary_profiles", "city_requests")
    add_stream(stream_postings, "data").add_argument("table", choices=tracked)
    add_stream(stream_requests, "data", "model").add_argument("table", choices=asked)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, and show the first rows of its result or write all of them."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    result = args.command(SparkSession.getActiveSession() or build_session(), args)
    if isinstance(result, StreamJob):
        result.start(args.every).awaitTermination()
        result = result.read()
    if result is None:
        return
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_explorer(spark: SparkSession, args: argparse.Namespace) -> Explorer:
    return Explorer(Market(spark, args.data), args.titles, args.levels, args.modes)


def _read_city_clusters(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return open_tables(spark, args.warehouse).read(CITY_CLUSTERS)


def _build_recommender(
    spark: SparkSession, args: argparse.Namespace
) -> CityRecommender:
    market = Market(spark, args.data)
    model = SalaryModel.load(spark, args.model)
    return CityRecommender.of(
        market.postings, market.filter_sets, market.costs, model.score
    )
