"""Shared fixtures: the Spark session and a small market dataset with edge-case rows."""

import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from payatlas.market import Market
from payatlas.models.archetypes import city_clusters
from payatlas.schemas import TABLE_TYPES
from payatlas.session import build_session
from payatlas.storage import materialize
from tests.support import DEFAULT_POSTING, data_folder

# All of these rows are synthetic test data.
EDGE_CASE_POSTINGS = [
    {"job_id": None, "city": "Nameless", "location_tier": "Tier 3"},
    {"job_title": None, "experience_level": None, "work_mode": None, "industry": None},
    {
        "job_title": "",
        "city": "",
        "company": " ",
        "industry": "",
        "skills_required": "  ",
    },
    {"job_title": "*", "skills_required": ",,SQL,\tSQL\u00a0, \x1fGo\u2003,"},
    {
        "job_title": "\uff5e",
        "city": "\uff5e",
        "salary_lpa": 1.005,
        "skills_required": "\uff5e,Go",
    },
    {"job_title": "\U0001f680", "city": "\U0001f680", "salary_lpa": -15.125},
    {"city": "Remote", "company": None, "location_tier": None},
    {"city": "Remote", "company": "\u3000\t"},
    {"city": "Remote", "company": "\u00a0Rocket \U0001f680"},
    {"date_posted": "2024-02-30", "company_rating": None},
    {"date_posted": "2024-1-5"},
    {"date_posted": "2024-01-05\n"},
    {"date_posted": "2023-02-28", "received_at": datetime.datetime(2023, 4, 1)},
    {"job_id": 7, "salary_lpa": None, "skills_required": "Lent"},
    *(
        {"skills_required": ",".join(f"Long {i}" for i in range(n, 60))}
        for n in range(6)
    ),
]
# Hot key: a single job ID, city and employer account for about a third of all rows.
SKEWED_POSTINGS = [
    {
        "job_id": 1,
        "city": "Remote",
        "job_title": f"Role {i % 3}",
        "work_mode": ("Remote", "Hybrid")[i % 2],
        "salary_lpa": 10 + i % 13,
        "skills_required": None if i % 100 else f"SQL, Tool {i % 7}",
    }
    for i in range(1000)
]
EDGE_CASE_ROWS = {
    "raw_postings": [
        {"job_id": i, **DEFAULT_POSTING, **overrides}
        for i, overrides in enumerate(EDGE_CASE_POSTINGS + SKEWED_POSTINGS, 2)
    ],
    "filter_sets": [
        {"filter_id": -1, "titles": [None]},
        {"filter_id": -2, "titles": ["*", "", None], "levels": [None, "Junior"]},
        {"filter_id": -3, "titles": ["Role 1"], "modes": ["Remote"]},
    ],
    "trend_views": [
        {
            "view_id": -1,
            "filter_id": 404,
            "cities": ["Alpha", None, "Alpha"],
            "industries": ["Retail", None],
            "split_by": "city",
            "grain": "Q",
        }
    ],
    "salary_profiles": [
        {"request_id": -1},
        {"request_id": -2, "city": "", "filter_id": -1},
    ]
    * 2,
    "city_requests": [
        {"request_id": -1, "expected_salary": 5.0},
        {
            "request_id": -2,
            "expected_salary": 35.0,
            "work_mode": "Remote",
            "filter_id": 404,
        },
        {
            "request_id": -3,
            "expected_salary": 10.0,
            "industry": "Retail",
            "filter_id": -3,
        },
    ],
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        # The suite runs hundreds of tiny queries, too short to benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def collected_plans(spark, monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of each DataFrame collected during a test."""
    plans, df_class = [], type(spark.range(0))
    original_collect = df_class.collect

    def explain_and_collect(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", explain_and_collect)
    return plans


@pytest.fixture(scope="session")
def market(spark, tmp_path_factory) -> Market:
    """Build a Market from the smallest shared dataset plus the edge-case rows."""
    data_dir = tmp_path_factory.mktemp("market")
    for name in TABLE_TYPES:
        source = Path(data_folder("sf0.001")) / f"{name}.parquet"
        base_table = pq.read_table(source)
        edge_cases = pa.Table.from_pylist(
            EDGE_CASE_ROWS.get(name, []), base_table.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), data_dir / source.name
        )
    return Market(spark, str(data_dir))


@pytest.fixture(scope="session")
def clusters(market):
    return materialize(city_clusters(market.city_mart))
