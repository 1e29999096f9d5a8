"""End-to-end CLI tests, from argument parsing to stored results."""

import pytest

from payatlas.cli import main
from tests.support import (
    assert_same_rows,
    postings,
    collect_sorted,
    table,
    write_export,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args, **paths):
        options = [f"--{name}={path}" for name, path in paths.items()]
        main([*args, *options, f"--out={tmp_path / 'result'}"])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


def test_query_prints_result(market, capsys):
    main(["query", "load_summary", "--data", market.folder])
    assert f"|{market.raw.count()} " in capsys.readouterr().out


def test_query_writes_result(market, run):
    assert_same_rows(
        run("query", "city_economics", data=market.folder), market.city_mart
    )


def test_trend(market, run):
    args = "--cities Alpha --industries Retail --titles * --grain Q".split()
    assert collect_sorted(run("trend", *args, data=market.folder)) == [
        ("2024Q1", "Alpha", 1, 10.0)
    ]


def test_explore(market, run):
    kpis = run("explore", "kpis", "--titles", "*", data=market.folder)
    assert collect_sorted(kpis) == [(1, 10.0, "Alpha", 6.0)]


def test_refresh_train_and_estimate_from_csv(spark, run, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    model_dir = tmp_path / "model"
    export_path = tmp_path / "export.csv"
    costs_dir = tmp_path / "costs"
    write_export(export_path, {}, {})
    table(spark, "city_costs", ("Alpha", None, 20.0, 1.0, 3.0)).write.csv(
        str(costs_dir), header=True
    )
    main(
        [
            "refresh",
            f"--exports={export_path}",
            f"--costs={costs_dir}",
            f"--warehouse={warehouse_dir}",
        ]
    )
    main(["train", f"--data={warehouse_dir}", f"--model={model_dir}"])

    table(spark, "salary_profiles", (1, "Alpha")).write.parquet(
        f"{warehouse_dir}/salary_profiles.parquet"
    )
    table(spark, "filter_sets").write.parquet(f"{warehouse_dir}/filter_sets.parquet")
    estimates = run("estimate", data=warehouse_dir, model=model_dir)
    assert collect_sorted(estimates, "predicted_salary", "savings") == [(10.0, 7.0)]


def test_deliver(market, run, tmp_path):
    postings_path = market.path("raw_postings")
    trends = run("deliver", "monday", postings=postings_path, store=tmp_path / "store")
    expected_count = market.postings.dropna(subset=["job_id", "industry"]).count()
    assert (
        sum(volume for (volume,) in collect_sorted(trends, "hiring_volume"))
        == expected_count
    )


def test_stream_exports(run, tmp_path):
    write_export(tmp_path / "inbox" / "export.csv", {}, {})
    assert (
        run(
            "stream-exports", inbox=tmp_path / "inbox", store=tmp_path / "store"
        ).count()
        == 2
    )


def test_stream_postings(market, run, tmp_path):
    paths = {
        "inbox": tmp_path / "inbox",
        "store": tmp_path / "store",
        "data": market.folder,
    }
    postings(market.spark, {}).write.parquet(str(paths["inbox"]))
    assert collect_sorted(run("stream-postings", "trends", **paths)) == [
        ("2024-01", "Alpha", 1, 10.0)
    ]
