"""Test parsing of CSV exports and cost files. The malformed lines are synthetic test data."""

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from payatlas.schemas import EXPORT_TYPES
from payatlas.sources import csv_files
from payatlas.sources.csv_files import (
    ExportLines,
    HeaderError,
    read_costs_csv,
    read_postings_csv,
)
from payatlas.sources.irregular_csv import read_irregular_csv
from tests.support import make_df, collect_sorted, table, write_export

COST_HEADER = (
    "CITY,LOCATION_TIER,NUMBEO_INDEX,COST_OF_LIVING_INDEX,ESTIMATED_EXPENSES_LPA"
)


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(5)
    alphabet = ['"', '"', ",", "\\", " ", "\t", "a", "#", "'", "é", "\U0001f680"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)]
    texts.append('long, "quoted" ' * 20_000)
    columns = ("job_title", "company", "job_summary")
    write_export(
        tmp_path / "export.csv", *(dict.fromkeys(columns, text) for text in texts)
    )
    loaded = collect_sorted(read_postings_csv(spark, str(tmp_path)), "job_id", *columns)
    assert loaded == [
        (job_id, text, text, text) for job_id, text in enumerate(texts, 1)
    ]


def test_quoted_and_unquoted_missing_values_become_null(spark):
    lines = [
        [f'{token},"{token}",{token} ,,,,,,"{token}",{token}']
        for token in csv_files.MISSING_VALUES
    ]
    parsed = ExportLines(
        make_df(spark, "line_text string", lines), EXPORT_TYPES
    ).parsed()
    loaded = csv_files.accepted_postings(parsed)
    assert collect_sorted(loaded, "company") == sorted(
        (f"{token} ",) for token in csv_files.MISSING_VALUES
    )
    assert set(collect_sorted(loaded.drop("company"))) == {(None,) * 12}


def test_malformed_lines_report_rejection_reason(spark):
    expected_errors = {
        "1,short": None,
        "-1" + "," * 12: None,
        '1,"a,b"' + "," * 11: None,
        "1,,,,,,,,-.5,1e1": None,
        '1,"cut off': "unbalanced quotes",
        "1" + "," * 13: "too many fields",
        "1.0": "job_id is not a number",
        '""': None,
        "  ": "job_id is not a number",
        "\0,x": "job_id is not a number",
        " 1": "job_id is not a number",
        str(2**63): "job_id is not a number",
        '1,,,,,,,,"9,5"': "salary_lpa is not a number",
        "1,,,,,,,,Infinity": "salary_lpa is not a number",
        "1,,,,,,,,1e999": "salary_lpa is not a number",
        "1,,,,,,,,5,4d": "company_rating is not a number",
    }
    lines = make_df(spark, "line_text string", ([line] for line in expected_errors))
    assert (
        dict(
            collect_sorted(
                ExportLines(lines, EXPORT_TYPES).parsed(), "line_text", "fault"
            )
        )
        == expected_errors
    )


def test_schema_follows_header_and_keeps_unknown_columns(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        '\ufeff"City","Bonus","SALARY_LPA"\r\n\r\nAlpha,7,1.5\r\n'
    )
    loaded = read_postings_csv(spark, str(tmp_path))
    assert loaded.dtypes == [
        ("city", "string"),
        ("bonus", "string"),
        ("salary_lpa", "double"),
    ]
    assert collect_sorted(loaded) == [("Alpha", "7", 1.5)]


@pytest.mark.parametrize(
    "other", ["company,city", "town,firm", "city,company\ncompany,city"]
)
def test_mismatched_header_fails_load(spark, tmp_path, other):
    (tmp_path / "a.csv").write_text("city,company" + "\nAlpha,Acme" * 9)
    (tmp_path / "b.csv").write_text(f"{other}\nBolt,Beta")
    with pytest.raises(HeaderError, match="b.csv"):
        read_postings_csv(spark, str(tmp_path))
    parsed = ExportLines.read(spark, str(tmp_path)).parsed()
    with pytest.raises(HeaderError, match="b.csv"), csv_files.accepted_and_rejected(
        parsed
    ):
        pass


def test_single_parse_yields_both_outputs_and_rejects_repeated_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("city,company\nAlpha,Acme\ncity,company")
    parsed = ExportLines.read(spark, str(tmp_path)).parsed()
    with csv_files.accepted_and_rejected(parsed) as (accepted, rejected):
        (tmp_path / "a.csv").write_text("")
        assert collect_sorted(accepted) == [("Alpha", "Acme")]
        assert collect_sorted(rejected, "line_text", "fault") == [
            ("city,company", "repeated header")
        ]


def test_irregular_csv_unions_by_name_and_infers_types_from_all_values(spark, tmp_path):
    (tmp_path / "a b.csv").write_text(
        'JOB_ID,Bonus,Note,Team\n1,5,"two\nlines, ""q"" \\",7\n'
    )
    (tmp_path / "c.csv").write_text("team,bonus,job_id,note\nNA,0.5,2, 3\n")
    loaded = read_irregular_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in loaded.dtypes] == [
        "bigint",
        "double",
        "string",
        "bigint",
    ]
    assert collect_sorted(loaded) == [
        (1, 5.0, 'two\nlines, "q" \\', 7),
        (2, 0.5, " 3", None),
    ]
    (tmp_path / "d.csv").write_text("job_id\nJ-3\n")
    with pytest.raises(SparkRuntimeException, match="job_id is not a number"):
        read_irregular_csv(spark, str(tmp_path)).collect()


def test_irregular_csv_detects_headers_without_sorting(
    spark, tmp_path, collected_plans
):
    (tmp_path / "a 100%.csv").write_text("JOB_ID,City\n1,Alpha\n")
    (tmp_path / "b.csv").write_text('job_id,city\n2,"Beta\ncity,job_id\n"\n')
    (tmp_path / "c.csv").write_text("\ncity,job_id\nGamma,3\n")
    (tmp_path / "d.csv").write_text("")
    loaded = read_irregular_csv(spark, str(tmp_path))
    assert collected_plans and not any("Sort" in plan for plan in collected_plans)
    assert collect_sorted(loaded) == [
        (1, "Alpha"),
        (2, "Beta\ncity,job_id\n"),
        (3, "Gamma"),
    ]


def test_load_report_includes_header_only_files(spark):
    header = ",".join(EXPORT_TYPES)
    records = [
        ("a", 1, header.upper()),
        ("a", 2, ""),
        ("a", 3, "1"),
        ("a", 4, "x"),
        ("b", 1, header),
    ]
    lines = table(
        spark, "posting_lines", *((i, *record) for i, record in enumerate(records))
    )
    report = collect_sorted(csv_files.load_report(lines))
    assert report == [("a", 13, header, 2, 1, 1), ("b", 13, header, 0, 0, 0)]


def test_cost_file_keeps_names_nulls_and_zeros(spark, tmp_path):
    lines = [COST_HEADER, '" A, ""B""\\",,1.5,0,', ' NA ,"",,,2']
    (tmp_path / "costs.csv").write_text("\n".join(lines))
    assert collect_sorted(read_costs_csv(spark, str(tmp_path))) == [
        (' A, "B"\\', None, 1.5, 0.0, None),
        (" NA ", "", None, None, 2.0),
    ]


def test_cost_file_with_swapped_columns_is_rejected(spark, tmp_path):
    swapped = ",".join(reversed(COST_HEADER.split(",")))
    (tmp_path / "costs.csv").write_text(f"{swapped}\n1,2,3,4,5")
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        read_costs_csv(spark, str(tmp_path)).collect()
