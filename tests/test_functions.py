"""Test column expressions on edge cases and boundary values."""

import datetime
import random
import sys
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from payatlas.functions import dates, labels, money, scores, text
from tests.support import make_df


def evaluate_column_function(spark, dtype, values, function):
    df = make_df(spark, f"value {dtype}", ([value] for value in values))
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_whitespace_matches_python_isspace():
    assert set(text.WHITESPACE) == {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    }


def test_strip_whitespace_preserves_inner_space_and_zero_width_characters(spark):
    values = ["\t a b\u00a0\u3000", text.WHITESPACE, "", "\u200bx", "\u3001à"]
    assert evaluate_column_function(spark, "string", values, text.strip_whitespace) == [
        v.strip() for v in values
    ]


def test_codepoint_bucket_sums_code_points_not_bytes(spark):
    names = ["Acme", "", "é", "技研", "\U0001f680 x"]
    buckets = evaluate_column_function(
        spark, "string", names, lambda name: text.codepoint_bucket(name, 997)
    )
    assert buckets == [sum(map(ord, name)) % 997 for name in names]


def test_parse_posting_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        " 2024-02-09",
        "2024-02-09\n",
        "soon",
        None,
    ]
    date_strings = ["2024-02-29", *invalid]
    parsed = evaluate_column_function(
        spark, "string", date_strings, lambda _: dates.parse_posting_date("value")
    )
    assert parsed == [datetime.date(2024, 2, 29)] + [None] * len(invalid)


@pytest.mark.parametrize(
    ("grain", "expected"),
    [
        ("M", ["2024-03", "2024-04", "2024-12", None]),
        ("Q", ["2024Q1", "2024Q2", "2024Q4", None]),
    ],
)
def test_period_labels(spark, grain, expected):
    def format_period(date_col):
        period = dates.period_number(dates.month_number(date_col), F.lit(grain))
        return dates.period_label(period, F.lit(grain))

    input_dates = [
        *map(datetime.date.fromisoformat, ("2024-03-31", "2024-04-01", "2024-12-31")),
        None,
    ]
    assert (
        evaluate_column_function(spark, "date", input_dates, format_period) == expected
    )


@pytest.mark.parametrize(
    ("function", "rule"),
    [
        (
            money.round_half_up,
            lambda amount: amount.quantize(Decimal("0.01"), ROUND_HALF_UP),
        ),
        (money.round_half_even, lambda amount: round(float(amount) * 100) / 100),
    ],
    ids=["half up", "half even"],
)
def test_rounding_ignores_floating_point_error(spark, function, rule):
    amounts = [Decimal(thousandths) / 1000 for thousandths in range(-3000, 600_000, 35)]
    expected = [float(rule(amount)) for amount in amounts]
    # Add and subtract an offset to reproduce the floating-point error of subtracting two amounts.
    noisy = [float(amount + Decimal("7.3")) - 7.3 for amount in amounts]
    assert evaluate_column_function(spark, "double", noisy, function) == expected


def test_exact_mean_does_not_depend_on_partitioning(spark):
    cents = random.Random(1).choices(range(-100, 50_000), k=5000)
    df = make_df(spark, "pay double", ([amount / 100] for amount in cents))
    means = {
        df.repartition(n).agg(money.exact_mean("pay")).first()[0] for n in (1, 3, 7)
    }
    assert means == {sum(cents) / (100 * len(cents))}


def test_exact_mean_preserves_fractional_precision(spark):
    [mean] = evaluate_column_function(
        spark, "double", [1 / 3, None, 1e-9], lambda _: money.exact_mean("value")
    )
    assert mean == pytest.approx((1 / 3 + 1e-9) / 2, rel=1e-14)


def test_percent_difference_handles_floating_point_error_and_zero_base(spark):
    def compare_to_base(base):
        return money.percent_difference(F.lit(0.1 + 0.2), base)

    assert evaluate_column_function(
        spark, "double", [0.3, 0.0, 0.6], compare_to_base
    ) == [0.0, None, pytest.approx(-50)]


@pytest.mark.parametrize(
    ("function", "values", "expected"),
    [
        (labels.count_label, [0, 1234567], ["0", "1,234,567"]),
        (labels.money_label, [2.675, -0.001, None], ["2.68 LPA", "0.00 LPA", None]),
        (labels.percent_label, [-4.25, None], ["4.3%", None]),
        (labels.direction, [0, -0.1, None], ["above", "below", None]),
        (labels.income_band, [16, 15.99, 13.5, 13.49], ["high", None, None, "low"]),
    ],
)
def test_labels(spark, function, values, expected):
    assert evaluate_column_function(spark, "double", values, function) == expected


def test_salary_score_and_fit_at_their_thresholds(spark):
    salaries = [6.0, 4.8, 4.79, -1.0]
    target = F.lit(6.0)
    fit = evaluate_column_function(
        spark, "double", salaries, lambda value: scores.salary_fit(value, target)
    )
    score = evaluate_column_function(
        spark, "double", salaries, lambda value: scores.salary_score(value, target)
    )
    assert fit == ["meets", "slightly below", "lower", "lower"]
    assert score == pytest.approx([100, 80, 479 / 6, 0])
