"""Edge-case tests for column expressions."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from shelfcast.functions.amounts import (
    is_false_or_null,
    is_valid_measure,
    mean_in_units,
    to_amount,
    to_units,
    wmape,
)
from shelfcast.functions.calendar import horizon_week, parse_leading_date, start_of_week
from shelfcast.functions.draws import poisson_count, random_bits
from shelfcast.functions.series import history_features
from tests.inputs import create_df


def evaluate(spark, expression, schema, values):
    return [
        row[0]
        for row in create_df(spark, [(value,) for value in values], schema)
        .select(expression)
        .collect()
    ]


def test_to_amount_rounds_half_to_even_in_double_precision(spark):
    expected = {
        0.004: "0.00",
        0.125: "0.12",
        0.135: "0.14",
        1.015: "1.01",
        9999999999999998.0: "9999999999999997.44",
    }
    assert evaluate(spark, to_amount(col("x")), "x double", expected) == [
        Decimal(text) for text in expected.values()
    ]


def test_mean_in_units_rounds_exactly_at_any_magnitude(spark):
    expected = {"10.00": 2, "10.01": 3, "14.00": 4, "36000000000000002.00": 9 * 10**15}
    expected["36000000000000002.01"] = 9 * 10**15 + 1
    actual = evaluate(
        spark, mean_in_units(col("x"), 4), "x decimal(28,2)", map(Decimal, expected)
    )
    assert actual == list(expected.values())


def test_to_units_rounds_half_to_even_and_clips_at_zero(spark):
    assert evaluate(
        spark, to_units(col("x")), "x double", [6.5, 7.5, 0.49, -0.5, -3.0]
    ) == [6, 8, 0, 0, 0]


@pytest.mark.parametrize(
    ("measure", "zero_fails"), [("quantity", True), ("discount", False)]
)
def test_missing_and_out_of_range_measures_fail_validation(spark, measure, zero_fails):
    expected = {
        None: True,
        math.nan: True,
        math.inf: True,
        1e16: True,
        -1.0: True,
        0.0: zero_fails,
        0.001: False,
    }
    assert evaluate(
        spark,
        is_false_or_null(is_valid_measure(measure)),
        f"{measure} double",
        expected,
    ) == list(expected.values())


@pytest.mark.parametrize(
    ("rows", "expected"), [([(10, 8), (0, 1), (5, 5)], 0.2), ([(0, 1)], 1e9), ([], 0)]
)
def test_wmape(spark, rows, expected):
    wmape_df = create_df(spark, rows, "actual double, predicted double").agg(
        wmape(col("actual"), col("predicted"))
    )
    assert wmape_df.first()[0] == pytest.approx(expected)


def test_parse_leading_date_accepts_only_valid_iso_dates(spark):
    valid = {
        "2023-01-05T18:30:00": date(2023, 1, 5),
        "0001-01-01": date(1, 1, 1),
        "2024-02-29": date(2024, 2, 29),
    }
    invalid = [
        None,
        "",
        "05/01/2023",
        "2023-01",
        "2023-02-30",
        " 2023-01-05",
        "2023-1-5",
        "0000-01-01",
    ]
    actual = evaluate(
        spark, parse_leading_date("text"), "text string", [*valid, *invalid]
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_week_runs_from_monday_to_sunday(spark):
    days = [date(2023, 1, 1), date(2023, 1, 2), date(2023, 1, 8), date(2023, 1, 9)]
    assert evaluate(spark, start_of_week("day"), "day date", days) == [
        date(2022, 12, 26),
        days[1],
        days[1],
        days[3],
    ]
    assert evaluate(spark, horizon_week("day", date(2023, 1, 2)), "day date", days) == [
        0,
        1,
        1,
        2,
    ]


def test_rolling_std_of_constant_values_is_exactly_zero(spark):
    rolling_std = history_features([col("x")] * 4)["rolling_std_4"]
    assert evaluate(spark, rolling_std, "x double", [0.1, 1e15 + 0.3, 7.07]) == [
        0,
        0,
        0,
    ]


def test_history_features_support_any_window_size(spark):
    features_df = (
        spark.range(1)
        .withColumns(history_features([lit(5), lit(3), lit(1)]))
        .drop("id")
    )
    assert features_df.first().asDict() == {
        "lag_1": 5,
        "lag_2": 3,
        "lag_3": 1,
        "rolling_mean_3": 3,
        "rolling_std_3": 2,
    }


def test_bootstrap_counts_follow_poisson_distribution(spark):
    num_samples = 200_000
    counts = dict(
        spark.range(num_samples)
        .groupBy(poisson_count(random_bits(["id"], 1, "test")))
        .count()
        .collect()
    )
    for k in range(5):
        assert counts[k] / num_samples == pytest.approx(
            math.exp(-1) / math.factorial(k), abs=0.004
        )
