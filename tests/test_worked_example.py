"""Tests against hand-calculated values for the 22 transactions in ``make_worked_example``."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from shelfcast.plans.baseline_forecasts import active_pairs
from shelfcast.settings import DEFAULTS
from tests.comparison import to_sorted_tuples


@pytest.mark.runs("feature_table", "example")
def test_weeks_start_on_monday_and_calendar_features_use_first_sale_date(result):
    assert to_sorted_tuples(
        result,
        "store_id",
        "product_id",
        "week_start",
        "quantity_sum",
        "month",
        "week_of_year",
    ) == [
        (1, 10, date(2022, 10, 3), 2, 10, 40),
        (1, 10, date(2022, 10, 10), 4, 10, 41),
        (1, 10, date(2022, 10, 31), 6, 11, 44),
        (1, 10, date(2022, 12, 5), 8, 12, 49),
        (1, 10, date(2022, 12, 26), 10, 12, 52),
        (2, 11, date(2021, 12, 27), 3, 1, 52),
        (2, 17, date(2022, 11, 14), 0.12, 11, 46),
        (9, 10, date(2022, 9, 26), 5, 10, 39),
    ]


@pytest.mark.runs("feature_table", "example")
def test_lags_skip_zero_sales_weeks_and_rolling_stats_require_four_observations(result):
    rows = to_sorted_tuples(
        result,
        "store_id",
        "lag_1",
        "lag_2",
        "lag_3",
        "lag_4",
        "rolling_mean_4",
        "rolling_std_4",
    )
    assert [row[1:] for row in rows if row[0] == 1] == [
        (0, 0, 0, 0, 0, 0),
        (2, 0, 0, 0, 0, 0),
        (4, 2, 0, 0, 0, 0),
        (6, 4, 2, 0, 0, 0),
        (8, 6, 4, 2, 5, pytest.approx(2.581989)),
    ]


@pytest.mark.runs("consolidated_sales", "example")
def test_consolidated_sales_fills_missing_attributes_and_keeps_unmatched_stores(result):
    assert set(
        to_sorted_tuples(
            result, "store_id", "product_id", "status", "premise", "store_category"
        )
    ) == {
        (1, 10, "Core", "On", "Bar"),
        (2, 11, "Unknown", "Off", "Desconhecido"),
        (2, 17, "allocated", "Off", "Desconhecido"),
        (9, 10, "Core", "Desconhecido", "Desconhecido"),
    }


@pytest.mark.runs("rejected_transactions", "example")
def test_rejected_transactions_include_reason(result):
    assert Counter(result["reason"].to_pylist()) == {
        "unknown_product": 1,
        "excluded_status": 4,
        "bad_quantity": 4,
        "bad_net_value": 1,
        "bad_gross_value": 1,
        "bad_discount": 1,
    }


@pytest.mark.runs("sold_products", "example")
def test_sold_products_counts_include_invalid_sales(result):
    assert to_sorted_tuples(result, "product_id", "transaction_count") == [
        (10, 14),
        (11, 1),
        (17, 2),
    ]


@pytest.mark.runs("stage_counts", "example")
def test_stage_counts(result):
    assert dict(to_sorted_tuples(result)) == {
        "raw": 22,
        "sellable": 17,
        "sold_products": 3,
        "clean": 10,
        "history": 10,
        "weekly": 8,
        "series": 4,
        "active_pairs": 3,
        "forecast_rows": 15,
    }


@pytest.mark.runs("baseline_forecast", "example")
def test_baseline_feeds_rounded_forecasts_back(result):
    quantities = [
        row[-1]
        for row in to_sorted_tuples(
            result, "store_id", "product_id", "week", "quantity"
        )
    ]
    assert quantities == [7, 8, 8, 8, 8, *[3] * 5, *[0] * 5]


@pytest.mark.parametrize(
    ("year", "pairs"), [(None, [(1, 10), (2, 11), (2, 17)]), (2022, [(1, 10), (2, 17)])]
)
def test_active_pairs_are_filtered_by_week_start_year(spark, input_dirs, year, pairs):
    active_pairs_df = active_pairs(
        spark, input_dirs["example"], settings=replace(DEFAULTS, active_year=year)
    )
    assert to_sorted_tuples(active_pairs_df, "store_id", "product_id") == pairs
