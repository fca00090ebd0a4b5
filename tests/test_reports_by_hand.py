"""Tests that check reports on the ``make_three_series`` dataset against hand-calculated values."""

import math
from datetime import date

import numpy as np
import pytest
from pytest import approx

from shelfcast.columns import HISTORY_FEATURES, SERIES_KEY, WEEKLY_KEY
from tests.comparison import to_sorted_tuples


def runs(job):
    return pytest.mark.runs(job, "three")


@runs("forecast_accuracy")
def test_forecast_accuracy_sums_row_level_absolute_errors(result):
    assert to_sorted_tuples(result) == [
        (0, 11, 16, 46, 40, approx(40 / 16), approx(4 / 14)),
        (1, 2, 8, 8, 6, approx(6 / 8), approx(3 / 8)),
        (2, 3, 2, 9, 11, approx(11 / 2), 0),
        (3, 2, 6, 10, 4, approx(4 / 6), approx(1 / 6)),
        (4, 2, 0, 10, 10, approx(10e9), 0),
        (5, 2, 0, 9, 9, approx(9e9), 0),
    ]


@runs("accuracy_by_segment")
def test_segment_accuracy_separates_over_and_under_forecast(result):
    segments = {row[:2]: row[2:] for row in to_sorted_tuples(result)}
    assert segments["category", "Wine"] == (6, 16, 20, 5, approx(25 / 16))
    assert segments["premise", "Off"] == (6, 2, 15, 2, approx(17 / 2))
    assert segments["status", "Desconhecido"] == (5, 0, 15, 0, approx(15e9))
    assert segments["manufacturer", "Maker"] == (11, 16, 35, 5, approx(40 / 16))


@runs("worst_forecast_pairs")
def test_worst_pairs_are_ranked_within_category(result):
    assert to_sorted_tuples(result) == [
        ("Beer", 1, 2, 11, 0, 15, 15, 1),
        ("Wine", 1, 1, 10, 14, 31, 23, approx(23 / 25)),
        ("Wine", 2, 2, 10, 2, 0, 2, approx(2 / 25)),
    ]


@runs("baseline_backtest")
def test_backtest_scores_only_pairs_active_in_preceding_quarter(result):
    forecasts = {date(2022, 9, 19): 4, date(2022, 10, 24): 4, date(2022, 11, 28): 3}
    assert to_sorted_tuples(result) == [
        (origin, week, 1, 0, units, units, approx(units * 1e9), 0)
        for origin, units in forecasts.items()
        for week in range(1, 6)
    ]


@runs("one_step_wmape")
def test_one_step_wmape_treats_missing_history_as_zero_forecast(result):
    assert to_sorted_tuples(result) == [
        ("lag_1", 0, 7, 29, 17, approx(17 / 29)),
        ("lag_1", 8, 1, 4, 4, approx(1)),
        ("lag_1", 11, 2, 5, 5, approx(1)),
        ("lag_1", 12, 4, 20, 8, approx(8 / 20)),
        ("rolling_mean_4", 0, 7, 29, 26, approx(26 / 29)),
        ("rolling_mean_4", 8, 1, 4, 4, approx(1)),
        ("rolling_mean_4", 11, 2, 5, 5, approx(1)),
        ("rolling_mean_4", 12, 4, 20, 17, approx(17 / 20)),
    ]


@runs("active_rule_coverage")
def test_longer_lookback_increases_coverage(result):
    assert to_sorted_tuples(result) == [
        ("fourth_quarter", 2, False, 1, 1, 14, 14 / 16),
        ("last_13", 2, False, 1, 1, 14, 14 / 16),
        ("last_26", 3, False, 2, 0, 16, 1),
        ("last_4", 1, False, 1, 1, 14, 14 / 16),
        ("last_52", 3, False, 2, 0, 16, 1),
        ("last_8", 2, False, 1, 1, 14, 14 / 16),
    ]


@runs("planner_forecast_audit")
def test_audit_counts_each_entry_once_under_first_failed_check(result):
    assert to_sorted_tuples(result) == [
        ("house_baseline", 3, 0, 1, 0, 0, 2, 0, 1, "within"),
        ("supply_desk", 6, 1, 0, 1, 1, 3, 1, 2, "within"),
    ]


@runs("planner_leaderboard")
def test_leaderboard_counts_unforecast_sales_as_error(result):
    assert to_sorted_tuples(result) == [
        ("house_baseline", 16, 8, 8, approx(8 / 16), 2, False),
        ("supply_desk", 16, 18, 6, approx(6 / 16), 1, True),
    ]


@runs("planner_consensus")
def test_consensus_weights_blend_forecasts_to_match_actual(result):
    assert [row[1:] for row in to_sorted_tuples(result)] == [
        approx((0.25, 5 / 10, 3 / 6, 2 / 10, 1.5 / 6), abs=1e-3),
        approx((0.75, 3 / 10, 3 / 6, 2 / 10, 1.5 / 6), abs=1e-3),
    ]


@runs("target_encoding")
def test_target_encoding_uses_only_prior_weeks(result):
    means = {row[:3]: row[3:] for row in to_sorted_tuples(result)}
    assert means[2, 10, date(2022, 8, 1)] == (0, 0, 0, 0, 0)
    assert means[2, 11, date(2022, 11, 21)] == approx((4, 4, 4, 4, 4))
    assert means[1, 10, date(2022, 11, 28)] == approx((3.5, 3.5, 74 / 21, 74 / 21, 3.5))
    assert means[1, 10, date(2022, 12, 5)] == approx((3, 62 / 21, 3, 3, 3))


@runs("dense_weekly_features")
def test_dense_lags_count_calendar_weeks(result):
    assert len(result) == 5 + 6 + 22
    assert [row[3:] for row in to_sorted_tuples(result) if row[:2] == (2, 11)] == [
        (True, 3, 0, 0, 0, 0, 0, 0),
        (False, 0, 3, 0, 0, 0, 0, 0),
        (False, 0, 0, 3, 0, 0, 0, 0),
        (False, 0, 0, 0, 3, 0, 0, 0),
        (False, 0, 0, 0, 0, 3, 0.75, 1.5),
        (False, 0, 0, 0, 0, 0, 0, 0),
    ]


@runs("history_with_forecast")
def test_lags_continue_from_history_into_forecast(result):
    rows = to_sorted_tuples(
        result,
        *WEEKLY_KEY,
        "is_forecast",
        "quantity_sum",
        "net_value_sum",
        *HISTORY_FEATURES
    )
    assert len(rows) == 7 + 10
    assert [row[2:] for row in rows[4:7]] == [
        (date(2022, 12, 26), False, 10, 9, 6, 2, 2, 2, 3, 2),
        (date(2023, 1, 2), True, 5, None, 10, 6, 2, 2, 5, approx(math.sqrt(44 / 3))),
        (
            date(2023, 1, 9),
            True,
            6,
            None,
            5,
            10,
            6,
            2,
            5.75,
            approx(math.sqrt(32.75 / 3)),
        ),
    ]


@runs("feature_correlations")
def test_spearman_correlation_averages_tied_ranks(result):
    quantities = [2, 2, 2, 6, 10, 3, 4]
    lags = [0, 2, 2, 2, 6, 0, 0]
    quantity_ranks = [2, 2, 2, 6, 7, 4, 5]
    lag_ranks = [2, 5, 5, 5, 7, 2, 2]
    expected = (
        7,
        np.corrcoef(quantities, lags)[0, 1],
        np.corrcoef(quantity_ranks, lag_ranks)[0, 1],
    )
    assert {row[0]: row[1:] for row in to_sorted_tuples(result)}["lag_1"] == approx(
        expected
    )


@runs("feature_drift")
def test_feature_drift_reports_ks_statistic(result):
    features = {row[0]: row[1:] for row in to_sorted_tuples(result)}
    assert features["lag_1"] == approx((12 / 7, 6.5, 6 / 7))
    assert features["rolling_mean_4"] == approx((3 / 7, 2.5, 1 / 2))


@runs("seasonal_index")
def test_seasonal_index_is_normalized_over_52_weeks(result):
    weeks = {row[:2]: row[2:] for row in to_sorted_tuples(result)}
    assert len(weeks) == 2 * 52
    assert (weeks["Beer", 46], weeks["Beer", 47]) == ((0, 0, 0), (3, 1, approx(52)))
    assert (weeks["Wine", 31], weeks["Wine", 52]) == ((4, 1, 8), (10, 1, 20))


@runs("series_profile")
def test_series_profile_reports_run_lengths_and_dispersion(result):
    assert to_sorted_tuples(result) == [
        (
            1,
            10,
            5,
            date(2022, 11, 28),
            date(2022, 12, 26),
            5,
            0,
            0,
            approx(4.4),
            2,
            approx(math.sqrt(12.8)),
        ),
        (2, 10, 1, date(2022, 8, 1), date(2022, 8, 1), 1, 0, 21, 4, 4, None),
        (2, 11, 1, date(2022, 11, 21), date(2022, 11, 21), 1, 0, 5, 3, 3, None),
    ]


@runs("monthly_sales_rollup")
def test_monthly_totals_are_consistent_across_grains(result):
    beer = (1, 1, 3, 10, 9, 1, 0.1)
    wine = (1, 1, 2, 10, 9, 1, 0.1)
    assert [
        row[1:] for row in to_sorted_tuples(result) if row[0] == date(2022, 11, 1)
    ] == [
        ("category", "Beer", "ALL", *beer),
        ("category", "Wine", "ALL", *wine),
        ("category_premise", "Beer", "Off", *beer),
        ("category_premise", "Wine", "On", *wine),
        ("premise", "ALL", "Off", *beer),
        ("premise", "ALL", "On", *wine),
        ("total", "ALL", "ALL", 2, 2, 5, 20, 18, 2, 0.1),
    ]
    assert to_sorted_tuples(result)[-1] == (
        date(2022, 12, 1),
        "total",
        "ALL",
        "ALL",
        4,
        1,
        20,
        40,
        36,
        4,
        0.1,
    )


@runs("forecast_rollup")
def test_weekly_forecast_rolls_up_by_brand_and_manufacturer(result):
    assert to_sorted_tuples(result)[:4] == [
        (1, "brand", "Maker", "Pale", 3, 1, 1),
        (1, "brand", "Maker", "Red", 5, 1, 1),
        (1, "manufacturer", "Maker", "ALL", 8, 2, 2),
        (1, "total", "ALL", "ALL", 8, 2, 2),
    ]


@runs("null_counts")
def test_nulls_and_nans_are_counted_separately(result):
    counts = {row[:2]: row[2:] for row in to_sorted_tuples(result)}
    assert counts["pos_transactions", "quantity"] == (10, 0, 1)
    assert counts["pos_transactions", "internal_store_id"] == (10, 1, 0)
    assert counts["pos_transactions", "ALL"] == (90, 11, 1)
    assert counts["stores", "ALL"] == (8, 3, 0)


@runs("numeric_ranges")
def test_numeric_ranges_ignore_missing_values_and_do_not_downcast_ids(result):
    ranges = {row[:2]: row[2:] for row in to_sorted_tuples(result)}
    assert ranges["pos_transactions", "quantity"] == (2, 11, "float")
    assert (ranges["stores", "pdv"], ranges["stores", "zipcode"]) == (
        (1, 2, "bigint"),
        (7, 7, "int"),
    )


@runs("repeated_transactions")
def test_duplicates_must_match_on_all_columns(result):
    assert to_sorted_tuples(result, *SERIES_KEY, "txn_date", "quantity", "copies") == [
        (2, 10, date(2022, 8, 1), 2, 2)
    ]


@runs("status_filter_impact")
def test_reports_share_of_valid_sales_per_status(result):
    assert to_sorted_tuples(result) == [
        ("Core", False, 1, 7, 26, 63, 26 / 40),
        ("Discontinued", True, 1, 1, 11, 9, 11 / 40),
        ("Unknown", False, 1, 1, 3, 9, 3 / 40),
    ]
