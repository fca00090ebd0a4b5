"""Tests for recursive forecasting, per-series baselines and spike detection, on series short enough to verify by hand."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.amounts import to_units
from shelfcast.functions.series import history_features, recent_value_columns
from shelfcast.operators.recursion import recursive_forecast
from shelfcast.plans.analysis import demand_spikes
from shelfcast.plans.baseline_forecasts import (
    baseline_forecast,
    forecast_scaffold,
    intermittent_forecast,
    pairs_within_row_cap,
    smoothed_forecast,
)
from shelfcast.plans.stock import demand_classes, lapsed_pairs, stock_targets
from shelfcast.sales_data import SalesData
from shelfcast.settings import DEFAULTS, Horizon
from tests.comparison import to_sorted_tuples
from tests.inputs import products, series, write_inputs


def write_series(folder, *quantities_by_store):
    sales = [
        row
        for store_id, quantities in enumerate(quantities_by_store)
        for row in series(store_id, 1, quantities)
    ]
    return write_inputs(folder, pos_transactions=sales, products=products(1))


def test_recursive_forecast_feeds_back_rounded_and_clipped_custom_predictions(
    spark, input_dirs
):
    def predict_linear(states_df):
        features = history_features(recent_value_columns())
        return states_df.withColumn(
            "prediction",
            to_units(features["lag_1"] / 2 + features["rolling_mean_4"] / 2 - 2),
        )

    data = SalesData(spark, input_dirs["example"])
    forecast_df = recursive_forecast(data.active_states(data.weekly), 5, predict_linear)
    quantities = [
        row[-1]
        for row in to_sorted_tuples(
            forecast_df, "store_id", "product_id", "week", "quantity"
        )
    ]
    assert quantities == [6, 5, 4, 3, 2, *[0] * 10]


def test_horizon_supports_custom_start_and_length_without_data_leakage(spark, tmp_path):
    input_dir = write_series(tmp_path, [2, 4, 6, 8, 10, 1000], [2.5])
    settings = replace(DEFAULTS, horizon=Horizon(date(2022, 11, 7), weeks=13))
    forecast_rows = to_sorted_tuples(
        baseline_forecast(spark, input_dir, settings=settings),
        "store_id",
        "week",
        "quantity",
    )
    assert [row[-1] for row in forecast_rows] == [7, *[8] * 12, *[2] * 13]
    week_range_df = forecast_scaffold(spark, input_dir, settings=settings).agg(
        F.min("week_start"), F.max("week_start")
    )
    assert tuple(week_range_df.first()) == (date(2022, 11, 7), date(2023, 1, 30))


def test_intermittent_rate_is_order_size_divided_by_demand_interval(spark, tmp_path):
    sales = [
        *series(0, 1, [10]),
        *series(0, 1, [20, 11], first_day="2022-10-24"),
        *series(1, 1, [26]),
    ]
    input_dir = write_inputs(tmp_path, pos_transactions=sales, products=products(1))
    forecast_rows = to_sorted_tuples(
        intermittent_forecast(spark, input_dir),
        "store_id",
        "order_size",
        "gap_weeks",
        "weekly_rate",
    )
    assert forecast_rows == [pytest.approx((0, 11, 2.8, 11 / 2.8)), (1, 26, 13, 2)]


def test_smoothing_selects_high_alpha_for_level_shift_and_lowest_otherwise(
    spark, tmp_path
):
    forecast_df = smoothed_forecast(
        spark, write_series(tmp_path, [1, 11, 11], [0.3, 0.3, 0.3], [1, 11])
    )
    assert to_sorted_tuples(
        forecast_df, "store_id", "alpha", "abs_error", "forecast"
    ) == [
        pytest.approx((0, 0.9, 11, 10.9)),
        (1, 0.1, 0, 0.3),
        (2, 0.1, 10, 2),
    ]


def test_spike_detection_is_exact_at_any_magnitude(spark, tmp_path):
    at_threshold = [2, 2, 2, 6, 9]
    constant_history = [2, 2, 2, 2, 99]
    short_history = [1, 2, 3, 99]
    no_spikes = [
        at_threshold,
        [0.2, 0.2, 0.2, 0.6, 0.9],
        constant_history,
        short_history,
    ]
    input_dir = write_series(
        tmp_path, [2, 2, 2, 6, 9.01], [1, 2, 1, 2, 9.9e15], *no_spikes
    )
    assert to_sorted_tuples(
        demand_spikes(spark, input_dir), "store_id", "quantity_sum"
    ) == [(0, 9.01), (1, 9.9e15)]


def test_row_limit_keeps_complete_pairs_ranked_by_volume(spark, tmp_path):
    input_dir = write_series(tmp_path, [1], [4], [4], [0.2], [1])
    ranked_df = pairs_within_row_cap(
        spark, input_dir, settings=replace(DEFAULTS, row_limit=14)
    )
    assert to_sorted_tuples(
        ranked_df, "volume_rank", "store_id", "running_rows", "running_share", "kept"
    ) == [
        (1, 1, 5, 0.4, True),
        (2, 2, 10, 0.8, True),
        (3, 0, 15, 0.9, False),
        (4, 4, 20, 1.0, False),
    ]


def test_constant_demand_needs_no_safety_stock_and_zero_sales_weeks_are_included(
    spark, tmp_path
):
    targets_df = stock_targets(spark, write_series(tmp_path, [2.2] * 13, [13]))
    assert to_sorted_tuples(
        targets_df, "store_id", "weekly_mean", "weekly_std", "target"
    ) == [
        (0, 2.2, 0, 11),
        (1, 1, pytest.approx(13**0.5), 19),
    ]


def test_classifies_all_four_demand_patterns(spark, tmp_path):
    classes_df = demand_classes(
        spark, write_series(tmp_path, [5] * 13, [1] * 12 + [50], [3, 17], [1, 50])
    )
    assert [
        name for _, name in to_sorted_tuples(classes_df, "store_id", "demand_class")
    ] == [
        "smooth",
        "erratic",
        "intermittent",
        "lumpy",
    ]


def test_only_inactive_pairs_with_previously_regular_sales_are_lapsed(spark, tmp_path):
    infrequent_sales = [*series(2, 1, [1], first_day="2022-01-03"), *series(2, 1, [1])]
    sales = [*series(0, 1, [1] * 9), *series(1, 1, [1] * 12), *infrequent_sales]
    lapsed_df = lapsed_pairs(
        spark, write_inputs(tmp_path, pos_transactions=sales, products=products(1))
    )
    assert to_sorted_tuples(lapsed_df, "store_id", "idle_weeks", "sale_rate") == [
        (0, 4, 0.9)
    ]
