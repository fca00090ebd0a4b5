"""Tests that approximate results match brute-force results within their error bounds."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, lit

from shelfcast.operators.accuracy import compare_to_actuals
from shelfcast.operators.bootstrap import wmape_interval
from shelfcast.operators.sizing import rolling_distinct_counts, weekly_sketches
from shelfcast.sales_data import SalesData
from tests.comparison import assert_same_rows, get_expected_rows, to_sorted_tuples


def parametrize_inputs(job, *dataset_names):
    cases = [
        pytest.param(name, marks=pytest.mark.runs(job, name)) for name in dataset_names
    ]
    return pytest.mark.parametrize("inputs", cases)


@parametrize_inputs("approx_series_counts", "medium", "example", "awkward", "empty")
def test_trailing_quarter_distinct_counts_are_within_tolerance(
    inputs, result, input_dir
):
    weekly_pdf = get_expected_rows(input_dir, "weekly_sales").to_pandas()
    assert result.num_rows == 52
    for row in result.to_pandas().itertuples():
        window_pdf = weekly_pdf[
            weekly_pdf["week_start"].between(
                row.week_start - timedelta(weeks=12), row.week_start
            )
        ]
        exact = [
            len(window_pdf.drop_duplicates(key))
            for key in ("store_id", "product_id", ["store_id", "product_id"])
        ]
        assert row.row_count == len(window_pdf)
        assert [row.store_count, row.product_count, row.pair_count] == pytest.approx(
            exact, rel=0.05, abs=2
        )


def test_distinct_counts_do_not_depend_on_row_order(spark):
    first_monday = date(2022, 1, 3)
    week_start = date_add(lit(first_monday), (col("id") % 13 * 7).cast("int"))
    weekly_df = (
        spark.range(15_000)
        .select("id", "id", week_start)
        .toDF("store_id", "product_id", "week_start")
    )
    mondays = [first_monday + timedelta(weeks=week) for week in range(13)]
    first_df, second_df = (
        rolling_distinct_counts(weekly_sketches(weekly_df.repartition(n)), mondays, 13)
        for n in (1, 7)
    )
    assert to_sorted_tuples(first_df) == to_sorted_tuples(second_df)


@parametrize_inputs("approx_quantity_quantiles", "medium", "awkward", "empty")
def test_quantile_rank_error_is_within_tolerance(inputs, result, input_dir):
    quantities_by_category = (
        get_expected_rows(input_dir, "feature_table")
        .to_pandas()
        .groupby("category")["quantity_sum"]
    )
    assert result.num_rows == 7 * quantities_by_category.ngroups
    for row in result.to_pandas().itertuples():
        values = quantities_by_category.get_group(row.category)
        rank = len(values) * row.percent / 100
        tolerance = len(values) / 1000 + 1
        assert row.row_count == len(values)
        assert row.quantity in set(values)
        assert (
            (values < row.quantity).sum() - tolerance
            <= rank
            <= (values <= row.quantity).sum() + tolerance
        )


@parametrize_inputs("approx_frequent_values", "medium", "awkward", "empty")
def test_frequent_values_match_exact_counts_at_half_percent_support(
    inputs, result, input_dir
):
    sales = get_expected_rows(input_dir, "consolidated_sales")
    expected = [
        (feature, str(entry["values"]), len(sales), entry["counts"])
        for feature in ("store_id", "product_id", "brand", "manufacturer")
        for entry in sales[feature].drop_null().value_counts().to_pylist()
        if entry["counts"] * 200 >= len(sales)
    ]
    assert to_sorted_tuples(result) == sorted(expected)


@pytest.mark.runs("wmape_interval", "medium")
def test_wmape_interval_matches_store_level_bootstrap(result, input_dir):
    assert_same_rows(
        result.select(["week", "wmape"]),
        get_expected_rows(input_dir, "forecast_accuracy").select([0, 5]),
    )
    baseline_pdf = (
        get_expected_rows(input_dir, "baseline_cells")
        .to_pandas()
        .astype({"sold": float})
    )
    baseline_pdf["error"] = (baseline_pdf["sold"] - baseline_pdf["expected"]).abs()
    for row in result.to_pandas().itertuples():
        period_pdf = (
            baseline_pdf
            if row.week == 0
            else baseline_pdf[baseline_pdf["week"] == row.week]
        )
        store_sums = period_pdf.groupby("store_id")[["error", "sold"]].sum().to_numpy()
        totals = store_sums[
            np.random.default_rng(0).integers(
                len(store_sums), size=(10_000, len(store_sums))
            )
        ].sum(axis=1)
        low, high = np.quantile(totals[:, 0] / totals[:, 1], [0.025, 0.975])
        assert row.store_count == len(store_sums)
        assert [row.wmape_low, row.wmape_high] == pytest.approx(
            [low, high], abs=(high - low) / 10
        )


@pytest.mark.runs("wmape_interval", "awkward")
def test_wmape_interval_does_not_depend_on_partitioning(spark, result, input_dir):
    data = SalesData(spark, input_dir)
    recomputed_df = wmape_interval(
        compare_to_actuals(data.baseline, data.actuals).repartition(5),
        data.settings.horizon,
        42,
    )
    assert to_sorted_tuples(recomputed_df) == to_sorted_tuples(result)


@pytest.mark.runs("wmape_interval", "empty")
def test_wmape_interval_is_zero_for_empty_input(result):
    assert to_sorted_tuples(result) == [(week, 0, 0, 0, 0) for week in range(6)]
