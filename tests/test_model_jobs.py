"""Tests for the model training jobs, run with default settings and evaluated on holdout data."""

import pytest

from shelfcast.columns import FORECAST_KEY, MODEL_FEATURES, SERIES_KEY, WEEKLY_KEY
from tests.comparison import assert_same_rows, get_expected_rows, to_sorted_tuples


def abs_error(actual, predicted):
    return (actual - predicted).abs().sum()


@pytest.mark.runs("train_demand_model", "small")
def test_tuned_model_beats_median_baseline(result, input_dir):
    (report,) = result.to_pylist()
    assert report["train_rows"] + report["test_rows"] == len(
        get_expected_rows(input_dir, "weekly_sales")
    )
    assert (report["trials"], report["used_fallback"]) == (20, False)
    assert report["holdout_wmape"] < 0.5 < report["median_wmape"]


@pytest.mark.runs("tuning_trials", "small")
def test_completed_trial_with_lowest_wmape_is_marked_best(result):
    trials = result.to_pandas()
    assert list(trials["trial"]) == list(range(20))
    assert list(trials.index[trials["is_best"]]) == [trials["wmape"].idxmin()]
    for column in ("wmape", "trees"):
        assert (trials[column].notna() == (trials["state"] == "complete")).all()


@pytest.mark.runs("pruned_search", "small")
def test_trials_above_median_probe_mae_are_pruned(result):
    trials = result.to_pandas()
    pruned = trials["probe_mae"] > trials["probe_mae"].median()
    assert list(trials["state"]) == [
        "pruned" if is_pruned else "complete" for is_pruned in pruned
    ]
    assert (pruned == (trials["rounds_run"] == trials["probe_rounds"])).all()
    assert (trials["rounds_run"][~pruned] > 30).all()


@pytest.mark.runs("search_trace", "small")
def test_search_trace_shows_pruning_or_early_stopping_for_each_trial(result):
    trials = [rounds for _, rounds in result.to_pandas().groupby("trial")]
    assert len(trials) == 20
    assert [rounds["state"].iloc[0] for rounds in trials[:5]] == ["complete"] * 5
    for rounds in trials:
        is_pruned = rounds["state"].iloc[0] == "pruned"
        errors = rounds["valid_mae"]
        assert list(rounds["boost_round"]) == list(range(1, len(rounds) + 1))
        assert list(errors.cummin() > rounds["median_mae"]) == [False] * (
            len(rounds) - 1
        ) + [is_pruned]
        assert is_pruned or len(rounds) == errors.argmin() + 31


@pytest.mark.runs("early_stopping_curve", "small")
def test_training_stops_thirty_rounds_after_best_round(result):
    curve = result.to_pandas().set_index("boost_round")
    best_round = curve["valid_mae"].idxmin()
    assert list(curve.index) == list(range(1, best_round + 31))
    assert list(curve.index[curve["is_best"]]) == [best_round]
    assert curve["train_mae"].iloc[-1] < curve["train_mae"].iloc[0]


@pytest.mark.runs("holdout_predictions", "small")
def test_holdout_predictions_beat_lag_1_and_median_baselines(result, input_dir):
    features = get_expected_rows(input_dir, "feature_table")
    assert to_sorted_tuples(result, *WEEKLY_KEY, "quantity_sum") == to_sorted_tuples(
        features, *WEEKLY_KEY, "quantity_sum"
    )
    splits = result.to_pandas().merge(features.to_pandas()).groupby("split")
    test = splits.get_group("test")
    median = splits.get_group("train")["quantity_sum"].median()
    naive_errors = [
        abs_error(test["quantity_sum"], baseline)
        for baseline in (test["lag_1"], median)
    ]
    assert abs_error(test["quantity_sum"], test["prediction"]) < 0.9 * min(naive_errors)


@pytest.mark.runs("demand_quantiles", "small")
def test_quantiles_are_monotonic_and_calibrated_on_test_split(result):
    predictions = result.to_pandas()
    assert predictions.eval("0 <= q10 <= q50 <= q90").all()
    test = predictions[predictions["split"] == "test"]
    coverage = [
        (test["quantity_sum"] <= test[name]).mean() for name in ("q10", "q50", "q90")
    ]
    assert coverage == pytest.approx([0.1, 0.5, 0.9], abs=0.06)
    median = predictions.loc[predictions["split"] == "train", "quantity_sum"].median()
    assert abs_error(test["quantity_sum"], test["q50"]) < abs_error(
        test["quantity_sum"], median
    )


@pytest.mark.runs("feature_importance", "small")
def test_lag_1_ranks_in_top_three_features(result):
    ranked = result.to_pandas().set_index("feature")
    assert sorted(ranked.index) == sorted(MODEL_FEATURES)
    assert ranked.loc["lag_1", "importance_rank"] <= 3
    assert (
        ranked["importance"] == ranked["shuffled_wmape"] - ranked["base_wmape"]
    ).all()


@pytest.mark.runs("leakage_ablation", "small")
def test_leaky_features_lower_holdout_error_but_raise_error_when_withheld(result):
    leak_free, leaky = result.sort_by("feature_count").to_pylist()
    assert (leak_free["feature_count"], leaky["feature_count"]) == (20, 22)
    assert (
        leaky["holdout_wmape"]
        < leak_free["holdout_wmape"]
        == leak_free["blind_wmape"]
        < leaky["blind_wmape"]
    )


@pytest.mark.runs("category_models", "medium")
def test_large_categories_get_dedicated_models(result, input_dir):
    categories = result.to_pandas().set_index("category")
    sizes = (
        get_expected_rows(input_dir, "feature_table")
        .to_pandas()
        .groupby("category")
        .size()
        .to_dict()
    )
    assert (
        categories["row_count"].to_dict()
        == (categories["train_rows"] + categories["test_rows"]).to_dict()
        == sizes
    )
    assert (categories["own_model"] == (categories["train_rows"] >= 1000)).all()
    assert (
        categories["own_model"]
        == (categories["category_wmape"] != categories["global_wmape"])
    ).all()
    assert (
        categories["category_wmape"] * categories["test_rows"]
    ).sum() < 0.5 * categories["test_rows"].sum()


@pytest.mark.runs("model_backtest", "small")
def test_model_backtest_scores_same_pairs_as_baseline_backtest(result, input_dir):
    shared_cols = ["origin", "week", "pair_count", "actual"]
    assert_same_rows(
        result.select(shared_cols),
        get_expected_rows(input_dir, "baseline_backtest").select(shared_cols),
    )
    scores = result.to_pandas()
    assert (scores["sold_wmape"] <= scores["wmape"]).all()
    assert scores["sold_wmape"].mean() < 0.55


@pytest.mark.runs("model_vs_baseline", "awkward")
def test_all_three_forecasts_are_scored_on_same_actuals(result, input_dir):
    baseline = get_expected_rows(input_dir, "forecast_accuracy").rename_columns(
        {"wmape": "baseline_wmape"}
    )
    assert_same_rows(
        result.select(range(3)), baseline.select(["week", "actual", "baseline_wmape"])
    )
    scores = result.to_pandas().set_index("week")
    planner_wmapes = dict(
        to_sorted_tuples(
            get_expected_rows(input_dir, "planner_leaderboard"), "planner", "wmape"
        )
    )
    assert scores.loc[0, "house_wmape"] == pytest.approx(
        planner_wmapes["house_baseline"]
    )
    assert (
        scores["beats_house"] == (scores["model_wmape"] < scores["house_wmape"])
    ).all()


@pytest.mark.runs("sale_chance_forecast", "small")
def test_sale_probabilities_meet_auc_and_calibration_thresholds(result, input_dir):
    assert to_sorted_tuples(result, *FORECAST_KEY) == to_sorted_tuples(
        get_expected_rows(input_dir, "forecast_scaffold"), *FORECAST_KEY
    )
    merged = result.to_pandas().merge(
        get_expected_rows(input_dir, "actual_cells").to_pandas(), how="left"
    )
    probability = merged["sale_chance"]
    sold = merged["quantity_sum"].notna()
    roc_auc = (probability.rank()[sold].mean() - (sold.sum() + 1) / 2) / (~sold).sum()
    assert roc_auc > 0.7
    assert probability.mean() == pytest.approx(sold.mean(), abs=0.06)
    assert (
        merged["expected_quantity"] == probability * merged["quantity_if_sold"]
    ).all()


@pytest.mark.runs("likely_sales_forecast", "medium")
def test_likely_sales_forecast_beats_house_baseline_and_zero_forecast(
    result, input_dir
):
    actuals = (
        get_expected_rows(input_dir, "actual_cells")
        .to_pandas()
        .astype({"quantity_sum": float})
    )
    merged = result.to_pandas().merge(actuals, how="outer").fillna(0)
    planner_errors = dict(
        to_sorted_tuples(
            get_expected_rows(input_dir, "planner_leaderboard"), "planner", "abs_error"
        )
    )
    error = abs_error(merged["quantity_sum"], merged["quantity"])
    assert error < planner_errors["house_baseline"]
    assert error < abs_error(merged["quantity_sum"], 0)


@pytest.mark.runs("new_pair_forecast", "medium")
def test_cold_start_forecast_beats_median_baseline(result, input_dir):
    history = get_expected_rows(input_dir, "feature_table")
    new_pair_sales = get_expected_rows(input_dir, "stream_weekly_sales").join(
        history, list(SERIES_KEY), join_type="left anti"
    )
    assert to_sorted_tuples(result, *WEEKLY_KEY) == to_sorted_tuples(
        new_pair_sales.group_by(SERIES_KEY).aggregate([("week_start", "min")])
    )
    forecast = result.to_pandas().astype({"actual": float})
    median = history["quantity_sum"].to_pandas().median()
    assert abs_error(forecast["actual"], forecast["prediction"]) < 0.85 * abs_error(
        forecast["actual"], median
    )


@pytest.mark.runs("model_refresh", "small")
def test_refresh_selects_model_with_lower_out_of_time_error(result, input_dir):
    challenger, incumbent = result.sort_by("model").to_pylist()
    week_starts = [
        str(day)
        for day in get_expected_rows(input_dir, "weekly_sales_merge")[
            "week_start"
        ].to_pylist()
    ]
    assert incumbent["train_rows"] == len(get_expected_rows(input_dir, "weekly_sales"))
    assert challenger["train_rows"] == sum(
        week_start < "2023-01-23" for week_start in week_starts
    )
    assert challenger["eval_rows"] == week_starts.count(
        "2023-01-23"
    ) + week_starts.count("2023-01-30")
    assert (
        challenger["is_current"]
        == (challenger["wmape"] < incumbent["wmape"])
        != incumbent["is_current"]
    )
    assert max(challenger["wmape"], incumbent["wmape"]) < 0.7


@pytest.mark.runs("model_refresh", "empty")
def test_refresh_keeps_incumbent_on_empty_input(result):
    assert to_sorted_tuples(result) == [
        ("challenger", 0, 0, 0, False),
        ("incumbent", 0, 0, 0, True),
    ]
