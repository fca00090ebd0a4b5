"""Tests for demand model training, forecasting and persistence."""

from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr, expr, lit, when

from shelfcast.columns import HISTORY_FEATURES, SERIES_KEY, WEEKLY_KEY
from shelfcast.functions.calendar import calendar_features
from shelfcast.learning.by_category import CategoryModels
from shelfcast.learning.effects import EFFECT_COLUMNS, TargetEncoder, random_fold
from shelfcast.learning.importance import permutation_importance, with_permuted_columns
from shelfcast.learning.model import DemandModel
from shelfcast.learning.quantiles import QuantileModel
from shelfcast.learning.registry import ModelRegistry
from shelfcast.learning.training import Training
from shelfcast.operators.features import with_history_features
from shelfcast.operators.sampling import get_train_test
from shelfcast.plans import model_forecasts
from shelfcast.plans.model_forecasts import (
    forecast_from_saved_model,
    resolve_model_folder,
)
from shelfcast.plans.model_studies import model_vs_baseline
from shelfcast.plans.preparation import tuning_sample
from shelfcast.plans.training import early_stopping_curve, model_refresh
from shelfcast.sales_data import SalesData
from shelfcast.settings import DEFAULTS, Horizon, SearchBudget, TreeSettings
from shelfcast.sources.folders import Folder
from tests.comparison import assert_same_rows, get_expected_rows, to_sorted_tuples
from tests.failures import Interrupted, interrupted_at
from tests.inputs import make_synthetic_features, make_worked_example, write_inputs

SMALL_TREES = TreeSettings(
    learning_rate=0.2, num_leaves=4, feature_fraction=0.8, trees=4, rows_per_task=10_000
)


@pytest.fixture(scope="module")
def rows(spark):
    return make_synthetic_features(spark, count=30_000)


@pytest.fixture(scope="module")
def model(rows):
    return DemandModel.fit(get_train_test(rows)[0], SMALL_TREES, seed=42)


def collect_estimates(model, rows):
    return to_sorted_tuples(
        model.predict(get_train_test(rows)[1]), *WEEKLY_KEY, "estimate"
    )


def test_fit_is_independent_of_partitioning(rows, model):
    refitted_model = DemandModel.fit(
        get_train_test(rows)[0].repartition(7), SMALL_TREES, seed=42
    )
    assert collect_estimates(refitted_model, rows) == collect_estimates(model, rows)


def test_fit_warns_when_not_converged(rows, caplog):
    DemandModel.fit(
        get_train_test(rows)[0],
        replace(SMALL_TREES, learning_rate=0.05, trees=2),
        seed=42,
    )
    assert "more trees may help" in caplog.text


def test_quantile_factors_are_unclipped_and_partially_shrunk_for_small_bands(
    rows, model
):
    train_df = get_train_test(rows)[0].withColumn(
        "quantity_sum", col("quantity_sum") * 1000
    )
    is_outlier = expr("store_id = 0 AND product_id = 0")
    overrides = {
        "lag_2": when(is_outlier, 15.0).otherwise(0.0),
        "quantity_sum": when(is_outlier, 0.0).otherwise(col("quantity_sum")),
    }
    quantile_model = QuantileModel.fit(model, train_df.withColumns(overrides), [50])
    (overall_factor,), (min_factor,) = quantile_model.overall_factors, min(
        quantile_model.band_factors.values()
    )
    assert overall_factor == pytest.approx(1000, rel=0.1)
    assert 0.5 * overall_factor < min_factor < 0.85 * overall_factor


def test_auto_trained_model_is_reused_only_for_same_inputs_and_settings(
    spark, model, tmp_path, folder
):
    inputs = write_inputs(tmp_path / "input", **make_worked_example())

    def triggers_fit(**overrides):
        with patch.object(DemandModel, "fit", return_value=model) as mock_fit:
            resolve_model_folder(
                SalesData(spark, inputs, replace(DEFAULTS, **overrides)), folder, None
            )
        return mock_fit.called

    assert [triggers_fit(), triggers_fit()] == [True, False]
    assert triggers_fit(horizon=Horizon(date(2022, 11, 7)))
    assert triggers_fit(seed=1)
    write_inputs(tmp_path / "input", **make_worked_example() | {"stores": []})
    assert triggers_fit()


def test_sale_probability_label_horizons_are_independent_of_backtest_count(
    spark, input_dirs
):
    with patch.object(
        model_forecasts, "buying_habits", side_effect=Interrupted
    ) as mock_habits, pytest.raises(Interrupted):
        settings = replace(DEFAULTS, sale_chance_horizons=2, backtests=9)
        model_forecasts.sale_chance_forecast(
            spark, input_dirs["example"], settings=settings
        )
    assert mock_habits.call_args.args[1] == [
        date(2022, 10, 24),
        date(2022, 11, 28),
        date(2023, 1, 2),
    ]


def test_training_reuses_persisted_tuning_samples(spark, input_dirs, folder):
    flagged_df = tuning_sample(spark, input_dirs["awkward"], folder.path)
    with patch.object(Folder, "write_table", side_effect=Interrupted):
        samples_df = Training.of(
            SalesData(spark, input_dirs["awkward"]), folder
        ).samples()
    assert to_sorted_tuples(samples_df, *WEEKLY_KEY, "split") == to_sorted_tuples(
        flagged_df.where("sampled"), *WEEKLY_KEY, "split"
    )


def test_out_of_fold_encoding_excludes_own_target(rows):
    fold = random_fold(WEEKLY_KEY, 42)
    is_probe = expr("store_id = 0 AND product_id = 0 AND week_start = '2022-01-03'")
    train_df = rows.withColumn(
        "brand", when(is_probe, "only this row").otherwise(col("brand"))
    )
    encoder = TargetEncoder.fit(train_df, when(is_probe, 60.0).otherwise(0.0), fold)
    assert encoder.transform(train_df.where(is_probe), fold).first().brand_effect == 0
    assert encoder.transform(
        train_df.where(is_probe)
    ).first().brand_effect == pytest.approx(10, rel=1e-3)


def test_unseen_values_encode_to_zero_and_are_scored(rows, model):
    unseen_df = rows.limit(3).withColumns(
        {"store_id": lit(-1), "product_id": lit(-1), "brand": lit("new")}
    )
    assert set(
        to_sorted_tuples(model.encode(unseen_df), *EFFECT_COLUMNS[:2], "brand_effect")
    ) == {(0, 0, 0)}
    assert all(
        prediction > 0
        for (prediction,) in to_sorted_tuples(model.predict(unseen_df), "prediction")
    )


def test_registry_requires_promotion_and_preserves_predictions(rows, model, folder):
    registry = ModelRegistry(folder)
    version = registry.add(model, {"wmape": 0.5})
    assert registry.current_version() is None
    registry.promote(version)
    with interrupted_at("effects"), pytest.raises(Interrupted):
        registry.add(model, {"wmape": 0.4})
    with pytest.raises(ValueError, match="not fully saved"):
        registry.promote("version-000002")
    assert registry.scores(registry.current_version()) == {"wmape": 0.5}
    assert collect_estimates(registry.current(), rows) == collect_estimates(model, rows)


def test_refresh_promotes_challenger_over_worse_incumbent(
    spark, input_dirs, model, folder
):
    registry = ModelRegistry(folder / "models")
    registry.promote(registry.add(model, {}))
    challenger, incumbent = (
        model_refresh(spark, input_dirs["small"], folder.path)
        .orderBy("model")
        .collect()
    )
    assert (incumbent.train_rows, incumbent.is_current) == (model.train_rows, False)
    assert (
        registry.scores(registry.current_version()) | {"is_current": True}
        == challenger.asDict()
    )
    assert registry.current().settings == model.settings


def test_recursive_forecast_matches_full_feature_recomputation(
    spark, input_dirs, model, folder
):
    registry = ModelRegistry(folder)
    inputs = input_dirs["awkward"]
    registry.promote(registry.add(model, {}))
    forecast_df = forecast_from_saved_model(spark, inputs, model_dir=folder.path)
    scaffold_df = spark.createDataFrame(get_expected_rows(inputs, "forecast_scaffold"))
    assert to_sorted_tuples(forecast_df, "week", *SERIES_KEY) == to_sorted_tuples(
        scaffold_df, "week", *SERIES_KEY
    )

    data = SalesData(spark, inputs)
    dated_df = forecast_df.join(scaffold_df, ["week", *SERIES_KEY])
    series_df = data.weekly.select(*WEEKLY_KEY, "quantity_sum").union(
        dated_df.select(*WEEKLY_KEY, "quantity")
    )
    future_df = with_history_features(series_df).where(
        col("week_start") >= date(2023, 1, 2)
    )
    rescored_df = model.predict(
        data.describe(future_df.withColumns(calendar_features("week_start")))
    )
    assert_same_rows(
        dated_df.select(
            *WEEKLY_KEY, *HISTORY_FEATURES, col("quantity").alias("prediction")
        ),
        rescored_df.select(*WEEKLY_KEY, *HISTORY_FEATURES, "prediction"),
    )


def test_model_wmape_matches_saved_model_forecast_error(
    spark, input_dirs, model, folder
):
    registry = ModelRegistry(folder)
    inputs = input_dirs["awkward"]
    registry.promote(registry.add(model, {}))
    forecast = (
        forecast_from_saved_model(spark, inputs, model_dir=folder.path)
        .toArrow()
        .to_pandas()
    )
    actuals = (
        get_expected_rows(inputs, "actual_cells")
        .to_pandas()
        .astype({"quantity_sum": float})
    )
    merged = forecast.merge(actuals, how="outer").fillna(0)
    expected = (merged["quantity"] - merged["quantity_sum"]).abs().sum() / merged[
        "quantity_sum"
    ].sum()
    scores = dict(
        to_sorted_tuples(
            model_vs_baseline(spark, inputs, model_dir=folder.path),
            "week",
            "model_wmape",
        )
    )
    assert scores[0] == pytest.approx(expected)


def test_early_stopping_saves_model_at_best_round(spark, input_dirs, folder):
    inputs = input_dirs["small"]
    settings = replace(DEFAULTS, search=SearchBudget(probe_rounds=1, patience=3))
    curve = early_stopping_curve(
        spark, inputs, folder.path, settings=settings
    ).collect()
    (best,), saved_model = [row for row in curve if row.is_best], DemandModel.load(
        folder / "models" / "version-000001"
    )
    assert saved_model.trees.getNumTrees == best.boost_round == len(curve) - 3
    _, validation_df = get_train_test(
        Training.of(SalesData(spark, inputs, settings), folder).samples()
    )
    mae = (
        saved_model.predict(validation_df)
        .agg(avg(F.abs(col("quantity_sum") - col("estimate"))))
        .first()[0]
    )
    assert mae == pytest.approx(best.valid_mae)


def test_permuted_columns_preserve_values_and_are_uncorrelated_with_originals(rows):
    permuted_df = with_permuted_columns(rows, list(WEEKLY_KEY), rows.count(), seed=42)
    assert to_sorted_tuples(permuted_df.select("donor.*")) == to_sorted_tuples(
        rows, *WEEKLY_KEY
    )
    assert permuted_df.agg(corr("store_id", "donor.store_id")).first()[
        0
    ] == pytest.approx(0, abs=0.03)


def test_importance_is_positive_for_informative_features_and_zero_for_unused(
    rows, model
):
    ranked = to_sorted_tuples(
        permutation_importance(model, get_train_test(rows)[1], 42),
        "importance_rank",
        "feature",
        "importance",
    )
    importance = {feature: value for _, feature, value in ranked}
    assert list(importance.values()) == sorted(importance.values(), reverse=True)
    assert min(importance["product_id"], importance["day_of_month"]) > 0.02
    assert importance["status"] == 0


def test_saved_category_models_route_small_categories_to_fallback(rows, model, folder):
    train_df, test_df = get_train_test(rows)
    CategoryModels.fit(train_df, SMALL_TREES, 42, least_rows=10_000).save(folder)
    models = CategoryModels.load(folder)
    assert list(models.own) == ["common"]
    common_df, rare_df = (
        test_df.where(col("category") == name) for name in ("common", "rare")
    )
    assert_same_rows(
        models.predict(test_df),
        models.own["common"].predict(common_df).union(model.predict(rare_df)),
    )
