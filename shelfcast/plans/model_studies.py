"""Demand model evaluation: error analysis, feature importance and model comparisons.

These jobs fit models with the fixed hyperparameters in ``Settings.trees`` instead of tuning them.
"""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from shelfcast.columns import (
    FORECAST_KEY,
    MODEL_COLUMNS,
    MODEL_FEATURES,
    WEEKLY_KEY,
    SAME_WEEK_FEATURES,
)
from shelfcast.concurrency import max_concurrent_fits, map_concurrently
from shelfcast.functions.amounts import wmape
from shelfcast.learning.by_category import (
    CategoryModels,
    filter_by_category,
    materialize_by_category,
)
from shelfcast.learning.forecasting import model_forecast
from shelfcast.learning.importance import permutation_importance
from shelfcast.learning.model import TARGET, DemandModel
from shelfcast.learning.quantiles import QuantileModel
from shelfcast.operators.accuracy import (
    accuracy_by_week,
    backtest_scores,
    compare_to_actuals,
)
from shelfcast.operators.horizon import recently_active_states, latest_series_states
from shelfcast.operators.planners import BASELINE_PLANNER, get_planner_forecast
from shelfcast.operators.sampling import TEST, get_train_test, stratified_split
from shelfcast.operators.unions import union_by_name
from shelfcast.plans.model_forecasts import forecast_active_pairs, load_or_fit_model
from shelfcast.sales_data import SalesData
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.scratch import materialize, output_folder

SERVICE_PERCENTS = (10, 50, 90)


def holdout_predictions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit on the training set and write predictions for all rows, for error analysis."""
    split_df = _split_features(SalesData(spark, input_dir, settings))
    train, _ = get_train_test(split_df)
    predictions = DemandModel.fit(train, settings.trees, settings.seed).predict(
        split_df
    )
    folder = output_folder(spark, output_dir) / "holdout_predictions"
    return folder.write_table(
        predictions.select(*WEEKLY_KEY, TARGET, "split", "prediction")
    )


def demand_quantiles(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict P10, P50 and P90 demand for every row, so that stock can be planned for a service level."""
    split_df = _split_features(SalesData(spark, input_dir, settings))
    train, _ = get_train_test(split_df)
    quantile_model = QuantileModel.fit(
        DemandModel.fit(train, settings.trees, settings.seed), train, SERVICE_PERCENTS
    )
    return quantile_model.predict(split_df).select(
        *WEEKLY_KEY, TARGET, "split", *(f"q{percent}" for percent in SERVICE_PERCENTS)
    )


def feature_importance(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the features by permutation importance on the test set."""
    train, test = get_train_test(_split_features(SalesData(spark, input_dir, settings)))
    return permutation_importance(
        DemandModel.fit(train, settings.trees, settings.seed), test, settings.seed
    )


def leakage_ablation(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure target leakage from same-week net value and discount, which are unavailable at forecast time."""
    train, test = get_train_test(
        _split_features(SalesData(spark, input_dir, settings), *SAME_WEEK_FEATURES)
    )
    masked_test = test.withColumns({name: lit(0.0) for name in SAME_WEEK_FEATURES})
    extra_features = {"known_ahead": (), "with_same_week": SAME_WEEK_FEATURES}

    def evaluate_feature_set(feature_set: str) -> dict[str, Any]:
        extra_columns = extra_features[feature_set]
        model = DemandModel.fit(train, settings.trees, settings.seed, extra_columns)
        return {
            "feature_set": feature_set,
            "feature_count": len(MODEL_FEATURES) + len(extra_columns),
            "test_rows": test.count(),
            "holdout_wmape": model.evaluate(test),
            "blind_wmape": model.evaluate(masked_test),
        }

    schema = "feature_set string, feature_count int, test_rows bigint, holdout_wmape double, blind_wmape double"
    return create_literal_df(
        spark,
        map_concurrently(
            spark, evaluate_feature_set, extra_features, max_concurrent_fits(train)
        ),
        schema,
    )


def category_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save a model per large category, and compare it with the global model on that category's test set.

    Each run saves its models as a new version in ``<output_dir>/category_models``.
    """
    features = materialize_by_category(SalesData(spark, input_dir, settings).features)
    train, test = get_train_test(
        stratified_split(features, settings.train_share, settings.seed)
    )
    models = CategoryModels.fit(train, settings.trees, settings.seed)
    models.save((output_folder(spark, output_dir) / "category_models").next_version())

    def evaluate_category(category: str) -> dict[str, Any]:
        return {
            "category": category,
            "own_wmape": models.own[category].evaluate(
                filter_by_category(test, category)
            ),
        }

    category_scores = map_concurrently(spark, evaluate_category, models.own)
    scored = models.fallback.predict(test).unionByName(train, allowMissingColumns=True)
    is_test = col("split") == TEST
    category_stats = scored.groupBy("category").agg(
        count("*").alias("row_count"),
        count_if(~is_test).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
        wmape(when(is_test, col(TARGET)), col("prediction")).alias("global_wmape"),
    )
    comparison = category_stats.join(
        create_literal_df(spark, category_scores, "category string, own_wmape double"),
        "category",
        "left",
    )
    return comparison.select(
        "category",
        "row_count",
        "train_rows",
        "test_rows",
        col("own_wmape").isNotNull().alias("own_model"),
        "global_wmape",
        coalesce("own_wmape", "global_wmape").alias("category_wmape"),
    )


def model_backtest(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a rolling-origin backtest: fit only on data before each past Monday and score the recursive forecast."""
    data = SalesData(spark, input_dir, settings).with_stored_weekly()
    features = materialize(data.features)
    origins = settings.past_origins
    weeks = settings.horizon.weeks
    states = materialize(
        data.describe(recently_active_states(data.by_store(data.weekly), origins))
    )

    def fit_and_forecast(origin: date) -> DataFrame:
        model = DemandModel.fit(
            features.filter(col("week_start") < lit(origin)),
            settings.trees,
            settings.seed,
        )
        forecast = model_forecast(
            model, states.filter(col("origin") == lit(origin)), weeks
        )
        return materialize(forecast.select("origin", "week", *WEEKLY_KEY, "quantity"))

    forecasts = union_by_name(
        map_concurrently(
            spark, fit_and_forecast, origins, max_concurrent_fits(features)
        )
    )
    return backtest_scores(forecasts, data.weekly, origins, weeks).drop("abs_error")


def model_vs_baseline(
    spark: SparkSession,
    input_dir: str,
    *,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the model, moving-average and in-house baseline forecasts against actuals from the feed."""
    data = SalesData(spark, input_dir, settings).with_stored_series()
    predictions = forecast_active_pairs(data, load_or_fit_model(data, model_dir))
    forecasts = {
        "baseline_wmape": data.baseline_from(
            latest_series_states(data.series, settings.horizon.start)
        ),
        "house_wmape": get_planner_forecast(data.planner_forecasts, BASELINE_PLANNER),
        "model_wmape": materialize(predictions.select(*FORECAST_KEY, "quantity")),
    }
    actuals = materialize(data.actuals)
    scores = union_by_name(
        accuracy_by_week(
            compare_to_actuals(forecast, actuals), settings.horizon
        ).withColumn("score", lit(name))
        for name, forecast in forecasts.items()
    )
    pivoted_scores = (
        scores.groupBy("week", "actual").pivot("score", list(forecasts)).max("wmape")
    )
    return pivoted_scores.withColumn(
        "beats_house", col("model_wmape") < col("house_wmape")
    )


def _split_features(data: SalesData, *extra_features: str) -> DataFrame:
    features = materialize(data.features.select(*MODEL_COLUMNS, *extra_features))
    return stratified_split(features, data.settings.train_share, data.settings.seed)
