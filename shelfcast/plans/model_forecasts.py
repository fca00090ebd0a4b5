"""Forecast jobs that use the demand model.

``model_dir`` is the path to a model registry, such as the ``models`` folder written by training; its current model is
used. If it is omitted, a model is fitted on the full history with the fixed hyperparameters in ``Settings.trees``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from shelfcast.columns import (
    ATTRIBUTES,
    FORECAST_KEY,
    HISTORY_FEATURES,
    SERIES_KEY,
    WEEKLY_KEY,
    RECENT_VALUE_COLUMNS,
)
from shelfcast.concurrency import run_concurrently
from shelfcast.functions.amounts import to_units
from shelfcast.learning.forecasting import model_forecast
from shelfcast.learning.model import DemandModel
from shelfcast.learning.registry import ModelRegistry
from shelfcast.learning.sale_chance import SaleProbabilityModel, buying_habits
from shelfcast.operators.features import feature_table
from shelfcast.operators.horizon import latest_series_states
from shelfcast.operators.row_limit import LimitOutcome
from shelfcast.operators.weekly import first_week_per_pair, sum_by_week
from shelfcast.sales_data import SalesData
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import Folder
from shelfcast.sources.forecast_files import ForecastFiles
from shelfcast.sources.scratch import materialize, output_folder


def forecast_from_saved_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load a saved model and write its recursive forecast for the active pairs, including each row's lag features."""
    data = SalesData(spark, input_dir, settings)
    folder = output_folder(spark, output_dir)
    model = DemandModel.load(resolve_model_folder(data, folder, model_dir))
    forecast = forecast_active_pairs(data, model)
    return (folder / "model_forecast").write_table(
        forecast.select(*FORECAST_KEY, *HISTORY_FEATURES, "quantity")
    )


def sale_chance_forecast(
    spark: SparkSession,
    input_dir: str,
    *,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Weight the model's forecast, which is conditional on a sale, by the predicted sale probability per pair and week."""
    data = SalesData(spark, input_dir, settings).with_stored_weekly()
    horizon_start = settings.horizon.start
    horizon_weeks = settings.horizon.weeks
    origins = [
        *settings.horizon.past_origins(settings.sale_chance_horizons),
        horizon_start,
    ]
    purchase_features = materialize(
        data.describe(buying_habits(data.by_store(data.weekly), origins, horizon_weeks))
    )
    is_past_origin = col("origin") < lit(horizon_start)

    def fit_probability_model() -> SaleProbabilityModel:
        return SaleProbabilityModel.fit(
            purchase_features.filter(is_past_origin), horizon_weeks, settings.seed
        )

    def forecast_quantities() -> DataFrame:
        forecast = forecast_active_pairs(data, load_or_fit_model(data, model_dir))
        return materialize(
            forecast.select(*FORECAST_KEY, col("quantity").alias("quantity_if_sold"))
        )

    probability_model, conditional_forecast = run_concurrently(
        spark, fit_probability_model, forecast_quantities
    )
    return (
        probability_model.predict(
            conditional_forecast.join(
                purchase_features.filter(~is_past_origin), list(SERIES_KEY)
            )
        )
        .select(*FORECAST_KEY, "sale_chance", "quantity_if_sold")
        .withColumn("expected_quantity", col("sale_chance") * col("quantity_if_sold"))
    )


def likely_sales_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export a forecast that aims to minimize WMAPE: median demand per pair and week, including zero-sales weeks.

    For a sale probability p <= 0.5, the median is 0. Otherwise it is the 1 - 1 / (2p) quantile of demand given a sale,
    interpolated between 0 and the model's prediction (the conditional median). Files are written to
    ``<output_dir>/likely_sales``.
    """
    predictions = sale_chance_forecast(
        spark, input_dir, model_dir=model_dir, settings=settings
    )
    quantity = to_units(
        col("quantity_if_sold") * (2 - 1 / greatest("sale_chance", lit(0.5)))
    )
    forecast = materialize(
        predictions.select(*FORECAST_KEY, quantity.alias("quantity"))
    )
    limited_forecast = LimitOutcome.of(forecast, settings.row_limit).apply(forecast)
    ForecastFiles(output_folder(spark, output_dir) / "likely_sales").write(
        limited_forecast
    )
    return limited_forecast


def new_pair_forecast(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the first week of cold-start pairs in the feed, training on the first weeks of existing pairs."""
    data = SalesData(spark, input_dir, settings)
    train_features = materialize(
        feature_table(first_week_per_pair(data.weekly), data.products, data.stores)
    )
    new_pairs = first_week_per_pair(sum_by_week(data.feed_lines)).join(
        train_features, list(SERIES_KEY), "left_anti"
    )
    new_pair_features = feature_table(
        new_pairs.withColumn("actual", col("quantity_sum")), data.products, data.stores
    )
    model = DemandModel.fit(train_features, settings.trees, settings.seed)
    return model.predict(new_pair_features).select(*WEEKLY_KEY, "actual", "prediction")


def resolve_model_folder(
    data: SalesData, output: Folder, model_dir: str | None
) -> Folder:
    """Return the folder of the current model in ``model_dir``, or of a fallback model if ``model_dir`` is None.

    The fallback is fitted once per set of input files and settings, and saved in their work folder under ``output``.
    """
    if model_dir is not None:
        return ModelRegistry(Folder(data.spark, model_dir)).current_folder()
    registry = ModelRegistry(data.work_folder(output) / "untuned_models")
    if registry.current_version() is None:
        registry.promote(registry.add(_fit_on_history(data), scores={}))
    return registry.current_folder()


def load_or_fit_model(data: SalesData, model_dir: str | None) -> DemandModel:
    """Load the current model from ``model_dir``, or fit a new one if ``model_dir`` is None."""
    return (
        _fit_on_history(data)
        if model_dir is None
        else ModelRegistry(Folder(data.spark, model_dir)).current()
    )


def forecast_active_pairs(data: SalesData, model: DemandModel) -> DataFrame:
    """Run ``model_forecast`` for the active pairs over the horizon."""
    states = latest_series_states(data.series, data.settings.horizon.start, ATTRIBUTES)
    cast_states = states.withColumns(
        {name: col(name).cast("double") for name in RECENT_VALUE_COLUMNS}
    )
    return model_forecast(model, cast_states, data.settings.horizon.weeks)


def _fit_on_history(data: SalesData) -> DemandModel:
    return DemandModel.fit(
        data.with_stored_series().series, data.settings.trees, data.settings.seed
    )
