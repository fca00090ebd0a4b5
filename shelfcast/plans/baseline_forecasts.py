"""Jobs for the forecast grid, baseline forecasts, and forecast post-processing and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.operators import allocation, baselines, horizon
from shelfcast.operators.features import with_history_features
from shelfcast.operators.row_limit import LimitOutcome, rank_pairs_by_volume
from shelfcast.operators.summaries import replenishment_totals
from shelfcast.sales_data import SalesData
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.forecast_files import ForecastFiles
from shelfcast.sources.scratch import materialize, output_folder


def active_pairs(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the store-product pairs to forecast: those with a sales week that starts in the active quarter."""
    data = SalesData(spark, input_dir, settings)
    return horizon.active_pairs(data.weekly, data.is_active_week)


def forecast_scaffold(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one row per active pair and horizon week, with calendar, product and store features."""
    data = SalesData(spark, input_dir, settings)
    return data.describe(
        horizon.build_horizon_grid(
            horizon.active_pairs(data.weekly, data.is_active_week), settings.horizon
        )
    )


def baseline_forecast(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each active pair recursively using the moving average of its last four values."""
    return SalesData(spark, input_dir, settings).baseline


def intermittent_forecast(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each active pair's weekly demand rate from its order sizes and intervals (Croston's method)."""
    data = SalesData(spark, input_dir, settings)
    return baselines.croston_rates(
        data.weekly, data.is_active_week, settings.horizon.start
    )


def smoothed_forecast(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each active pair's next sales week by exponential smoothing, fitting the smoothing factor per pair."""
    data = SalesData(spark, input_dir, settings)
    return baselines.exponential_smoothing(data.weekly, data.is_active_week)


def top_down_forecast(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each product's total demand and allocate it to stores in whole units, preserving the total."""
    data = SalesData(spark, input_dir, settings).with_stored_weekly()
    return allocation.top_down_forecast(
        data.weekly, data.is_active_week, settings.horizon
    )


def history_with_forecast(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append the baseline forecast to the weekly history and compute lag and rolling features across both."""
    data = SalesData(spark, input_dir, settings).with_stored_weekly()
    return with_history_features(
        horizon.append_forecast(data.weekly, data.baseline, settings.horizon)
    )


def forecast_rollup(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the baseline forecast by week, manufacturer and brand for replenishment orders."""
    data = SalesData(spark, input_dir, settings)
    return replenishment_totals(
        data.describe_products(data.baseline, "manufacturer", "brand")
    )


def pairs_within_row_cap(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank pairs by baseline volume and flag those within the row limit, for when dropping zeros is not enough."""
    return rank_pairs_by_volume(
        SalesData(spark, input_dir, settings).baseline, settings.row_limit
    )


def forecast_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the baseline forecast as CSV and Parquet, then read back the CSV and add the row limit status."""
    forecast = materialize(SalesData(spark, input_dir, settings).baseline)
    limit_outcome = LimitOutcome.of(forecast, settings.row_limit)
    files = ForecastFiles(output_folder(spark, output_dir))
    files.write(limit_outcome.apply(forecast))
    return files.read_csv().withColumn("limit_status", lit(limit_outcome.status))
