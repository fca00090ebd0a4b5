"""Inventory planning for the forecast horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import replenishment
from shelfcast.sales_data import SalesData
from shelfcast.settings import DEFAULTS, Settings

LAPSE_SIGNIFICANCE = 0.01


def stock_targets(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the stock each recently active store-product pair needs to meet the service level over the horizon."""
    return _compute_stock_targets(SalesData(spark, input_dir, settings))


def stock_target_service(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the stock targets against actuals from the feed, reporting stockouts and fill rate by category."""
    data = SalesData(spark, input_dir, settings)
    return replenishment.achieved_service_levels(
        data.describe_products(_compute_stock_targets(data), "category"),
        data.actuals,
        "category",
    )


def demand_classes(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each store-product pair by demand frequency and variability, to help choose a forecasting method."""
    return replenishment.demand_classes(
        SalesData(spark, input_dir, settings).weekly, settings.horizon.start
    )


def lapsed_pairs(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the pairs that are still forecast although the store has very likely stopped buying the product."""
    data = SalesData(spark, input_dir, settings)
    return replenishment.lapsed_pairs(
        data.weekly, data.is_active_week, settings.horizon.start, LAPSE_SIGNIFICANCE
    )


def _compute_stock_targets(data: SalesData) -> DataFrame:
    return replenishment.stock_targets(
        data.weekly, data.settings.horizon, data.settings.service_level
    )
