"""Reports on the sales history and the features derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import (
    HISTORY_FEATURES,
    NUMERIC_FEATURES,
    SERIES_KEY,
    SAME_WEEK_FEATURES,
)
from shelfcast.functions.series import history_features, recent_value_columns
from shelfcast.operators import diagnostics, discounts, sizing, summaries
from shelfcast.operators.features import with_series_features
from shelfcast.operators.horizon import QUARTER_WEEKS
from shelfcast.operators.weekly import is_history
from shelfcast.sales_data import SalesData
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.scratch import materialize, output_folder

YEAR_WEEKS = 52
QUANTILE_PERCENTS = (1, 10, 25, 50, 75, 90, 99)
FREQUENT_SHARE = 0.005


def monthly_sales_rollup(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the clean sales by month, category and premise, with subtotals."""
    data = SalesData(spark, input_dir, settings)
    return summaries.monthly_rollup(
        data.describe_products(data.clean, "category"), data.stores
    )


def seasonal_index(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each category's seasonality over the 52 weeks before the horizon."""
    data = SalesData(spark, input_dir, settings)
    weekly = data.describe_products(data.weekly, "category")
    return summaries.seasonal_index(
        weekly, settings.horizon.weeks_earlier(YEAR_WEEKS), YEAR_WEEKS
    )


def series_profile(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each series' length, gaps and variability to show where lag features may be unreliable."""
    return diagnostics.series_profile(
        SalesData(spark, input_dir, settings).weekly, settings.horizon.start
    )


def demand_spikes(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect outlier weeks far above their series' rolling mean, such as data entry errors and bulk orders."""
    return diagnostics.demand_spikes(SalesData(spark, input_dir, settings).weekly)


def discount_response(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the within-store effect of discounts on each product's weekly quantity."""
    sales = SalesData(spark, input_dir, settings).clean
    return discounts.discount_response(sales.filter(is_history(settings.horizon.start)))


def feature_correlations(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate each numeric feature with the weekly quantity to identify predictive signal and target leakage."""
    feature_cols = (*NUMERIC_FEATURES, *SAME_WEEK_FEATURES)
    features = with_series_features(
        SalesData(spark, input_dir, settings).weekly
    ).select(*feature_cols, "quantity_sum")
    return diagnostics.correlations(materialize(features), feature_cols, "quantity_sum")


def feature_drift(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure drift in the lag and rolling features between the history and the first forecast week."""
    data = SalesData(spark, input_dir, settings)
    forecast_features = data.active_states(data.weekly).withColumns(
        history_features(recent_value_columns())
    )
    return diagnostics.drift(
        with_series_features(data.weekly), forecast_features, HISTORY_FEATURES
    )


def approx_series_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate distinct stores, products and pairs with sales in the trailing quarter, for each of the last 52 weeks.

    The weekly sketches are saved, so other date ranges can be counted without rescanning the sales.
    """
    sketches = sizing.weekly_sketches(SalesData(spark, input_dir, settings).weekly)
    stored_sketches = (
        output_folder(spark, output_dir) / "weekly_sketches"
    ).write_table(sketches)
    week_starts = [
        settings.horizon.weeks_earlier(offset) for offset in range(YEAR_WEEKS, 0, -1)
    ]
    return sizing.rolling_distinct_counts(stored_sketches, week_starts, QUARTER_WEEKS)


def approx_quantity_quantiles(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quantiles of the weekly quantity in each category, for outlier thresholds and median baselines."""
    data = SalesData(spark, input_dir, settings)
    return sizing.quantity_quantiles(
        data.describe_products(data.weekly, "category"), "category", QUANTILE_PERCENTS
    )


def approx_frequent_values(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the most frequent stores, products, brands and manufacturers in the clean sales."""
    data = SalesData(spark, input_dir, settings)
    sales = data.describe_products(data.clean, "brand", "manufacturer")
    return sizing.frequent_values(
        sales, (*SERIES_KEY, "brand", "manufacturer"), FREQUENT_SHARE
    )
