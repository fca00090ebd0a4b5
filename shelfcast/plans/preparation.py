"""Data preparation jobs that transform raw transactions into training tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month

from shelfcast.columns import SERIES_KEY, WEEKLY_KEY
from shelfcast.execution import repartition_at_least
from shelfcast.functions.calendar import calendar_features
from shelfcast.learning.training import Training
from shelfcast.operators import categories, cleaning, sampling
from shelfcast.operators.features import fill_idle_weeks, with_history_features
from shelfcast.operators.weekly import sum_by_week
from shelfcast.sales_data import SalesData
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import Folder
from shelfcast.sources.scratch import materialize, output_folder

# Zero-filling multiplies the row count after the last shuffle, so scale up the partitions of dense series by this factor.
_DENSE_TASK_FACTOR = 4


def clean_transactions(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the valid transactions of sellable products, with measures rounded to two decimals."""
    return SalesData(spark, input_dir, settings).clean


def sold_products(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter the product dimension to sellable products that have transactions."""
    data = SalesData(spark, input_dir, settings)
    return cleaning.sold_products(data.transactions, data.sellable)


def consolidated_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the master table of cleaned sales enriched with product and store attributes."""
    master_df = SalesData(spark, input_dir, settings).master
    return (output_folder(spark, output_dir) / "consolidated_sales").write_table(
        master_df
    )


def weekly_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the cleaned sales history, aggregated by store, product and week."""
    weekly = SalesData(spark, input_dir, settings).weekly
    return (output_folder(spark, output_dir) / "weekly_sales").write_table(weekly)


def feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the weekly sales with their calendar, lag, rolling, product and store features."""
    features = SalesData(spark, input_dir, settings).features
    return (output_folder(spark, output_dir) / "feature_table").write_table(features)


def dense_weekly_features(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Zero-fill weeks without sales in the history year, so that lags are measured in calendar weeks."""
    year_start = date(settings.horizon.history_year, 1, 1)
    first_monday = year_start - timedelta(days=year_start.weekday())
    data = SalesData(spark, input_dir, settings)
    weekly = data.weekly.filter(col("week_start") >= lit(first_monday))
    series = repartition_at_least(
        weekly, data.series_tasks * _DENSE_TASK_FACTOR, *SERIES_KEY
    )
    return with_history_features(
        fill_idle_weeks(series, settings.horizon.start, with_recent=True),
        has_recent=True,
    )


def stratified_split(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Randomly split the weekly rows into training and test sets, stratified by month with exact proportions."""
    weekly = SalesData(spark, input_dir, settings).weekly
    keys_with_month = materialize(
        weekly.select(*WEEKLY_KEY, month("first_sale_date").alias("month"))
    )
    return sampling.stratified_split(
        keys_with_month, settings.train_share, settings.seed
    )


def tuning_sample(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag the training and test rows sampled for hyperparameter tuning, and write them with their features.

    Any search with the same ``output_dir``, inputs and settings reuses these samples.
    """
    training = Training.of(
        SalesData(spark, input_dir, settings), output_folder(spark, output_dir)
    )
    training.samples()
    return training.marked_rows.select(*WEEKLY_KEY, "split", "sampled")


def category_codes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the vocabulary of each categorical feature, mapping its values to consecutive integer codes."""
    return _write_vocabulary(
        SalesData(spark, input_dir, settings), output_folder(spark, output_dir)
    )


def encode_new_weeks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Encode the feed's weekly sales with the vocabulary in ``output_dir``, building it if it does not exist."""
    data = SalesData(spark, input_dir, settings)
    vocabulary = (output_folder(spark, output_dir) / "vocabulary").table_once(
        lambda: _build_vocabulary(data)
    )
    new_weeks = _with_categorical_features(data, sum_by_week(data.feed_lines))
    return categories.encode(new_weeks, categories.ValueLookup(vocabulary, "code"))


def training_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the vocabulary and a model-agnostic numeric matrix of the label and features, in a fixed column order."""
    data = SalesData(spark, input_dir, settings).with_stored_weekly()
    folder = output_folder(spark, output_dir)
    vocabulary = categories.ValueLookup(_write_vocabulary(data, folder), "code")
    return (folder / "training_matrix").write_table(
        categories.training_matrix(data.features, vocabulary)
    )


def target_encoding(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Target-encode store, product, brand and manufacturer using their smoothed mean demand in prior weeks."""
    data = SalesData(spark, input_dir, settings)
    return categories.expanding_target_encoding(
        materialize(data.weekly.select(*WEEKLY_KEY, "quantity_sum")), data.products
    )


def _with_categorical_features(data: SalesData, weekly: DataFrame) -> DataFrame:
    return data.describe(weekly.withColumns(calendar_features("first_sale_date")))


def _build_vocabulary(data: SalesData) -> DataFrame:
    return categories.build_vocabulary(_with_categorical_features(data, data.weekly))


def _write_vocabulary(data: SalesData, folder: Folder) -> DataFrame:
    return (folder / "vocabulary").write_table(_build_vocabulary(data))
