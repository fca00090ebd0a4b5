"""Jobs that update stored tables incrementally.

The first run in an ``output_dir`` performs the initial load. Batch IDs are derived from a fingerprint of the input
files, so reruns on the same files are idempotent, and a run on newer files applies only the new data. A run with a
different horizon, business rules or history is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.columns import HISTORY_FEATURES, WEEKLY_KEY
from shelfcast.functions.amounts import total
from shelfcast.functions.calendar import is_before
from shelfcast.incremental.catalog import ProductCatalog
from shelfcast.incremental.features import FeatureTable
from shelfcast.incremental.forecasts import AdjustedForecast, upsert_planner_entries
from shelfcast.incremental.partitioning import BY_STORE
from shelfcast.incremental.weekly import WeeklyTable
from shelfcast.operators.baselines import moving_average
from shelfcast.operators.cleaning import sellable_products
from shelfcast.operators.horizon import series_states
from shelfcast.operators.planners import OVERRIDING_PLANNER, get_planner_forecast
from shelfcast.operators.recursion import recursive_forecast
from shelfcast.operators.weekly import sum_by_week
from shelfcast.sales_data import SalesData
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import FEED, PLANNER_FORECASTS, PRODUCT_UPDATES, Table
from shelfcast.sources.scratch import materialize, output_folder


def weekly_sales_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge new and late-arriving sales from the feed into the stored weekly table.

    Records are merged in two batches: those sent before the middle week of the horizon, then the rest.
    """
    data = SalesData(spark, input_dir, settings)
    table = WeeklyTable(
        data.table_folder(output_dir, "merged_weekly_sales"), data.weekly
    )
    is_early = is_before(
        "sent_at", settings.horizon.monday(settings.horizon.weeks // 2 + 1)
    )
    batch_id = _batch_name(data, FEED)
    table.merge(f"{batch_id}-early", data.feed_deliveries.filter(is_early))
    table.merge(f"{batch_id}-late", data.feed_deliveries.filter(~is_early))
    return table.read()


def feature_table_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally refresh the stored feature table from the feed, and return the changed rows."""
    data = SalesData(spark, input_dir, settings)
    folder = data.table_folder(output_dir, "refreshed_features")
    weekly = WeeklyTable(folder / "weekly", data.weekly, BY_STORE, in_place=True)
    features = FeatureTable(
        folder / "features", weekly, data.products, data.stores, data.series_tasks
    )
    batch_id = _batch_name(data, FEED)
    weekly.merge(batch_id, data.feed_deliveries)
    features.refresh()
    return features.changes(batch_id).select(
        *WEEKLY_KEY, "change", "first_sale_date", "quantity_sum", *HISTORY_FEATURES
    )


def rolling_reforecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute the baseline forecast from the data available one week later, and compare it with the previous one.

    Forecasts are kept in one table, partitioned by ``origin``. The previous forecast is written only if it is missing,
    so a rerun overwrites only the new partition.
    """
    data = SalesData(spark, input_dir, settings)
    versions_folder = output_folder(spark, output_dir) / "forecast_versions"
    origin = settings.horizon.start
    new_origin = settings.horizon.monday(2)

    def build_forecast(states: DataFrame) -> DataFrame:
        return recursive_forecast(
            states, settings.horizon.weeks, moving_average
        ).select(*WEEKLY_KEY, "quantity")

    history = materialize(data.weekly.select(*WEEKLY_KEY, "quantity_sum"))
    feed_totals = sum_by_week(
        data.feed_lines.filter(is_before("sent_at", new_origin))
    ).select(history.columns)
    updated_history = (
        history.unionByName(feed_totals)
        .groupBy(*WEEKLY_KEY)
        .agg(total("quantity_sum").alias("quantity_sum"))
    )
    states = series_states(
        updated_history,
        [new_origin],
        data.is_active_week | (col("week_start") == lit(origin)),
    )
    previous = (versions_folder / f"origin={origin}").table_once(
        lambda: build_forecast(data.active_states(history))
    )
    current = (versions_folder / f"origin={new_origin}").write_table(
        build_forecast(states)
    )
    return current.join(
        previous.withColumnRenamed("quantity", "previous_quantity"),
        list(WEEKLY_KEY),
        "left",
    )


def product_catalog_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert product updates into the stored product dimension, keeping the status filter and attributes current."""
    return _build_updated_product_dimension(
        SalesData(spark, input_dir, settings), output_folder(spark, output_dir)
    )


def weekly_sales_restate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Restate the stored weekly history for the updated product dimension, and return the deleted and inserted rows."""
    data = SalesData(spark, input_dir, settings)
    folder = output_folder(spark, output_dir)
    table = WeeklyTable(
        data.table_folder(folder.path, "restated_weekly_sales"), data.weekly
    )
    sellable = sellable_products(
        _build_updated_product_dimension(data, folder), settings.excluded_statuses
    )
    batch_id = _batch_name(data, PRODUCT_UPDATES)
    table.restate(batch_id, data.transactions, sellable, settings.horizon.start)
    return table.changes(batch_id).select(
        *WEEKLY_KEY, "change", *data.weekly.drop(*WEEKLY_KEY).columns
    )


def planner_forecast_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert each planner's latest valid entry per forecast key into a stored table, and quarantine invalid entries."""
    data = SalesData(spark, input_dir, settings)
    folder = data.table_folder(output_dir, "planner_entries", from_history=False)
    batch_id = _batch_name(data, PLANNER_FORECASTS)
    return upsert_planner_entries(
        folder, batch_id, data.planner_entries, settings.horizon.weeks
    )


def forecast_override_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the supply desk's overrides into the stored baseline forecast, retaining the replaced values."""
    data = SalesData(spark, input_dir, settings)
    forecast = AdjustedForecast(
        data.table_folder(output_dir, "adjusted_forecast"), data.baseline
    )
    forecast.override(
        _batch_name(data, PLANNER_FORECASTS),
        get_planner_forecast(data.planner_forecasts, OVERRIDING_PLANNER),
    )
    return forecast.read()


def _build_updated_product_dimension(data: SalesData, folder: Folder) -> DataFrame:
    catalog = ProductCatalog(folder / "product_catalog", data.product_register)
    catalog.apply(_batch_name(data, PRODUCT_UPDATES), data.tables.read(PRODUCT_UPDATES))
    return catalog.read()


def _batch_name(data: SalesData, table: Table) -> str:
    return f"{table.name}-{data.tables.fingerprint([table])}"
