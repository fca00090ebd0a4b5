"""Streaming job entry points.

Each job streams the feed files, writes its tables and checkpoint to its own subfolder of ``output_dir``, and returns
its main table. When restarted with the same ``output_dir``, it processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shelfcast.columns import FORECAST_KEY, WEEKLY_KEY
from shelfcast.incremental.tables import KeyedTable
from shelfcast.learning.model import DemandModel
from shelfcast.operators.accuracy import actual_cells, filter_to_horizon
from shelfcast.operators.feed import (
    sellable_deliveries,
    deduplicate_deliveries,
    with_line_rejection_reason,
)
from shelfcast.operators.weekly import sum_by_week
from shelfcast.plans.model_forecasts import resolve_model_folder
from shelfcast.sales_data import SalesData
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import schemas
from shelfcast.sources.folders import Folder
from shelfcast.sources.scratch import output_folder
from shelfcast.streaming.closing import WeekFinalizer
from shelfcast.streaming.ingest import LineStore
from shelfcast.streaming.monitoring import LiveAccuracy, OverrunAlerts
from shelfcast.streaming.runner import run_stream
from shelfcast.streaming.series import LiveForecasts, SeriesState


def stream_feed_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate the feed, store valid lines as clean sales, and quarantine the rest with a rejection reason."""
    data = SalesData(spark, input_dir, settings)
    folder = data.table_folder(output_dir, "feed_lines", from_history=False)
    lines = deduplicate_deliveries(
        with_line_rejection_reason(
            _read_feed_stream(data), data.products, settings.excluded_statuses
        )
    )
    sink = LineStore(folder, lines)
    run_stream(lines, sink.add, folder, settings.feed_poll_interval)
    return sink.accepted.read()


def stream_weekly_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate feed sales by store, product and week, including partial weeks."""
    data = SalesData(spark, input_dir, settings)
    folder = data.table_folder(output_dir, "feed_weeks", from_history=False)
    weekly_sales = sum_by_week(_read_valid_lines(data), count("*").alias("line_count"))
    table = KeyedTable(folder / "weeks", WEEKLY_KEY, weekly_sales.schema)
    run_stream(weekly_sales, table.upsert, folder, settings.feed_poll_interval)
    return table.read()


def stream_closed_weeks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each product's weekly demand once the week closes, with separate totals for sales sent late."""
    data = SalesData(spark, input_dir, settings)
    folder = data.table_folder(output_dir, "closed_weeks", from_history=False)
    lines = _read_valid_lines(data)
    finalizer = WeekFinalizer(folder, lines)
    run_stream(lines, finalizer.add, folder, settings.feed_poll_interval)
    return finalizer.closed.read()


def stream_series_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update lag and rolling features per store-product pair, so forecasts avoid a history scan."""
    data = SalesData(spark, input_dir, settings)
    folder = data.table_folder(output_dir, "series_state")
    state = SeriesState(folder / "state", data.weekly)
    run_stream(_read_valid_lines(data), state.add, folder, settings.feed_poll_interval)
    return state.features()


def stream_forecast_accuracy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track the baseline forecast's error for each week and store as sales arrive."""
    data = SalesData(spark, input_dir, settings)
    folder = data.table_folder(output_dir, "live_accuracy")
    accuracy = LiveAccuracy(folder, data.baseline)
    actuals = actual_cells(_read_valid_lines(data), settings.horizon)
    run_stream(actuals, accuracy.update, folder, settings.feed_poll_interval)
    return accuracy.scores.read()


def stream_forecast_overruns(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Emit a restocking alert when a store-product pair's weekly sales exceed its baseline forecast."""
    data = SalesData(spark, input_dir, settings)
    folder = data.table_folder(output_dir, "overruns")
    overruns = OverrunAlerts(folder, data.baseline)
    lines = filter_to_horizon(_read_valid_lines(data), settings.horizon).select(
        *FORECAST_KEY, "line_id", "sent_at", "quantity"
    )
    run_stream(lines, overruns.add, folder, settings.feed_poll_interval)
    return overruns.alerts.read()


def stream_model_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast a store-product pair's next week with the demand model whenever new sales arrive for it.

    The first run pins the current model. Later runs reuse it even if another model has since been promoted.
    """
    data = SalesData(spark, input_dir, settings)
    output = output_folder(spark, output_dir)
    folder = data.table_folder(output.path, "live_forecasts")
    if not folder.contains("model.json"):
        folder.write_record(
            "model.json", {"path": resolve_model_folder(data, output, model_dir).path}
        )
    model = DemandModel.load(Folder(spark, folder.read_record("model.json")["path"]))
    forecaster = LiveForecasts(folder, data.series, model, data.products, data.stores)
    run_stream(
        _read_valid_lines(data), forecaster.add, folder, settings.feed_poll_interval
    )
    return forecaster.forecasts.read()


def _read_feed_stream(data: SalesData) -> DataFrame:
    return data.tables.read_stream(schemas.FEED, data.settings.feed_batch_bytes)


def _read_valid_lines(data: SalesData) -> DataFrame:
    return deduplicate_deliveries(
        sellable_deliveries(_read_feed_stream(data), data.sellable)
    )
