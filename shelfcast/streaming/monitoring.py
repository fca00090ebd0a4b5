"""Monitoring of a static forecast against streaming sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfcast.columns import AMOUNT_TYPE, FORECAST_KEY, TOTAL_TYPE
from shelfcast.incremental.partitioning import BY_HORIZON_WEEK
from shelfcast.incremental.tables import CompactedTable, KeyedTable
from shelfcast.operators.accuracy import comparison_columns, scores
from shelfcast.operators.ordering import with_running_totals
from shelfcast.sources.folders import Folder

_STORE_WEEK_KEYS = ("week", "store_id")
_LINE_SCHEMA = "week bigint, store_id bigint, product_id bigint, forecast bigint, line_id bigint, sent_at timestamp_ntz"


class LiveAccuracy:
    """Maintains running forecast error metrics per week and store in ``scores``, starting from zero sales."""

    def __init__(self, folder: Folder, forecast: DataFrame) -> None:
        initial_cells = forecast.withColumn("actual", lit(None).cast(TOTAL_TYPE))
        self._cells = KeyedTable.starting_with(
            initial_cells, folder / "cells", FORECAST_KEY, BY_HORIZON_WEEK
        )
        initial_scores = _compute_store_scores(self._cells.read())
        self.scores = KeyedTable.starting_with(
            initial_scores, folder / "scores", _STORE_WEEK_KEYS, BY_HORIZON_WEEK
        )

    def update(self, batch_id: str, actuals: DataFrame) -> None:
        """Upsert the latest cumulative actuals and recompute scores for the affected weeks and stores."""
        forecast = self._cells.read(actuals.select(*FORECAST_KEY)).drop("actual")
        self._cells.upsert(batch_id, actuals.join(forecast, list(FORECAST_KEY), "left"))
        self.scores.upsert(
            batch_id,
            _compute_store_scores(
                self._cells.read(actuals.select(*_STORE_WEEK_KEYS).distinct())
            ),
        )


class OverrunAlerts:
    """Records in ``alerts`` the first line, by send time, at which a key's cumulative sales exceed its ``forecast``.

    An out-of-order arrival can change which line triggers an alert, so all lines for forecast keys are retained.
    """

    def __init__(self, folder: Folder, forecast: DataFrame) -> None:
        alert_schema = StructType.fromDDL(f"{_LINE_SCHEMA}, sold_so_far {TOTAL_TYPE}")
        line_schema = StructType.fromDDL(f"{_LINE_SCHEMA}, quantity {AMOUNT_TYPE}")
        self.alerts = KeyedTable(
            folder / "alerts", FORECAST_KEY, alert_schema, BY_HORIZON_WEEK
        )
        self._lines = CompactedTable(
            folder / "lines", FORECAST_KEY, line_schema, BY_HORIZON_WEEK
        )
        self._forecast = (folder / "forecast").table_once(
            lambda: forecast.withColumnRenamed("quantity", "forecast")
        )

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Append ``lines``, which must have a ``week`` column, and upsert new or changed alerts."""
        self._lines.append(batch_id, lines.join(self._forecast, list(FORECAST_KEY)))
        self._lines.compact_if_due()
        affected = self._lines.read_near(lines).join(
            lines.select(*FORECAST_KEY).distinct(), list(FORECAST_KEY), "left_semi"
        )
        running_totals = with_running_totals(
            affected,
            FORECAST_KEY,
            ["sent_at", "line_id"],
            {"sold_so_far": col("quantity")},
        )
        cumulative_qty = col("sold_so_far")
        forecast = col("forecast")
        overruns = running_totals.filter(
            (cumulative_qty > forecast) & (cumulative_qty - col("quantity") <= forecast)
        )
        self.alerts.upsert_differing(
            batch_id,
            overruns.withColumn("sold_so_far", cumulative_qty.cast(TOTAL_TYPE)),
        )


def _compute_store_scores(cells: DataFrame) -> DataFrame:
    return (
        cells.select(*FORECAST_KEY, *comparison_columns("actual", "quantity"))
        .groupBy(*_STORE_WEEK_KEYS)
        .agg(*scores())
    )
