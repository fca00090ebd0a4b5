"""Selection of the store-product pairs to forecast, their initial states and the forecast horizon grid."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from shelfcast.columns import (
    LOOKBACK_PERIODS,
    SERIES_KEY,
    WEEKLY_KEY,
    RECENT_VALUE_COLUMNS,
    TOTAL_TYPE,
    WEEKLY_SUMS,
)
from shelfcast.functions.calendar import (
    calendar_features,
    horizon_week_start,
    weeks_between,
)
from shelfcast.functions.series import sum_columns, series_window, lag_values
from shelfcast.settings import Horizon

QUARTER_WEEKS = 13


def active_pairs(weekly: DataFrame, is_active_week: Column) -> DataFrame:
    """Return pairs with a sales week matching ``is_active_week``, with their active week count and last active week."""
    return (
        weekly.filter(is_active_week)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("active_weeks"),
            F.max("week_start").alias("last_active_week"),
        )
    )


def explode_weeks(horizon_weeks: int) -> Column:
    """Return a generator expression that explodes a row into one row per ``week`` of the horizon."""
    return explode(sequence(lit(1).cast("bigint"), lit(horizon_weeks))).alias("week")


def build_horizon_grid(pairs: DataFrame, horizon: Horizon) -> DataFrame:
    """Build one row per pair and horizon week. Calendar features use the Monday, as there is no sale date yet."""
    grid = pairs.select(explode_weeks(horizon.weeks), *SERIES_KEY)
    dated_grid = grid.withColumn(
        "week_start", horizon_week_start(col("week"), horizon.start)
    )
    return dated_grid.withColumns(calendar_features("week_start"))


def series_states(
    weekly: DataFrame,
    origins: Sequence[date],
    is_active_week: Column | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Compute the point-in-time state of each series before each of the forecast ``origins`` (Mondays).

    All origins share a single pass. If ``is_active_week`` is given, only pairs with an active week before the origin
    are included.

    Returns:
        ``origin``, the series key, ``last_week`` (the last sales week before the origin), ``RECENT_VALUE_COLUMNS``,
        and the ``carried`` columns passed through from that week.
    """
    window = series_window()
    quantities = [
        col("quantity_sum"),
        *lag_values("quantity_sum", LOOKBACK_PERIODS - 1),
    ]
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weekly_states = weekly.select(
        *SERIES_KEY,
        col("week_start").alias("last_week"),
        *(
            quantity.alias(name)
            for quantity, name in zip(quantities, RECENT_VALUE_COLUMNS, strict=True)
        ),
        lead("week_start").over(window).alias("next_week"),
        (
            lit(True)
            if is_active_week is None
            else F.max(is_active_week).over(running_window)
        ).alias("active"),
        *carried,
    )
    origin = col("origin")
    next_week = col("next_week")
    is_last_before_origin = (col("last_week") < origin) & (
        next_week.isNull() | (next_week >= origin)
    )
    return (
        weekly_states.withColumn("origin", explode(lit(list(origins))))
        .filter(col("active") & is_last_before_origin)
        .select("origin", *SERIES_KEY, "last_week", *RECENT_VALUE_COLUMNS, *carried)
    )


def series_end_columns(is_active_week: Column) -> dict[str, Column]:
    """Return window expressions that record the initial forecast state on each pair's last weekly row.

    ``latest_weeks`` holds the last ``LOOKBACK_PERIODS`` weeks and quantities, newest first, and is null on other rows.
    ``active`` is true if any week up to and including the current row matches ``is_active_week``.
    """
    window = series_window()
    week = struct("week_start", "quantity_sum")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest_weeks = F.slice(
        array(week, *lag_values(week, LOOKBACK_PERIODS - 1)),
        1,
        row_number().over(window),
    )
    is_last = lead("week_start").over(window).isNull()
    return {
        "latest_weeks": when(is_last, latest_weeks),
        "active": F.max(is_active_week).over(running_window),
    }


def latest_series_rows(series: DataFrame) -> DataFrame:
    """Return the latest row for each pair. The input must include ``series_end_columns``."""
    return series.filter(col("latest_weeks").isNotNull())


def latest_series_states(
    series: DataFrame, origin: date, carried: Sequence[str] = ()
) -> DataFrame:
    """Build ``series_states`` for active pairs from ``series_end_columns``. ``origin`` must be later than all rows."""
    lags = (
        get("latest_weeks", i)["quantity_sum"].alias(name)
        for i, name in enumerate(RECENT_VALUE_COLUMNS)
    )
    base_columns = (
        lit(origin).alias("origin"),
        *SERIES_KEY,
        col("week_start").alias("last_week"),
    )
    return (
        latest_series_rows(series)
        .filter("active")
        .select(*base_columns, *lags, *carried)
    )


def recently_active_states(
    weekly: DataFrame, origins: Sequence[date], carried: Sequence[str] = ()
) -> DataFrame:
    """Return ``series_states`` for pairs with a sale in the ``QUARTER_WEEKS`` weeks before each origin."""
    states = series_states(weekly, origins, carried=carried)
    return states.filter(weeks_between("last_week", "origin") <= QUARTER_WEEKS)


def append_forecast(
    weekly: DataFrame, forecast: DataFrame, horizon: Horizon
) -> DataFrame:
    """Union the weekly history with its forecast. Forecast rows have a quantity but null net value and discount."""
    history = weekly.select(*WEEKLY_KEY, lit(False).alias("is_forecast"), *WEEKLY_SUMS)
    future = forecast.select(
        *SERIES_KEY,
        horizon_week_start(col("week"), horizon.start).alias("week_start"),
        lit(True).alias("is_forecast"),
        col("quantity").cast(TOTAL_TYPE).alias("quantity_sum"),
    )
    return history.unionByName(future, allowMissingColumns=True)
