"""Univariate baseline forecasts that require no training."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    collect_list,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shelfcast.columns import SERIES_KEY, RECENT_VALUE_COLUMNS
from shelfcast.functions.amounts import mean_in_units
from shelfcast.functions.calendar import weeks_between

INTERMITTENT_WEIGHT = 0.1
SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 10))
# Errors within this tolerance are treated as ties when selecting a smoothing weight.
ERROR_TOLERANCE = 1e-6


def moving_average(states: DataFrame) -> DataFrame:
    """Predict the exact mean of the non-null recent values, rounded half to even. Implements ``Predictor``."""
    recent = {
        "recent_sum": expr(
            " + ".join(f"coalesce({name}, 0)" for name in RECENT_VALUE_COLUMNS)
        ),
        "recent_count": expr(
            " + ".join(f"int({name} IS NOT NULL)" for name in RECENT_VALUE_COLUMNS)
        ),
    }
    return states.withColumns(recent).withColumn(
        "prediction", mean_in_units(col("recent_sum"), col("recent_count"))
    )


def croston_rates(weekly: DataFrame, is_active_week: Column, start: date) -> DataFrame:
    """Estimate weekly demand with Croston's method: smoothed order size divided by smoothed inter-demand interval.

    A pair with a single order has no interval yet, so it falls back to the time from that order to ``start``.
    """
    weeks = col("series.week_start")
    gap_count = size("series") - 1
    gaps = zip_with(
        F.slice(weeks, 1, gap_count),
        _array_tail(weeks),
        lambda prev, curr: weeks_between(prev, curr),
    )
    gap_weeks = when(gap_count > 0, _smooth(col("gaps"))).otherwise(
        weeks_between(weeks[0], lit(start))
    )
    return (
        _collect_active_series(weekly, is_active_week)
        .withColumn("gaps", gaps)
        .select(
            *SERIES_KEY,
            size("series").cast("bigint").alias("sales_weeks"),
            _smooth(col("series.quantity")).alias("order_size"),
            gap_weeks.alias("gap_weeks"),
        )
        .withColumn("weekly_rate", col("order_size") / col("gap_weeks"))
    )


def exponential_smoothing(weekly: DataFrame, is_active_week: Column) -> DataFrame:
    """Smooth each series with the smallest alpha in ``SMOOTHING_WEIGHTS`` that minimizes one-step absolute error."""
    quantities = col("series.quantity")

    def fit(alpha: Column) -> Column:
        def build_state(abs_error: Column, level: Column) -> Column:
            return struct(
                alpha.alias("alpha"),
                abs_error.alias("abs_error"),
                level.alias("forecast"),
            )

        def update_state(state: Column, quantity: Column) -> Column:
            error = quantity - state["forecast"]
            return build_state(
                state["abs_error"] + F.abs(error), state["forecast"] + alpha * error
            )

        return aggregate(
            _array_tail(quantities), build_state(lit(0.0), quantities[0]), update_state
        )

    min_error = array_min("fits.abs_error")
    best_fit = F.filter(
        "fits", lambda candidate: candidate["abs_error"] <= min_error + ERROR_TOLERANCE
    )[0]
    return (
        _collect_active_series(weekly, is_active_week)
        .withColumn("fits", transform(lit(list(SMOOTHING_WEIGHTS)), fit))
        .select(*SERIES_KEY, inline(array(best_fit)))
    )


def _collect_active_series(weekly: DataFrame, is_active_week: Column) -> DataFrame:
    """Collect each active pair's weekly sales into an array sorted by week, with at most 53 elements per year.

    Repartitions first because partial aggregation of ``collect_list`` would not reduce the shuffle size.
    """
    week = struct("week_start", col("quantity_sum").cast("double").alias("quantity"))
    return (
        weekly.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list(week)).alias("series"),
            F.max(is_active_week).alias("active"),
        )
        .filter("active")
    )


def _smooth(values: Column) -> Column:
    return aggregate(
        _array_tail(values),
        values[0].cast("double"),
        lambda estimate, value: estimate + INTERMITTENT_WEIGHT * (value - estimate),
    )


def _array_tail(values: Column) -> Column:
    return F.slice(values, 2, size(values))
