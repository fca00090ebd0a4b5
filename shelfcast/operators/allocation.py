"""Top-down forecasting: forecast each product's total demand and allocate it to stores in whole units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, greatest, lit, when

from shelfcast.columns import FORECAST_KEY, SERIES_KEY, RECENT_VALUE_COLUMNS
from shelfcast.execution import broadcast_if_small, estimate_row_bytes
from shelfcast.functions.amounts import total, sum_or_zero
from shelfcast.operators.baselines import moving_average
from shelfcast.operators.ordering import with_running_totals
from shelfcast.operators.recursion import recursive_forecast
from shelfcast.settings import Horizon
from shelfcast.sources.scratch import materialize

_PRODUCT_WEEK = ["product_id", "week"]


def top_down_forecast(
    weekly: DataFrame, is_active_week: Column, horizon: Horizon
) -> DataFrame:
    """Allocate each product's forecast to its active pairs in proportion to their sales in active weeks.

    Uses the largest remainder method, breaking ties by lowest store id. Weights are scaled to integer hundredths to
    keep the arithmetic exact. ``weekly`` is read twice and should be materialized.
    """
    weights = materialize(
        weekly.filter(is_active_week)
        .groupBy(*SERIES_KEY)
        .agg(total("quantity_sum").alias("weight"))
    )
    # Clamp the divisor to at least 1. If a product's weights are all 0, its shares are 0 for any divisor.
    totals = weights.groupBy("product_id").agg(
        greatest(_to_hundredths(total("weight")), lit(1)).alias("whole")
    )
    shares = (
        weights.join(
            _materialize_product_lookup(
                product_forecasts(weekly, horizon).join(totals, "product_id")
            ),
            "product_id",
        )
        .withColumn("claim", col("product_forecast") * _to_hundredths(col("weight")))
        .withColumns(
            {
                "rounded_down": expr("claim div whole"),
                "remainder": col("claim") % col("whole"),
            }
        )
    )
    unallocated = shares.groupBy(*_PRODUCT_WEEK).agg(
        expr("sum(remainder) div max(whole)").alias("left_over")
    )
    # A product sold by most stores would skew a window partition, so avoid ranking its pairs in a single task.
    ranked = with_running_totals(
        shares, _PRODUCT_WEEK, [desc("remainder"), "store_id"], {"place": lit(1)}
    )
    quantity = col("rounded_down") + (col("place") <= col("left_over")).cast("bigint")
    return ranked.join(_materialize_product_lookup(unallocated), _PRODUCT_WEEK).select(
        *FORECAST_KEY, "product_forecast", "weight", quantity.alias("quantity")
    )


def product_forecasts(weekly: DataFrame, horizon: Horizon) -> DataFrame:
    """Forecast each product's sales across stores with a recursive moving average. Weeks without sales count as 0."""
    recent_totals = [
        total(
            when(
                col("week_start") == lit(horizon.weeks_earlier(lag)),
                col("quantity_sum"),
            )
        ).alias(name)
        for lag, name in enumerate(RECENT_VALUE_COLUMNS, start=1)
    ]
    constant_cols = {"origin": lit(horizon.start), "store_id": lit(None)}
    states = weekly.groupBy("product_id").agg(*recent_totals).withColumns(constant_cols)
    forecast = recursive_forecast(states, horizon.weeks, moving_average)
    return forecast.select(*_PRODUCT_WEEK, col("quantity").alias("product_forecast"))


def _to_hundredths(amount: Column) -> Column:
    return (amount * 100).cast("decimal(28,0)")


def _materialize_product_lookup(df: DataFrame) -> DataFrame:
    materialized = materialize(df)
    return broadcast_if_small(
        materialized,
        materialized.agg(sum_or_zero(estimate_row_bytes(materialized))).first()[0],
    )
