"""Replenishment planning: stock targets, service levels, demand classification and lapsed pair detection."""

from __future__ import annotations

import math
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.amounts import share, total
from shelfcast.functions.calendar import weeks_between
from shelfcast.operators.horizon import QUARTER_WEEKS
from shelfcast.settings import Horizon

# Demand classification thresholds (Syntetos, Boylan and Croston, 2005): the average demand interval (ADI) in weeks,
# and the squared coefficient of variation of the quantities sold.
ADI_THRESHOLD = 1.32
CV_SQUARED_THRESHOLD = 0.49


def stock_targets(
    weekly: DataFrame, horizon: Horizon, service_level: float
) -> DataFrame:
    """Compute the stock each pair needs to cover the horizon with probability ``service_level``.

    Assumes approximately normal demand, with the mean and standard deviation of the last ``QUARTER_WEEKS`` calendar
    weeks. Weeks without sales count as 0 and add nothing to the sums, so no zero-filling is needed.
    """
    scaled_qty = (col("quantity_sum") * 100).cast("double")
    var_numerator = (
        QUARTER_WEEKS * F.sum(scaled_qty * scaled_qty) - F.sum(scaled_qty) ** 2
    )
    stats = (
        weekly.filter(col("week_start") >= lit(horizon.weeks_earlier(QUARTER_WEEKS)))
        .groupBy(*SERIES_KEY)
        .agg(
            (F.sum(scaled_qty) / (100 * QUARTER_WEEKS)).alias("weekly_mean"),
            (
                sqrt(
                    greatest(var_numerator, lit(0.0))
                    / (QUARTER_WEEKS * (QUARTER_WEEKS - 1))
                )
                / 100
            ).alias("weekly_std"),
        )
    )
    safety_factor = NormalDist().inv_cdf(service_level) * math.sqrt(horizon.weeks)
    target = F.round(col("weekly_mean") * horizon.weeks + col("safety_stock"), 6)
    return stats.withColumn(
        "safety_stock", col("weekly_std") * safety_factor
    ).withColumn("target", ceil(target))


def achieved_service_levels(
    targets: DataFrame, actuals: DataFrame, group_by: str
) -> DataFrame:
    """Backtest stock ``targets`` against actual demand over the horizon, giving stockouts and fill rate per group."""
    demand_by_pair = actuals.groupBy(*SERIES_KEY).agg(total("actual").alias("demand"))
    demand = zeroifnull("demand")
    target = col("target")
    return (
        targets.join(demand_by_pair, list(SERIES_KEY), "left")
        .groupBy(group_by)
        .agg(
            count("*").alias("pair_count"),
            count_if(demand > target).alias("stockouts"),
            F.sum(target).alias("stocked"),
            total(demand).alias("demand"),
            total(least(demand, target)).alias("served"),
        )
        .withColumn("fill_rate", share(col("served"), col("demand")))
    )


def demand_classes(weekly: DataFrame, as_of_date: date) -> DataFrame:
    """Classify each pair's demand up to ``as_of_date`` as smooth, erratic, intermittent or lumpy."""
    quantity = col("quantity_sum").cast("double")
    stats = weekly.groupBy(*SERIES_KEY).agg(
        (weeks_between(F.min("week_start"), lit(as_of_date)) / count("*")).alias(
            "weeks_per_sale"
        ),
        zeroifnull(try_divide(var_pop(quantity), avg(quantity) ** 2)).alias(
            "size_variation"
        ),
    )
    high_adi = col("weeks_per_sale") > ADI_THRESHOLD
    high_cv = F.round("size_variation", 6) > CV_SQUARED_THRESHOLD
    demand_class = (
        when(high_adi & high_cv, "lumpy")
        .when(high_adi, "intermittent")
        .when(high_cv, "erratic")
    )
    return stats.withColumn("demand_class", demand_class.otherwise("smooth"))


def lapsed_pairs(
    weekly: DataFrame, is_active_week: Column, as_of_date: date, significance: float
) -> DataFrame:
    """Return active pairs whose sales gap before ``as_of_date`` has a probability below ``significance``.

    The probability uses the historical sale rate: the fraction of weeks with a sale, after the first and up to the
    last. Laplace smoothing adds one week with a sale and one without, so a short series never gets a rate of 1.
    """
    first_week = F.min("week_start")
    last_week = F.max("week_start")
    return (
        weekly.groupBy(*SERIES_KEY)
        .agg(
            last_week.alias("last_week"),
            (weeks_between(last_week, lit(as_of_date)) - 1).alias("idle_weeks"),
            (count("*") / (weeks_between(first_week, last_week) + 2)).alias(
                "sale_rate"
            ),
            F.max(is_active_week).alias("active"),
        )
        .withColumn("silence_chance", (1 - col("sale_rate")) ** col("idle_weeks"))
        .filter(col("active") & (F.round("silence_chance", 9) < significance))
        .drop("active")
    )
