"""Weekly sales aggregates per store-product pair, the input to every forecast."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, row_number, when

from shelfcast.columns import MEASURES, SERIES_KEY, WEEKLY_KEY, WEEKLY_SUMS
from shelfcast.functions.amounts import has_valid_measures, to_amount, total
from shelfcast.functions.calendar import start_of_week
from shelfcast.functions.series import series_window

WEEKLY_COLUMNS = (*WEEKLY_KEY, *WEEKLY_SUMS, "first_sale_date")


def is_history(horizon_start: date) -> Column:
    """Return a predicate matching clean sales that have a store ID and are dated before ``horizon_start``."""
    return col("store_id").isNotNull() & (col("txn_date") < lit(horizon_start))


def sum_by_week(sales: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate batch or streaming clean sales to one row per pair and week with sales.

    Partial aggregation runs before the shuffle, so a high-volume pair does not cause skew.
    """
    return sales.groupBy(
        *SERIES_KEY, start_of_week("txn_date").alias("week_start")
    ).agg(
        F.sum("quantity").alias("quantity_sum"),
        F.sum("net_value").alias("net_value_sum"),
        F.sum("discount").alias("discount_sum"),
        F.min("txn_date").alias("first_sale_date"),
        *extra_aggregates,
    )


def weekly_tally(
    transactions: DataFrame, sellable: DataFrame, horizon_start: date
) -> DataFrame:
    """Compute the weekly history and the transaction count at each cleaning stage in a single scan.

    The counts are ``raw``, ``sellable``, ``clean`` and ``history``. Rejected rows are retained under null keys.
    """
    joined = transactions.join(
        sellable.select("product_id", lit(True).alias("is_sellable")),
        "product_id",
        "left",
    )
    is_clean = col("is_sellable") & has_valid_measures()
    flagged = joined.withColumns(
        {"is_clean": is_clean, "in_history": is_clean & is_history(horizon_start)}
    )
    masked_keys = {
        name: when(col("in_history"), col(name)) for name in ("store_id", "txn_date")
    }
    masked_measures = {
        name: to_amount(when(col("in_history"), col(name))) for name in MEASURES
    }
    masked_product_id = {"product_id": when(col("is_sellable"), col("product_id"))}
    return sum_by_week(
        flagged.withColumns(masked_keys | masked_measures | masked_product_id),
        count("*").alias("raw"),
        count("is_sellable").alias("sellable"),
        count_if("is_clean").alias("clean"),
        count_if("in_history").alias("history"),
    )


def weekly_history_from_tally(weekly_totals: DataFrame) -> DataFrame:
    """Extract the weekly history from the output of ``weekly_tally``."""
    return weekly_totals.filter(col("week_start").isNotNull()).select(*WEEKLY_COLUMNS)


def merge_weekly_totals(
    partial_totals: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Merge partial aggregates for the same pair and week, such as stored totals and late-arriving sales."""
    return partial_totals.groupBy(*WEEKLY_KEY).agg(
        *(total(name).alias(name) for name in WEEKLY_SUMS),
        F.min("first_sale_date").alias("first_sale_date"),
        *extra_aggregates,
    )


def first_week_per_pair(weekly: DataFrame) -> DataFrame:
    """Return the earliest row for each pair."""
    return (
        weekly.withColumn("position", row_number().over(series_window()))
        .filter("position = 1")
        .drop("position")
    )
