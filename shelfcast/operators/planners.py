"""Validation, revision handling and ranking of planner-submitted forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    max_by,
    rank,
    rint,
    struct,
    when,
    zeroifnull,
)

from shelfcast.columns import FORECAST_KEY, SERIES_KEY, TOTAL_TYPE
from shelfcast.functions.amounts import (
    wmape_from_totals,
    is_false_or_null,
    total,
    sum_or_zero,
)
from shelfcast.operators.ordering import latest_per_key
from shelfcast.operators.row_limit import limit_status

BASELINE_PLANNER = "house_baseline"
OVERRIDING_PLANNER = "supply_desk"

ENTRY_KEY = ("planner", *FORECAST_KEY)
REVISION_ORDER = ("submitted_at", "entry_id")
REJECTION_REASONS = ("bad_key", "bad_week", "bad_quantity")
MAX_QUANTITY = 1e9


def entry_rejection_reason(horizon_weeks: int) -> Column:
    """Return the first of ``REJECTION_REASONS`` that applies to an entry, or null if it is valid."""
    quantity = col("quantity")
    return (
        when(col("store_id").isNull() | col("product_id").isNull(), "bad_key")
        .when(is_false_or_null(col("week").between(1, horizon_weeks)), "bad_week")
        .when(
            is_false_or_null(
                quantity.between(0, MAX_QUANTITY) & (quantity == rint(quantity))
            ),
            "bad_quantity",
        )
    )


def invalid_entries(entries: DataFrame, horizon_weeks: int) -> DataFrame:
    """Return the entries that fail validation, with their rejection ``reason``."""
    return entries.withColumn("reason", entry_rejection_reason(horizon_weeks)).filter(
        col("reason").isNotNull()
    )


def valid_entries(entries: DataFrame, horizon_weeks: int) -> DataFrame:
    """Return the entries that pass validation, with ``quantity`` cast to bigint."""
    valid = entries.filter(entry_rejection_reason(horizon_weeks).isNull())
    return valid.select(*ENTRY_KEY, col("quantity").cast("bigint"), *REVISION_ORDER)


def latest_valid_entries(entries: DataFrame, horizon_weeks: int) -> DataFrame:
    """Return the latest valid entry per planner and forecast key. Invalid revisions never supersede an entry."""
    return latest_per_key(
        valid_entries(entries, horizon_weeks), ENTRY_KEY, REVISION_ORDER
    )


def get_planner_forecast(latest_entries: DataFrame, planner: str) -> DataFrame:
    """Return one planner's latest entries in the forecast schema."""
    return latest_entries.filter(col("planner") == planner).select(
        *FORECAST_KEY, "quantity"
    )


def audit_entries(entries: DataFrame, horizon_weeks: int, row_limit: int) -> DataFrame:
    """Compute audit counts for all entries in one scan, aggregating by entry key, then by pair, then by planner."""
    is_valid = col("fault").isNull()
    by_key = entries.groupBy(
        *ENTRY_KEY, entry_rejection_reason(horizon_weeks).alias("fault")
    ).agg(
        F.count("*").alias("entries"),
        max_by("quantity", struct(*REVISION_ORDER)).alias("quantity"),
    )
    counts = {
        "entry_count": F.sum("entries"),
        **{
            reason: sum_or_zero(when(col("fault") == reason, col("entries")))
            for reason in REJECTION_REASONS
        },
        "superseded": sum_or_zero(when(is_valid, col("entries") - 1)),
        "current_rows": count_if(is_valid),
        "zero_rows": count_if(is_valid & (col("quantity") == 0)),
    }
    by_pair = by_key.groupBy("planner", *SERIES_KEY).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    current_rows = col("current_rows")
    by_planner = by_pair.groupBy("planner").agg(
        *(F.sum(name).alias(name) for name in counts),
        count_if(current_rows.between(1, horizon_weeks - 1)).alias("incomplete_pairs"),
    )
    return by_planner.withColumn(
        "limit_status",
        limit_status(current_rows, current_rows - col("zero_rows"), row_limit),
    )


def leaderboard(latest_entries: DataFrame, actuals: DataFrame) -> DataFrame:
    """Rank planners by total absolute error, including sales that they did not forecast.

    The error of an empty forecast equals the sum of the actuals. Each entry adjusts that by its absolute error minus
    its actual, which avoids replicating the actuals for every planner. ``actuals`` is read twice.
    """
    actual = zeroifnull("actual")
    by_planner = (
        latest_entries.join(actuals, list(FORECAST_KEY), "left")
        .groupBy("planner")
        .agg(
            F.sum("quantity").alias("forecast"),
            total(F.abs(col("quantity") - actual) - actual).alias("change"),
        )
        .withColumn("actual", actuals.agg(total("actual")).scalar())
        .withColumn("abs_error", (col("actual") + col("change")).cast(TOTAL_TYPE))
    )
    # Unpartitioned windows are safe here: there is only one row per planner.
    rank_window = Window.orderBy("abs_error")
    global_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    baseline_error = F.max(
        when(col("planner") == BASELINE_PLANNER, col("abs_error"))
    ).over(global_window)
    return by_planner.select(
        "planner",
        "actual",
        "forecast",
        "abs_error",
        wmape_from_totals(col("abs_error"), col("actual")).alias("wmape"),
        rank().over(rank_window).alias("place"),
        (col("abs_error") < baseline_error).alias("beats_baseline"),
    )
