"""Forecast accuracy metrics.

Errors are computed per cell (week, store and product), so over-forecasts and under-forecasts in different cells never
cancel out.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    quarter,
    row_number,
    struct,
    when,
    zeroifnull,
)

from shelfcast.columns import (
    ATTRIBUTES,
    FORECAST_KEY,
    SERIES_KEY,
    WEEKLY_KEY,
    TOTAL_TYPE,
)
from shelfcast.functions.amounts import wmape_from_totals, share, total, sum_or_zero
from shelfcast.functions.calendar import horizon_week
from shelfcast.operators.categories import totals_by_value
from shelfcast.operators.unions import with_placeholders
from shelfcast.settings import Horizon

# Sentinel ``week`` value for the rollup row that covers the whole horizon.
ALL_WEEKS = 0
LOOK_BACK_WEEKS = (4, 8, 13, 26, 52)


def filter_to_horizon(sales: DataFrame, horizon: Horizon) -> DataFrame:
    """Filter clean sales to the horizon and add their ``week``. Supports batch and streaming input."""
    sales_with_week = sales.withColumn("week", horizon_week("txn_date", horizon.start))
    return sales_with_week.filter(col("week").between(1, horizon.weeks))


def actual_cells(sales: DataFrame, horizon: Horizon) -> DataFrame:
    """Sum the ``actual`` quantity for each cell that has sales. Supports batch and streaming input."""
    return (
        filter_to_horizon(sales, horizon)
        .groupBy(*FORECAST_KEY)
        .agg(F.sum("quantity").alias("actual"))
    )


def comparison_columns(actual: str, forecast: str) -> list[Column]:
    """Return the ``actual``, ``forecast``, ``abs_error`` and ``matched`` columns for a cell.

    Null inputs are treated as 0. ``matched`` is true when both inputs are non-null.
    """
    return [
        zeroifnull(actual).alias("actual"),
        zeroifnull(forecast).alias("forecast"),
        F.abs(zeroifnull(actual) - zeroifnull(forecast))
        .cast(TOTAL_TYPE)
        .alias("abs_error"),
        (col(actual).isNotNull() & col(forecast).isNotNull()).alias("matched"),
    ]


def compare_to_actuals(forecast: DataFrame, actuals: DataFrame) -> DataFrame:
    """Full outer join the forecast to the actuals and return the ``comparison_columns`` for each cell."""
    return forecast.join(actuals, list(FORECAST_KEY), "full").select(
        *FORECAST_KEY, *comparison_columns("actual", "quantity")
    )


def error_totals() -> list[Column]:
    """Return aggregate expressions that sum ``actual``, ``forecast`` and ``abs_error``."""
    return [
        total("actual").alias("actual"),
        sum_or_zero("forecast").alias("forecast"),
        total("abs_error").alias("abs_error"),
    ]


def scores() -> list[Column]:
    """Return aggregate expressions for ``error_totals`` and ``wmape``."""
    return [
        *error_totals(),
        wmape_from_totals(total("abs_error"), total("actual")).alias("wmape"),
    ]


def with_all_weeks_rollup(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its own ``week`` and once with ``ALL_WEEKS``."""
    return df.withColumn("week", explode(array("week", lit(ALL_WEEKS))))


def accuracy_by_week(cells: DataFrame, horizon: Horizon) -> DataFrame:
    """Compute accuracy metrics per horizon week and overall. Weeks without cells are zero-filled."""
    weeks = ({"week": week} for week in horizon.steps)
    subtotals = with_placeholders(_subtotals(cells, ["week"]), weeks, "week bigint")
    return (
        with_all_weeks_rollup(subtotals)
        .groupBy("week")
        .agg(
            sum_or_zero("cells").alias("cell_count"),
            *scores(),
            _matched_wmape().alias("matched_wmape"),
        )
    )


def backtest_scores(
    forecast: DataFrame, weekly: DataFrame, origins: Sequence[date], num_weeks: int
) -> DataFrame:
    """Score forecasts made at past ``origins`` against subsequent weekly sales, for forecasted pairs only.

    ``sold_wmape`` excludes the weeks in which a pair had no sales.
    """
    actuals = weekly.select(*WEEKLY_KEY, "quantity_sum").filter(
        col("week_start") >= lit(min(origins))
    )
    cells = forecast.join(actuals, list(WEEKLY_KEY), "left").select(
        "origin", "week", *comparison_columns("quantity_sum", "quantity")
    )
    steps = (
        {"origin": origin, "week": week}
        for origin in origins
        for week in range(1, num_weeks + 1)
    )
    return (
        with_placeholders(
            _subtotals(cells, ["origin", "week"]), steps, "origin date, week bigint"
        )
        .groupBy("origin", "week")
        .agg(
            sum_or_zero("cells").alias("pair_count"),
            *scores(),
            _matched_wmape().alias("sold_wmape"),
        )
    )


def accuracy_by_segment(enriched_cells: DataFrame) -> DataFrame:
    """Split the error into over-forecast and under-forecast for each value of each column in ``ATTRIBUTES``."""
    is_over_forecast = col("forecast") > col("actual")
    measures = {
        "cell_count": lit(1),
        "actual": col("actual"),
        "over_forecast": when(is_over_forecast, col("abs_error")).otherwise(0),
        "under_forecast": when(~is_over_forecast, col("abs_error")).otherwise(0),
    }
    return totals_by_value(enriched_cells, ATTRIBUTES, measures).select(
        col("feature").alias("attribute"),
        "value",
        "cell_count",
        *(
            col(name).cast(TOTAL_TYPE)
            for name in ("actual", "over_forecast", "under_forecast")
        ),
        wmape_from_totals(
            col("over_forecast") + col("under_forecast"), col("actual")
        ).alias("wmape"),
    )


def errors_by_pair(cells: DataFrame) -> DataFrame:
    """Return the ``error_totals`` over the whole horizon for each store-product pair with a non-zero error."""
    return cells.groupBy(*SERIES_KEY).agg(*error_totals()).filter(col("abs_error") > 0)


def worst_pairs(pair_errors: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` pairs by absolute error in each ``category``, with their share of the category's error.

    Spark optimizes the rank filter into a per-task top-k, which avoids shuffling entire categories.
    ``pair_errors`` is read twice.
    """
    rank_window = Window.partitionBy("category").orderBy(desc("abs_error"), *SERIES_KEY)
    worst = pair_errors.withColumn("error_rank", row_number().over(rank_window)).filter(
        col("error_rank") <= top_k
    )
    category_errors = pair_errors.groupBy("category").agg(
        F.sum("abs_error").alias("category_error")
    )
    error_share = share(col("abs_error"), col("category_error")).alias("error_share")
    return worst.join(category_errors, "category").select(
        "category",
        "error_rank",
        *SERIES_KEY,
        "actual",
        "forecast",
        "abs_error",
        error_share,
    )


def selection_rule_coverage(
    weekly: DataFrame, actuals: DataFrame, horizon: Horizon, row_limit: int
) -> DataFrame:
    """Report how many pairs each selection rule would forecast, and how much of ``actuals`` they cover."""
    history = weekly.groupBy(*SERIES_KEY).agg(
        F.max(quarter("week_start") == 4).alias("sold_in_fourth_quarter"),
        F.max("week_start").alias("last_week"),
    )
    pairs = history.join(
        actuals.groupBy(*SERIES_KEY).agg(total("actual").alias("actual")),
        list(SERIES_KEY),
        "full",
    )
    # The rules depend only on these two columns, so pre-aggregate by them before applying the rules.
    cohorts = pairs.groupBy("sold_in_fourth_quarter", "last_week").agg(
        count("*").alias("pairs"),
        count("actual").alias("sold"),
        F.sum("actual").alias("actual"),
    )
    rules = {"fourth_quarter": col("sold_in_fourth_quarter")} | {
        f"last_{weeks}": col("last_week") >= lit(horizon.weeks_earlier(weeks))
        for weeks in LOOK_BACK_WEEKS
    }
    rule_metrics = [
        struct(
            lit(name).alias("rule"),
            sum_or_zero(when(is_selected, col("pairs"))).alias("pair_count"),
            sum_or_zero(when(is_selected, col("sold"))).alias("sold_pairs"),
            total(when(is_selected, col("actual"))).alias("covered_quantity"),
        )
        for name, is_selected in rules.items()
    ]
    overall = cohorts.agg(
        array(*rule_metrics).alias("outcomes"),
        sum_or_zero("sold").alias("sold"),
        total("actual").alias("actual"),
    )
    return overall.select(inline("outcomes"), "sold", "actual").select(
        "rule",
        "pair_count",
        (col("pair_count") * horizon.weeks > row_limit).alias("over_limit"),
        "sold_pairs",
        (col("sold") - col("sold_pairs")).alias("missed_pairs"),
        "covered_quantity",
        share(col("covered_quantity"), col("actual")).alias("covered_share"),
    )


def _subtotals(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return cells.groupBy(*group_cols, "matched").agg(
        count("*").alias("cells"), *error_totals()
    )


def _matched_wmape() -> Column:
    matched = col("matched")
    return wmape_from_totals(
        total(when(matched, col("abs_error"))), total(when(matched, col("actual")))
    )
