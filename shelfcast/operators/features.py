"""Feature engineering on weekly sales series."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    lead,
    lit,
    sequence,
    when,
    year,
)

from shelfcast.columns import (
    ATTRIBUTES,
    CALENDAR_FEATURES,
    HISTORY_FEATURES,
    SERIES_KEY,
    RECENT_VALUE_COLUMNS,
    WEEKLY_SUMS,
)
from shelfcast.functions.calendar import calendar_features, weeks_between
from shelfcast.functions.series import (
    history_features,
    series_window,
    lag_values,
    recent_value_columns,
)
from shelfcast.operators.attributes import with_attributes


def with_lagged_quantities(weekly: DataFrame) -> DataFrame:
    """Add ``RECENT_VALUE_COLUMNS``: lags of ``quantity_sum`` per store-product pair, with the same data type."""
    return weekly.withColumns(
        dict(zip(RECENT_VALUE_COLUMNS, lag_values("quantity_sum"), strict=True))
    )


def with_history_features(weekly: DataFrame, has_recent: bool = False) -> DataFrame:
    """Add lag and rolling features. Windows are based on rows, not calendar weeks, and exclude the current row.

    Set ``has_recent`` if the input already contains ``RECENT_VALUE_COLUMNS``, which avoids a sort.
    """
    lagged = weekly if has_recent else with_lagged_quantities(weekly)
    return lagged.withColumns(history_features(recent_value_columns())).drop(
        *RECENT_VALUE_COLUMNS
    )


def with_series_features(
    weekly: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Cast the weekly sums to double and add all features that do not need a dimension table.

    Calendar features use the week's first sale date, not its Monday. ``extra_columns`` are evaluated on the exact
    sums before the cast, in the same window pass as the lags.
    """
    sums = {name: col(name).cast("double") for name in WEEKLY_SUMS}
    calendar = {"year": year("first_sale_date"), **calendar_features("first_sale_date")}
    lags = dict(
        zip(RECENT_VALUE_COLUMNS, lag_values(sums["quantity_sum"]), strict=True)
    )
    windowed = weekly.withColumns({**sums, **(extra_columns or {}), **lags})
    return (
        windowed.withColumns(history_features(recent_value_columns()))
        .drop(*RECENT_VALUE_COLUMNS)
        .withColumns(calendar)
    )


def feature_table(
    weekly: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    extra_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the weekly rows with calendar, lag, rolling, product and store features, then ``extra_columns``."""
    features = with_attributes(
        with_series_features(weekly, extra_columns), products, stores
    )
    return features.select(
        *weekly.columns,
        "year",
        *CALENDAR_FEATURES,
        *HISTORY_FEATURES,
        *ATTRIBUTES,
        *extra_columns or (),
    )


def fill_idle_weeks(
    weekly: DataFrame, end: date, with_recent: bool = False
) -> DataFrame:
    """Zero-fill each pair's missing weeks from its first sale up to the Monday ``end`` (exclusive).

    Each source row is exploded over the gap that follows it, which avoids a calendar join. ``with_recent`` adds
    ``RECENT_VALUE_COLUMNS`` for the filled series. These are derived from the source row and its lags, so only
    weeks with sales are sorted and no task has to buffer the filled rows.
    """
    next_sale_week = coalesce(lead("week_start").over(series_window()), lit(end))
    lag_ages = {
        f"{name}_age": weeks_between(lagged_week, "week_start")
        for name, lagged_week in zip(
            RECENT_VALUE_COLUMNS, lag_values("week_start"), strict=True
        )
    }
    sales = with_lagged_quantities(
        weekly.withColumn("quantity_sum", col("quantity_sum").cast("double"))
    )
    spans = sales.withColumns(
        {"span": weeks_between("week_start", next_sale_week).cast("int"), **lag_ages}
    )
    had_sale = col("offset") == 0
    lags = [
        _lagged_quantity(lag - col("offset")).alias(name)
        for lag, name in enumerate(RECENT_VALUE_COLUMNS, start=1)
    ]
    return spans.withColumn(
        "offset", explode(sequence(lit(0), col("span") - 1))
    ).select(
        *SERIES_KEY,
        date_add("week_start", col("offset") * 7).alias("week_start"),
        had_sale.alias("had_sale"),
        when(had_sale, col("quantity_sum")).otherwise(0.0).alias("quantity_sum"),
        *(lags if with_recent else ()),
    )


def _lagged_quantity(lag_weeks: Column) -> Column:
    """Return the quantity ``lag_weeks`` before the source row: 0 if nothing sold, null before the first sale."""
    quantity = when(lag_weeks < 0, 0.0).when(lag_weeks == 0, col("quantity_sum"))
    for name in RECENT_VALUE_COLUMNS:
        age = col(f"{name}_age")
        quantity = quantity.when(lag_weeks < age, 0.0).when(lag_weeks == age, col(name))
    return quantity
