"""Lag and rolling features for store-product time series.

The features are defined once, over a list of recent values, to prevent training-serving skew. Training builds that
list with a window function, and forecasting reads it from the series state.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, lag, lit, sqrt

from shelfcast.columns import LOOKBACK_PERIODS, SERIES_KEY, RECENT_VALUE_COLUMNS


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by week, oldest first.

    A weekly table has at most one row per series and week, so partition size is bounded by the number of weeks
    regardless of transaction volume.
    """
    return Window.partitionBy(*SERIES_KEY).orderBy("week_start")


def lag_values(column: Column | str, num_lags: int = LOOKBACK_PERIODS) -> list[Column]:
    """Return lags 1 to ``num_lags`` of ``column`` within each series, null where the lagged row does not exist."""
    window = series_window()
    return [lag(column, offset).over(window) for offset in range(1, num_lags + 1)]


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``, or null if any of them is null."""
    return reduce(operator.add, columns)


def rolling_mean(values: Sequence[Column]) -> Column:
    """Return the mean of ``values``, or null if any of them is null."""
    return sum_columns(values) / len(values)


def rolling_std(values: Sequence[Column]) -> Column:
    """Return the sample standard deviation of ``values``, or null if any of them is null.

    Uses pairwise differences rather than deviations from the mean, so equal values give exactly 0.
    """
    differences = [left - right for left, right in combinations(values, 2)]
    return sqrt(
        sum_columns(difference * difference for difference in differences)
        / (2 * len(differences))
    )


def history_features(values: Sequence[Column]) -> dict[str, Column]:
    """Build lag and rolling features from a series' latest ``values``, given newest first.

    Features with insufficient history default to 0.
    """
    double_values = [value.cast("double") for value in values]
    features = {
        f"lag_{offset}": lag_value
        for offset, lag_value in enumerate(double_values, start=1)
    }
    features[f"rolling_mean_{len(double_values)}"] = rolling_mean(double_values)
    features[f"rolling_std_{len(double_values)}"] = rolling_std(double_values)
    zero = lit(0.0)
    return {name: coalesce(feature, zero) for name, feature in features.items()}


def recent_value_columns() -> list[Column]:
    """Return the state columns that hold a series' latest values."""
    return [col(name) for name in RECENT_VALUE_COLUMNS]
