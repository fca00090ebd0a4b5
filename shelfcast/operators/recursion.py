"""Recursive multi-step forecasting: each week's prediction feeds into the next week's features.

Each pair's history is reduced once to a single row of recent values (see ``series_states``). Every forecast step is a
projection of that row, so the recursion needs no further history scans or shuffles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, date_add, get, lit, posexplode

from shelfcast.columns import SERIES_KEY, RECENT_VALUE_COLUMNS, TOTAL_TYPE
from shelfcast.execution import split_codegen_method
from shelfcast.functions.series import recent_value_columns

# Takes states with the target ``week_start`` and sets their ``prediction`` column, in whole units.
Predictor = Callable[[DataFrame], DataFrame]


def initialize_states(states: DataFrame) -> DataFrame:
    """Add ``week`` and ``week_start`` for the first forecast step."""
    return states.withColumns(
        {"week": lit(1).cast("bigint"), "week_start": col("origin")}
    )


def advance_states(states: DataFrame) -> DataFrame:
    """Advance states by one week, using ``prediction`` as the most recent value even if it is 0."""
    return states.withColumns(_next_week_columns())


def recursive_forecast(
    states: DataFrame, weeks: int, predict: Predictor, carried: Sequence[str] = ()
) -> DataFrame:
    """Forecast ``weeks`` weeks ahead from each state's origin.

    Returns:
        One row per ``origin``, pair and ``week``, with ``week_start``, the ``RECENT_VALUE_COLUMNS`` used as inputs,
        the predicted ``quantity``, and the ``carried`` columns passed through from the state.
    """
    observed = {f"known_{name}": col(name) for name in RECENT_VALUE_COLUMNS}
    prediction_columns = [f"predicted_{week}" for week in range(1, weeks + 1)]
    prediction = col("prediction")
    next_week_columns = _next_week_columns()
    states = initialize_states(states).withColumns(observed)
    for name in prediction_columns:
        states = predict(states).withColumn(
            "prediction", split_codegen_method(prediction)
        )
        states = states.withColumns({name: prediction, **next_week_columns})

    elapsed = col("elapsed")
    values_newest_first = array(*reversed(prediction_columns), *observed)
    return states.select(
        "*", posexplode(array(*prediction_columns)).alias("elapsed", "quantity")
    ).select(
        "origin",
        *SERIES_KEY,
        (elapsed + 1).cast("bigint").alias("week"),
        date_add("origin", elapsed * 7).alias("week_start"),
        *(
            get(values_newest_first, weeks + i - elapsed).alias(name)
            for i, name in enumerate(RECENT_VALUE_COLUMNS)
        ),
        "quantity",
        *carried,
    )


def _next_week_columns() -> dict[str, Column]:
    values = [col("prediction").cast(TOTAL_TYPE), *recent_value_columns()[:-1]]
    shifted_lags = dict(zip(RECENT_VALUE_COLUMNS, values, strict=True))
    return {
        "week": col("week") + 1,
        "week_start": date_add("week_start", 7),
        **shifted_lags,
    }
