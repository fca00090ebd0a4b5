"""Validation, rounding and aggregation of quantities and monetary amounts. All rounding is half-even."""

from __future__ import annotations

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    greatest,
    lit,
    rint,
    try_divide,
    when,
)

from shelfcast.columns import AMOUNT_TYPE, MEASURES, TOTAL_TYPE

# The smallest value that overflows AMOUNT_TYPE.
AMOUNT_CEILING = 1e16
# Added to the WMAPE denominator to avoid division by zero when there are no sales.
WMAPE_EPSILON = 1e-9

_MAX_EXACT_DOUBLE_SUM = 1e12


def is_valid_measure(name: str) -> Column:
    """Check that the measure ``name`` is positive and fits ``AMOUNT_TYPE``; a discount may also be zero.

    Returns null for a null measure. NaN fails the upper bound check because Spark orders it above every number.
    """
    value = col(name)
    has_valid_sign = value >= 0 if name == "discount" else value > 0
    return has_valid_sign & (value < AMOUNT_CEILING)


def has_valid_measures() -> Column:
    """Check that all measures of a sale are valid. This predicate can be pushed down to the Parquet scan."""
    return reduce(operator.and_, map(is_valid_measure, MEASURES))


def is_false_or_null(condition: Column) -> Column:
    """Check whether ``condition`` is false or null, meaning that a filter on it would drop the row."""
    return ~condition.eqNullSafe(True)


def to_amount(value: Column) -> Column:
    """Round a double to two decimal places and cast it to ``AMOUNT_TYPE``.

    Scaling and rounding use double precision, so 1.015 becomes 1.01. The conversion to decimal is then lossless.
    """
    hundredths = rint(value * 100).cast("bigint").cast("decimal(18,0)")
    return (hundredths * lit(Decimal("0.01"))).cast(AMOUNT_TYPE)


def rounded_measures() -> list[Column]:
    """Return the measures of a valid sale rounded to ``AMOUNT_TYPE``, keeping their column names."""
    return [to_amount(col(name)).alias(name) for name in MEASURES]


def to_units(estimate: Column) -> Column:
    """Round a demand estimate to whole units, clipping negative values to 0."""
    return greatest(rint(estimate), lit(0.0)).cast("bigint")


def mean_in_units(amount_sum: Column, count: Column | int) -> Column:
    """Return the exact mean of ``count`` amounts, rounded to whole units.

    Decimal division is slow, so it is only used for sums too large to detect rounding ties in double precision.
    """
    double_sum = amount_sum.cast("double")
    fast_mean = rint(double_sum / count).cast("bigint")
    return when(double_sum < _MAX_EXACT_DOUBLE_SUM, fast_mean).otherwise(
        bround(amount_sum / count).cast("bigint")
    )


def total(amount: Column | str) -> Column:
    """Return the exact sum of ``amount``, or 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def sum_or_zero(column: Column | str) -> Column:
    """Return the sum of an integer column, or 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def wmape_from_totals(abs_error: Column, actual: Column) -> Column:
    """Compute WMAPE from the total absolute error and total actual sales."""
    return abs_error.cast("double") / (actual.cast("double") + WMAPE_EPSILON)


def wmape(actual: Column, predicted: Column) -> Column:
    """Aggregate to the weighted mean absolute percentage error: a ratio that may exceed 1, or 0 for empty input.

    Quantities have two decimal places and are summed as whole hundredths, so the result is independent of row order.
    """
    abs_error, abs_actual = (
        F.sum(rint(F.abs(value) * 100)) / 100 for value in (actual - predicted, actual)
    )
    return coalesce(wmape_from_totals(abs_error, abs_actual), lit(0.0))
