"""Week arithmetic, calendar features and date parsing. Weeks run from Monday to Sunday."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    dayofmonth,
    dayofyear,
    floor,
    lit,
    month,
    regexp_extract,
    trunc,
    weekofyear,
)

# Matches a yyyy-MM-dd prefix with a year of 0001 or later.
_LEADING_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def start_of_week(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return trunc(day, "week")


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole weeks from ``start`` to ``end``."""
    return floor(datediff(end, start) / 7)


def horizon_week(day: Column | str, start: Column | date) -> Column:
    """Return the 1-based week number of ``day`` in a horizon that begins on ``start``."""
    return weeks_between(lit(start), day) + 1


def horizon_week_start(week: Column, start: Column | date) -> Column:
    """Return the start date of the 1-based ``week`` in a horizon that begins on ``start``."""
    return date_add(lit(start), ((week - 1) * 7).cast("int"))


def is_before(timestamp_col: str, day: date) -> Column:
    """Check whether a ``timestamp_ntz`` column is earlier than the start of ``day``."""
    return col(timestamp_col) < lit(day).cast("timestamp_ntz")


def in_quarter(day: Column | str, quarter: int, year: int | None = None) -> Column:
    """Check whether ``day`` falls in ``quarter`` of ``year``, or of any year if none is given."""
    matches_quarter = F.quarter(day) == quarter
    return matches_quarter if year is None else matches_quarter & (F.year(day) == year)


def calendar_features(day: Column | str) -> dict[str, Column]:
    """Return the model's calendar features for ``day``, keyed by name. ``week_of_year`` is the ISO week."""
    return {
        "quarter": F.quarter(day),
        "month": month(day),
        "week_of_year": weekofyear(day),
        "day_of_month": dayofmonth(day),
        "day_of_year": dayofyear(day),
    }


def parse_leading_date(text: Column | str) -> Column:
    """Parse the yyyy-MM-dd prefix of ``text``, returning null if it is missing or not a valid date.

    A cast alone would be too lenient: it trims whitespace and parses ``2023-01`` as the first of the month.
    """
    return regexp_extract(text, _LEADING_DATE_PATTERN, 0).try_cast("date")
