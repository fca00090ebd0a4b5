"""Handling of the row limit that the downstream consumer imposes on a forecast."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.amounts import share
from shelfcast.operators.ordering import with_running_totals
from shelfcast.sources.scratch import materialize

log = logging.getLogger(__name__)

WITHIN_LIMIT = "within"
ZEROS_DROPPED = "zeros_dropped"
OVER_LIMIT = "over"


def limit_status(row_count: Column, nonzero_count: Column, limit: int) -> Column:
    """Classify a forecast as within the limit, within it after dropping zero-quantity rows, or over it."""
    return (
        when(row_count <= limit, WITHIN_LIMIT)
        .when(nonzero_count <= limit, ZEROS_DROPPED)
        .otherwise(OVER_LIMIT)
    )


@dataclass(frozen=True)
class LimitOutcome:
    """Result of a forecast's row limit check. Only zero-quantity rows are dropped, since they generate no orders."""

    status: str
    rows_before: int
    rows_after: int

    @classmethod
    def of(cls, forecast: DataFrame, limit: int) -> LimitOutcome:
        """Check the forecast's row counts against ``limit`` and log the result."""
        row_count = count("*")
        nonzero_count = count_if(col("quantity") > 0)
        summary = forecast.agg(
            limit_status(row_count, nonzero_count, limit), row_count, nonzero_count
        )
        status, rows, nonzero_rows = summary.first()
        level = logging.INFO if status == WITHIN_LIMIT else logging.WARNING
        log.log(
            level,
            "forecast of %d rows, %d non-zero, against a limit of %d: %s",
            rows,
            nonzero_rows,
            limit,
            status,
        )
        return cls(status, rows, rows if status == WITHIN_LIMIT else nonzero_rows)

    def apply(self, forecast: DataFrame) -> DataFrame:
        """Return the forecast, dropping zero-quantity rows if it exceeds the limit."""
        return (
            forecast
            if self.status == WITHIN_LIMIT
            else forecast.filter(col("quantity") > 0)
        )


def rank_pairs_by_volume(forecast: DataFrame, limit: int) -> DataFrame:
    """Rank pairs with a non-zero forecast by volume, flagging the top pairs that fit in ``limit`` rows as ``kept``."""
    by_pair = (
        forecast.filter(col("quantity") > 0)
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("forecast_rows"), F.sum("quantity").alias("quantity"))
    )
    measures = {
        "volume_rank": lit(1),
        "running_rows": col("forecast_rows"),
        "running_quantity": col("quantity"),
    }
    ranked = with_running_totals(
        materialize(by_pair), [], [desc("quantity"), *SERIES_KEY], measures
    )
    total_quantity = ranked.agg(F.sum("quantity")).scalar()
    return ranked.select(
        *by_pair.columns,
        "volume_rank",
        "running_rows",
        share(col("running_quantity"), total_quantity).alias("running_share"),
        (col("running_rows") <= limit).alias("kept"),
    )
