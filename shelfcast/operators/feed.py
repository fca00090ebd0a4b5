"""Deduplication and validation of the store sales feed, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.amounts import has_valid_measures, rounded_measures
from shelfcast.functions.calendar import parse_leading_date
from shelfcast.operators.cleaning import filter_by_products, with_rejection_reason


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by ``line_id``.

    In streaming mode, every ``line_id`` stays in state. A watermark would bound that state, but both duplicates and
    first deliveries can arrive arbitrarily late, and would then be double-counted or dropped.
    """
    return deliveries.dropDuplicates(["line_id"])


def valid_deliveries(feed: DataFrame) -> DataFrame:
    """Return deliveries of any product with valid measures, a store ID and a parseable date, as clean sales."""
    has_required_fields = (
        col("store_id").isNotNull() & parse_leading_date("date_text").isNotNull()
    )
    return as_clean_sales(feed.filter(has_valid_measures() & has_required_fields))


def sellable_deliveries(feed: DataFrame, sellable_products: DataFrame) -> DataFrame:
    """Return ``valid_deliveries`` restricted to ``sellable_products``."""
    return valid_deliveries(filter_by_products(feed, sellable_products))


def with_line_rejection_reason(
    feed: DataFrame, products: DataFrame, excluded_statuses: Sequence[str]
) -> DataFrame:
    """Add a ``reason`` column with each delivery's rejection reason, or null if it is valid."""
    reason = coalesce(
        "reason",
        when(col("store_id").isNull(), "missing_store"),
        when(parse_leading_date("date_text").isNull(), "unreadable_date"),
    )
    return with_rejection_reason(feed, products, excluded_statuses).withColumn(
        "reason", reason
    )


def as_clean_sales(deliveries: DataFrame) -> DataFrame:
    """Convert valid deliveries to clean sales by parsing dates and rounding measures."""
    txn_date = parse_leading_date("date_text").alias("txn_date")
    return deliveries.select(
        "line_id", "sent_at", *SERIES_KEY, txn_date, *rounded_measures()
    )
