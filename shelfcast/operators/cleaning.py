"""Sales validation, filtering and rejection reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from shelfcast.columns import (
    SERIES_KEY,
    PRODUCT_ATTRIBUTES,
    STORE_ATTRIBUTES,
    UNKNOWN_ATTRIBUTE,
    UNKNOWN_STATUS,
)
from shelfcast.execution import join_lookup
from shelfcast.functions.amounts import (
    is_false_or_null,
    has_valid_measures,
    is_valid_measure,
    rounded_measures,
)
from shelfcast.operators.attributes import with_product_attributes


def is_excluded(excluded_statuses: Sequence[str]) -> Column:
    """Return whether a product's status is in ``excluded_statuses``. A null status is not excluded."""
    return coalesce(col("status").isin(*excluded_statuses), lit(False))


def sellable_products(
    products: DataFrame, excluded_statuses: Sequence[str]
) -> DataFrame:
    """Filter out products with an excluded status, which are no longer replenished."""
    return products.filter(~is_excluded(excluded_statuses))


def filter_by_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows whose ``product_id`` is in ``products``."""
    return df.join(products.select("product_id"), "product_id", "left_semi").select(
        df.columns
    )


def valid_sales(transactions: DataFrame) -> DataFrame:
    """Return the transactions with valid measures, regardless of product.

    Measures are rounded after validation, so a quantity of 0.004 is kept and becomes 0.00.
    """
    return transactions.filter(has_valid_measures()).select(
        *SERIES_KEY, "txn_date", *rounded_measures()
    )


def clean_transactions(transactions: DataFrame, sellable: DataFrame) -> DataFrame:
    """Return the ``valid_sales`` of ``sellable`` products."""
    return valid_sales(filter_by_products(transactions, sellable))


def with_rejection_reason(
    sales: DataFrame, products: DataFrame, excluded_statuses: Sequence[str]
) -> DataFrame:
    """Add a ``reason`` column with the first validation rule each sale fails, or null if it passes all of them."""
    exclusion_flags = products.select(
        "product_id", is_excluded(excluded_statuses).alias("excluded")
    )
    reason = when(col("excluded").isNull(), "unknown_product").when(
        col("excluded"), "excluded_status"
    )
    for measure in ("quantity", "net_value", "gross_value", "discount"):
        reason = reason.when(
            is_false_or_null(is_valid_measure(measure)), f"bad_{measure}"
        )
    return sales.join(exclusion_flags, "product_id", "left").select(
        *sales.columns, reason.alias("reason")
    )


def sold_products(transactions: DataFrame, sellable: DataFrame) -> DataFrame:
    """Return the ``sellable`` products that appear in any transaction, valid or not, with their transaction counts."""
    counts = transactions.groupBy("product_id").agg(
        count("*").alias("transaction_count")
    )
    return sellable.fillna({"status": UNKNOWN_STATUS}).join(counts, "product_id")


def build_master_table(
    clean_sales: DataFrame, products: DataFrame, stores: DataFrame, store_bytes: int
) -> DataFrame:
    """Enrich clean sales with product and store attributes, filling null attributes with placeholders.

    ``store_bytes``, the measured size of ``stores``, determines whether to use a broadcast or a salted join.
    """
    filled_products = products.fillna({"status": UNKNOWN_STATUS})
    sales = with_product_attributes(
        clean_sales, filled_products, (*PRODUCT_ATTRIBUTES, "product_type")
    )
    enriched = join_lookup(
        sales, stores.select("store_id", *STORE_ATTRIBUTES), "store_id", store_bytes
    )
    return enriched.fillna(UNKNOWN_ATTRIBUTE, list(STORE_ATTRIBUTES))
