"""Enrich rows with attributes from the product and store dimension tables.

All input rows are preserved. Null attributes, including those of unmatched products or stores, get a placeholder value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.columns import PRODUCT_ATTRIBUTES, STORE_ATTRIBUTES, UNKNOWN_ATTRIBUTE


def with_product_attributes(
    rows: DataFrame, products: DataFrame, attributes: Sequence[str] = PRODUCT_ATTRIBUTES
) -> DataFrame:
    """Append ``attributes`` of each row's product."""
    return _join_attributes(rows, products, "product_id", attributes)


def with_store_attributes(
    rows: DataFrame, stores: DataFrame, attributes: Sequence[str] = STORE_ATTRIBUTES
) -> DataFrame:
    """Append ``attributes`` of each row's store."""
    return _join_attributes(rows, stores, "store_id", attributes)


def with_attributes(
    rows: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Append all product and store attributes that the model uses."""
    return with_store_attributes(with_product_attributes(rows, products), stores)


def _join_attributes(
    rows: DataFrame, dimension: DataFrame, join_key: str, attributes: Sequence[str]
) -> DataFrame:
    joined = rows.join(dimension.select(join_key, *attributes), join_key, "left")
    return joined.select(*rows.columns, *attributes).fillna(
        UNKNOWN_ATTRIBUTE, list(attributes)
    )
