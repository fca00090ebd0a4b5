"""Persisted product catalog, updated incrementally from a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from shelfcast.incremental.tables import UNCHANGED, KeyedTable, next_change_type
from shelfcast.operators.ordering import latest_per_key
from shelfcast.sources.folders import Folder

_UPDATE_ORDER = ("changed_at", "update_id")


class ProductCatalog:
    """Product catalog stored in ``folder`` and initialized from ``products``. Each record tracks its last update."""

    def __init__(self, folder: Folder, products: DataFrame) -> None:
        initial_metadata = {
            "change": lit(UNCHANGED),
            "changed_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("bigint"),
        }
        self._entries = KeyedTable.starting_with(
            products.withColumns(initial_metadata), folder, ["product_id"]
        )

    def read(self) -> DataFrame:
        """Return the current product records."""
        return self._entries.read().drop("update_id")

    def apply(self, batch_id: str, updates: DataFrame) -> None:
        """Upsert each product's latest update as a full record, skipping updates no newer than the stored record."""
        latest_df = latest_per_key(
            updates.filter(col("product_id").isNotNull()), ["product_id"], _UPDATE_ORDER
        )
        stored_df = self._entries.read(updates.select("product_id").distinct()).select(
            "product_id", "change", struct(*_UPDATE_ORDER).alias("stored")
        )
        is_newer = col("stored.changed_at").isNull() | (
            struct(*_UPDATE_ORDER) > col("stored")
        )
        upserts_df = latest_df.join(stored_df, "product_id", "left").filter(is_newer)
        self._entries.upsert(
            batch_id, upserts_df.withColumn("change", next_change_type(col("change")))
        )
