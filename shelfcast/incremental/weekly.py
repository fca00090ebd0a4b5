"""The persisted weekly sales table, updated incrementally from new sales and product master data changes."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfcast.columns import SERIES_KEY, WEEKLY_KEY
from shelfcast.execution import (
    hint_hash_join,
    repartition_at_least,
    hash_join_partition_count,
)
from shelfcast.functions.calendar import start_of_week
from shelfcast.incremental.partitioning import BY_LINE_RANGE, BY_MONTH, Partitioning
from shelfcast.incremental.tables import (
    DELETED,
    INSERTED,
    UNCHANGED,
    UPDATED,
    CompactedTable,
    KeyedTable,
)
from shelfcast.operators.cleaning import clean_transactions
from shelfcast.operators.feed import deduplicate_deliveries
from shelfcast.operators.weekly import (
    WEEKLY_COLUMNS,
    merge_weekly_totals,
    is_history,
    sum_by_week,
)
from shelfcast.sources.folders import Folder


class WeeklyTable:
    """Weekly sales stored in ``folder`` and initialized from ``weekly``. ``change`` holds each row's change type.

    Partition by month for lookups by week, or by store for reading entire series.
    For ``in_place``, see ``CompactedTable.write_snapshot``.
    """

    def __init__(
        self,
        folder: Folder,
        weekly: DataFrame,
        partitioning: Partitioning = BY_MONTH,
        in_place: bool = False,
    ) -> None:
        self._lines_folder = folder / "lines"
        initial_df = weekly.withColumn("change", lit(UNCHANGED))
        self._weeks = KeyedTable.starting_with(
            initial_df, folder / "weeks", WEEKLY_KEY, partitioning, in_place
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows; see ``KeyedTable.read``."""
        return self._weeks.read(matching)

    def read_arranged(
        self,
        repartition_fn: Callable[[DataFrame], DataFrame],
        lookup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, reusing the caller's shuffle; see ``KeyedTable.read_arranged``."""
        return self._weeks.read_arranged(repartition_fn, lookup_df)

    def batches(self) -> list[str]:
        """Return the names of the applied batches, oldest first."""
        return self._weeks.batches()

    def changes(self, batch: str) -> DataFrame:
        """Return the rows upserted or deleted by ``batch``. Deleted rows have ``change`` set to ``deleted``."""
        change_type = when(col("deleted"), DELETED).otherwise(col("change"))
        return self._weeks.changes(batch).select(
            *WEEKLY_COLUMNS, change_type.alias("change")
        )

    def merge(self, batch: str, deliveries_df: DataFrame) -> None:
        """Merge a batch of validated feed deliveries, deduplicating lines within and across batches.

        New lines are logged before they are added to the weekly totals. If a run fails between the two steps, the next
        merge of any batch applies the pending lines.
        """
        line_log = CompactedTable(
            self._lines_folder, ["line_id"], deliveries_df.schema, BY_LINE_RANGE
        )
        line_log.append(
            batch,
            deduplicate_deliveries(deliveries_df).join(
                line_log.read_near(deliveries_df), "line_id", "left_anti"
            ),
        )
        applied_batches = set(self._weeks.batches())
        for logged_batch in line_log.batches():
            if logged_batch not in applied_batches:
                self._add(logged_batch, line_log.read([logged_batch]))
        line_log.compact_if_due()

    def restate(
        self,
        batch: str,
        transactions_df: DataFrame,
        sellable_df: DataFrame,
        start: date,
    ) -> None:
        """Delete products that are no longer in ``sellable_df`` and backfill those missing from the table.

        Only the backfilled products' transactions are shuffled, and unaffected products are not rewritten.
        """
        current_df = self._weeks.read()
        missing_products_df = sellable_df.join(
            current_df.select("product_id").distinct(), "product_id", "left_anti"
        )
        history_df = clean_transactions(transactions_df, missing_products_df).filter(
            is_history(start)
        )
        self._weeks.upsert(
            batch,
            sum_by_week(history_df).withColumn("change", lit(INSERTED)),
            deletions=current_df.join(sellable_df, "product_id", "left_anti"),
        )

    def _add(self, batch: str, lines_df: DataFrame) -> None:
        incoming_df = sum_by_week(lines_df)
        keys_df = lines_df.select(
            *SERIES_KEY, start_of_week("txn_date").alias("week_start")
        ).distinct()
        current_df = self._weeks.read(
            hint_hash_join(keys_df, hash_join_partition_count(lines_df.count()))
        )
        in_initial_load = F.max(col("change") != INSERTED)
        change_type = when(in_initial_load, UPDATED).otherwise(INSERTED).alias("change")
        self._weeks.upsert(
            batch,
            merge_weekly_totals(
                current_df.unionByName(incoming_df, allowMissingColumns=True),
                change_type,
            ),
        )
