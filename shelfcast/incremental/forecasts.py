"""Persisted forecasts with planner revisions and manual overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfcast.columns import FORECAST_KEY
from shelfcast.incremental.partitioning import BY_HORIZON_WEEK
from shelfcast.incremental.tables import (
    UNCHANGED,
    AppendOnlyTable,
    KeyedTable,
    next_change_type,
)
from shelfcast.operators.ordering import latest_per_key
from shelfcast.operators.planners import (
    ENTRY_KEY,
    REVISION_ORDER,
    invalid_entries,
    valid_entries,
)
from shelfcast.sources.folders import Folder


def upsert_planner_entries(
    folder: Folder, batch_id: str, entries: DataFrame, weeks: int
) -> DataFrame:
    """Upsert valid planner entries into the ``current`` table in ``folder`` and append invalid ones to ``quarantine``.

    An entry replaces a stored one only if it was issued later, so batches may arrive out of order.

    Returns:
        Each planner's current entry for each forecast key.
    """
    invalid_df = invalid_entries(entries, weeks)
    valid_df = valid_entries(entries, weeks)
    AppendOnlyTable(folder / "quarantine", invalid_df.schema).append(
        batch_id, invalid_df
    )
    current_table = KeyedTable(
        folder / "current", ENTRY_KEY, valid_df.schema, BY_HORIZON_WEEK
    )
    candidates_df = valid_df.unionByName(
        current_table.read(valid_df.select(*ENTRY_KEY).distinct())
    )
    current_table.upsert(
        batch_id, latest_per_key(candidates_df, ENTRY_KEY, REVISION_ORDER)
    )
    return current_table.read()


class AdjustedForecast:
    """Forecast stored in ``folder`` and initialized from ``forecast``, with original values in ``baseline_quantity``."""

    def __init__(self, folder: Folder, forecast: DataFrame) -> None:
        baseline_df = forecast.withColumns(
            {"baseline_quantity": col("quantity"), "change": lit(UNCHANGED)}
        )
        self._cells = KeyedTable.starting_with(
            baseline_df, folder, FORECAST_KEY, BY_HORIZON_WEEK
        )

    def read(self) -> DataFrame:
        """Return the current forecast rows."""
        return self._cells.read()

    def override(self, batch_id: str, overrides: DataFrame) -> None:
        """Upsert ``overrides``, updating ``quantity`` for existing forecast keys and inserting new ones."""
        merged_df = overrides.join(
            self._cells.read().drop("quantity"), list(FORECAST_KEY), "left"
        )
        self._cells.upsert(
            batch_id, merged_df.withColumn("change", next_change_type(col("change")))
        )
