"""Sales feed ingestion, with a quarantine table for invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.incremental.tables import AppendOnlyTable
from shelfcast.operators.feed import as_clean_sales
from shelfcast.sources.folders import Folder


class LineStore:
    """Routes feed lines to the ``accepted`` or ``quarantine`` table based on their rejection ``reason`` column."""

    def __init__(self, folder: Folder, lines: DataFrame) -> None:
        self.accepted = AppendOnlyTable(
            folder / "accepted", as_clean_sales(lines).schema
        )
        self.quarantine = AppendOnlyTable(folder / "quarantine", lines.schema)

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Append valid lines as clean sales, and quarantine rejected lines unchanged."""
        self.accepted.append(
            batch_id, as_clean_sales(lines.filter(col("reason").isNull()))
        )
        self.quarantine.append(batch_id, lines.filter(col("reason").isNotNull()))
