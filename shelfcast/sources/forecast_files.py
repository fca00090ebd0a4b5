"""CSV and Parquet forecast exports for the downstream consumer."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.sources.folders import Folder
from shelfcast.sources.scratch import Checkpoint

# Column names (in output order) and CSV dialect expected by the downstream consumer.
EXPORT_NAMES = {
    "week": "semana",
    "store_id": "pdv",
    "product_id": "produto",
    "quantity": "quantidade",
}
CSV_OPTIONS = {"sep": ";", "header": True}

_SCHEMA = StructType([StructField(name, LongType()) for name in EXPORT_NAMES.values()])
_CSV = "forecast.csv"
_PARQUET = "forecast.parquet"
_REPORT_FILE = "_report.json"
_STAGED_MARKER = "staged.json"


class ForecastFiles:
    """Manages the ``forecast.csv`` and ``forecast.parquet`` output folders.

    Each contains one file per range partition. Read in file name order, rows are sorted by week, store and product.
    New outputs are staged under ``_publications`` and replace the current ones only when both are complete. The
    previous outputs are archived there, so the two folders never hold different forecasts and no forecast is lost.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._publications = folder / "_publications"
        self.csv = folder / _CSV
        self.parquet = folder / _PARQUET

    def write(
        self, forecast: DataFrame, report: Mapping[str, Any] | None = None
    ) -> None:
        """Replace both outputs with ``forecast``. An optional ``report`` is published in the Parquet folder."""
        self.finish_switch()
        staging = self._publications.next_version()
        export_df = forecast.select(
            [
                col(name).cast("bigint").alias(alias)
                for name, alias in EXPORT_NAMES.items()
            ]
        )
        with Checkpoint(export_df.orderBy(export_df.columns[:-1])) as checkpoint:
            checkpoint.stored.write.parquet((staging / _PARQUET).path)
            checkpoint.stored.write.csv((staging / _CSV).path, **CSV_OPTIONS)
        if report is not None:
            (staging / _PARQUET).write_record(_REPORT_FILE, report)
        staging.write_record(_STAGED_MARKER, [_CSV, _PARQUET])
        self.finish_switch()

    def finish_switch(self) -> None:
        """Publish the latest fully staged outputs, resuming any moves left over from an interrupted run."""
        for marker in self._publications.find(f"*/{_STAGED_MARKER}")[-1:]:
            staging = self._publications / marker.split("/")[0]
            pending = list(filter(staging.contains, (_CSV, _PARQUET)))
            for name in filter(self._folder.contains, pending):
                self._folder.move(name, staging / "replaced")
            for name in pending:
                staging.move(name, self._folder)

    def report(self) -> dict[str, Any] | None:
        """Return the report published with the current forecast, if any."""
        return self.parquet.read_record(_REPORT_FILE)

    def read_csv(self) -> DataFrame:
        """Read the CSV output, failing on a header mismatch or a non-integer value."""
        return self.csv.spark.read.csv(
            self.csv.path, _SCHEMA, mode="FAILFAST", enforceSchema=False, **CSV_OPTIONS
        )

    def read_parquet(self) -> DataFrame:
        """Read the Parquet output."""
        return self.parquet.read_table(_SCHEMA)
