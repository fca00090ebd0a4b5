"""Readers and validation for the input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, when, xxhash64

from shelfcast.execution import broadcast_if_small, estimate_row_bytes
from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import InputError, Table


class InputTables:
    """Reads the Parquet tables in ``input_dir``. Each is a file or a folder, named ``<table>.parquet`` by default."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        table_files: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, input_dir)
        self._table_files = table_files or {}

    def read(self, table: Table, exact_types: bool = False) -> DataFrame:
        """Read the table with its declared types and internal column names."""
        return table.conform(self.read_stored(table, exact_types))

    def read_stored(self, table: Table, exact_types: bool = False) -> DataFrame:
        """Read the raw table and validate its schema against the declared one.

        Simply passing the declared schema to the reader would silently fill missing columns with nulls.
        """
        raw_df = self._spark.read.parquet(self._location(table).path)
        table.check(raw_df.schema, exact_types)
        return raw_df

    def read_stream(self, table: Table, batch_bytes: int) -> DataFrame:
        """Stream the table in micro-batches of about ``batch_bytes``, with at least one file per batch."""
        self.read_stored(table, exact_types=True)
        # The file source rejects a single-file path, so use a glob, which can match either a file or a folder.
        pattern = f"{self._folder.path}/{{{self._file_name(table)}}}"
        reader = self._spark.readStream.schema(table.stored_schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return table.conform(reader.parquet(pattern))

    def fingerprint(self, tables: Sequence[Table]) -> str:
        """Hash the file metadata of ``tables`` to detect added, removed or rewritten files without opening them."""
        return (
            self._files(tables)
            .agg(F.hex(bit_xor(xxhash64("path", "length", "modificationTime"))))
            .first()[0]
        )

    def size(self, table: Table) -> int:
        """Return the table's total file size in bytes. Unlike the fingerprint, it is unaffected by copying."""
        return self._files([table]).agg(F.sum("length")).first()[0]

    def _files(self, tables: Sequence[Table]) -> DataFrame:
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load([self._location(table).path for table in tables])

    def _file_name(self, table: Table) -> str:
        return self._table_files.get(table.name, f"{table.name}.parquet")

    def _location(self, table: Table) -> Folder:
        return self._folder / self._file_name(table)


def validate_dimension(dim_df: DataFrame, name: str, key: str) -> int:
    """Raise ``InputError`` on duplicate keys, which would fan out sales rows in joins.

    Returns:
        The estimated size of the dimension table in bytes, computed in the same pass.
    """
    key_stats = dim_df.groupBy(key).agg(
        count("*").alias("copies"), F.sum(estimate_row_bytes(dim_df)).alias("bytes")
    )
    duplicate_key, size_bytes = key_stats.agg(
        F.min(when(col("copies") > 1, col(key))), F.sum("bytes")
    ).first()
    if duplicate_key is not None:
        raise InputError(f"{name}: key {key} = {duplicate_key} is repeated")
    return size_bytes or 0


def prepare_lookup(dim_df: DataFrame, name: str, key: str) -> DataFrame:
    """Validate a dimension table for joining to sales, and broadcast it if it is small enough."""
    return broadcast_if_small(dim_df, validate_dimension(dim_df, name, key))
