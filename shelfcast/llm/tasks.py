"""Helpers for running NumPy code in Spark tasks, splitting text into small batches to bound memory usage."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.types import StructType

import shelfcast
from shelfcast.sources.scratch import scratch_folder

Model = TypeVar("Model")
Batches = Iterator[pa.RecordBatch]

# Approximate bytes of text a task processes at a time. A longer text gets its own batch and is never split.
SLICE_BYTES = 1 << 20

_shipped_to: set[str] = set()
_lock = threading.Lock()


def sanitize_text(column: str) -> Column:
    """Cast ``column`` to string, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split ``batches`` into non-empty batches with about ``slice_bytes`` of data in the ``text`` column."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            limit = slice_bytes + (end_offsets[start - 1] if start else 0)
            stop = max(
                start + 1, int(np.searchsorted(end_offsets, limit, side="right"))
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_text_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[Model, pa.Array], dict],
    model: Model,
    schema: str,
) -> DataFrame:
    """Add the columns in the DDL ``schema``, which ``compute(model, texts)`` returns as a dict keyed by name.

    Existing columns with the same names are replaced. Only the text column is sent to Python. ``model`` is broadcast,
    so its size must not depend on the row count.
    """
    ship_library(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    output_schema = StructType.fromDDL(schema)

    def compute_columns(texts: pa.Array) -> pa.Array:
        results = (
            compute(broadcast_model.value, batch["text"])
            for batch in split_text_batches([pa.record_batch({"text": texts})])
        )
        return pa.concat_arrays(
            [
                pa.record_batch(result).select(output_schema.names).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic so Spark does not inline it into a filter on its result and evaluate it twice.
    computed = arrow_udf(compute_columns, output_schema).asNondeterministic()(
        sanitize_text(column)
    )
    temp_column = unique_column_name(df, "computed")
    output_columns = {name: col(temp_column)[name] for name in output_schema.names}
    return (
        df.withColumn(temp_column, computed)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def filter_by_text(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter by a ``condition`` on the columns ``annotate`` derives from ``text``, returning the original columns."""
    return (
        annotate(docs.select("text", struct("*").alias("original")))
        .filter(condition)
        .select("original.*")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that does not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, whether or not it is installed there."""
    with _lock:
        if spark.sparkContext.applicationId in _shipped_to:
            return
        package_dir = Path(shelfcast.__file__).parent
        buffer = io.BytesIO()
        # If the library was imported from an archive, it came from --py-files and Spark already distributes it.
        if package_dir.is_dir():
            with zipfile.ZipFile(buffer, "w") as archive:
                for source in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            folder = scratch_folder(spark, "library")
            folder.write_file(f"{folder.name}.zip", buffer.getvalue())
            spark.sparkContext.addPyFile(f"{folder.path}/{folder.name}.zip")
        _shipped_to.add(spark.sparkContext.applicationId)
