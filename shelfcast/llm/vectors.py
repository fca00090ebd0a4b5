"""Helpers for validating embedding columns and converting them to matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, coalesce, col, desc, lit, log


def is_valid_vector(column: str) -> Column:
    """Check that a vector's squared norm is a positive, finite double. Null vectors or elements fail the check."""
    squared_norm = aggregate(
        col(column).cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    return coalesce(F.abs(log(squared_norm)) < float("inf"), lit(False))


def most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common ``embedding`` dimension and its row count, or ``(0, 0)`` for empty input."""
    dimension_counts = vectors.groupBy(array_size("embedding").alias("width")).count()
    return tuple(dimension_counts.orderBy(desc("count"), "width").first() or (0, 0))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length Arrow lists to a float64 matrix with one row per list."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def paired_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the row-wise dot products of ``left[rows]`` and ``right[columns]``, summing in component order.

    Floating-point rounding in a matrix product depends on a vector's position in the matrix. A fixed summation order
    avoids this, so duplicate vectors get identical results.
    """
    products = np.zeros(len(rows))
    for left_values, right_values in zip(left.T, right.T, strict=True):
        products += left_values[rows] * right_values[columns]
    return products
