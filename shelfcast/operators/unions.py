"""DataFrame union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame

from shelfcast.sources.literals import create_literal_df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames in ``dfs``, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_placeholders(
    rows: DataFrame, keys: Iterable[Mapping[str, Any]], key_schema: str
) -> DataFrame:
    """Append a null-filled row for each of ``keys``, so that empty groups still appear in an aggregation."""
    return rows.unionByName(
        create_literal_df(rows.sparkSession, keys, key_schema), allowMissingColumns=True
    )
