"""Small DataFrames built from literal values, such as metrics and report rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from ``records`` and a DDL ``schema``. Missing keys become null; extra keys are ignored.

    Unlike ``createDataFrame`` on a list, this starts no Python workers.
    """
    records_json = json.dumps(list(records), default=str)
    parsed = from_json(
        lit(records_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))
