"""Aggregation, join and sampling helpers that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, pmod, xxhash64

# Maximum number of partitions that a single group's rows are spread across.
MAX_SALTS = 1024
_SAMPLE_HASH_RANGE = 1 << 62


def summarize_groups(
    df: DataFrame, keys: Sequence[str], id_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group with its ``aggregates`` and the ``salts`` column required by ``join_groups``."""
    return df.groupBy(*keys).agg(*aggregates, collect_set(_salt(id_col)).alias("salts"))


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Left join ``df`` to the output of ``summarize_groups``. Unmatched rows get nulls.

    The join is salted by ``id_col``. Each group is replicated only for the salts present in its rows, so small groups
    add no overhead and no list of hot keys is needed.
    """
    salted = groups.withColumn("salt", explode("salts")).drop("salts")
    return (
        df.withColumn("salt", _salt(id_col))
        .join(salted, [*keys, "salt"], "left")
        .drop("salt")
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest seeded hash of ``key``. Only the hashes are shuffled."""
    row_count = df.count()
    if row_count <= max_rows:
        return df
    sample_hash = pmod(xxhash64(lit(seed), key), lit(_SAMPLE_HASH_RANGE))
    cutoff = min(
        _SAMPLE_HASH_RANGE, _SAMPLE_HASH_RANGE * (2 * max_rows + 100) // row_count
    )
    candidates = df.select(sample_hash.alias("draw")).filter(col("draw") < cutoff)
    first_excluded = candidates.orderBy("draw").offset(max_rows).first()
    return df.filter(
        sample_hash < (cutoff if first_excluded is None else first_excluded.draw)
    )


def _salt(id_col: str) -> Column:
    return pmod(xxhash64(id_col), lit(MAX_SALTS)).cast("short")
