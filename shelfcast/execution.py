"""Join, partitioning and codegen tuning that Spark cannot infer from the query plan alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024
ROWS_PER_SALT = 1_000_000
HASHED_KEYS_PER_TASK = 100_000
# Maximum number of keys to salt. A key beyond this limit accounts for less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 100_000
_WORD_BYTES = 8


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes. Supports numeric, date, string and numeric array columns."""
    size = lit(_WORD_BYTES * (len(rows.columns) + 1))
    for field in rows.schema:
        if isinstance(field.dataType, StringType):
            size += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            size += coalesce(array_size(field.name), lit(0)) * _WORD_BYTES
    return size


def broadcast_if_small(rows: DataFrame, measured_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``rows`` if ``measured_bytes`` is within the broadcast limit.

    Above the limit, the join shuffles both sides and adaptive query execution (AQE) splits skewed partitions.
    """
    return broadcast(rows) if measured_bytes <= BROADCAST_LIMIT_BYTES else rows


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, measured_bytes: int
) -> DataFrame:
    """Left join potentially skewed ``rows`` to ``lookup_df``, which must have one row per ``key``.

    The lookup table is broadcast if it is within the broadcast limit. Otherwise, key frequencies are counted first and
    each hot key, including null, is salted with one salt value per ``ROWS_PER_SALT`` rows.
    """
    columns = [*rows.columns, *lookup_df.drop(key).columns]
    if measured_bytes <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(lookup_df), key, "left").select(columns)
    salts_df = rows.groupBy(col(key).alias("_hot_key")).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys = broadcast(
        salts_df.filter(col("_salts") > 1)
        .orderBy(desc("_salts"), "_hot_key")
        .limit(_MAX_HOT_KEYS)
    )
    is_hot_key = col(key).eqNullSafe(col("_hot_key"))
    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*rows.columns), num_salts).alias("_salt")
    exploded_salts = explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    salted_df = rows.join(hot_keys, is_hot_key, "left").select(*rows.columns, row_salt)
    replicated_lookup_df = lookup_df.join(hot_keys, is_hot_key, "left").select(
        *lookup_df.columns, exploded_salts
    )
    return salted_df.join(replicated_lookup_df, [key, "_salt"], "left").select(columns)


def repartition_for_fanout(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` with a fixed partition count before a fan-out.

    AQE sizes partitions from the data before the fan-out, so it would otherwise coalesce them into too few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def repartition_at_least(rows: DataFrame, min_partitions: int, *key: str) -> DataFrame:
    """Repartition by ``key``, using ``min_partitions`` if it exceeds ``spark.sql.shuffle.partitions``.

    AQE coalesces small partitions, but never splits large ones for a window or an aggregation.
    """
    if min_partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(min_partitions, *key)
    return rows.repartition(*key)


def hash_join_partition_count(num_keys: int) -> int:
    """Return a partition count for ``hint_hash_join`` that bounds each task's hash table, which cannot spill."""
    return num_keys // HASHED_KEYS_PER_TASK + 1


def hint_hash_join(keys_df: DataFrame, min_partitions: int) -> DataFrame:
    """Hint a shuffle hash join with ``keys_df`` as the build side, using at least ``min_partitions`` partitions.

    This avoids sorting the streamed side. If Spark would auto-broadcast ``keys_df``, it is returned unchanged, since
    the hint would force a shuffle of the streamed side.
    """
    estimated_bytes = (
        keys_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if estimated_bytes <= keys_df.sparkSession._jconf.autoBroadcastJoinThreshold():
        return keys_df
    if min_partitions > int(
        keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        keys_df = keys_df.repartition(min_partitions, *keys_df.columns)
    return keys_df.hint("shuffle_hash")


def split_codegen_method(value: Column) -> Column:
    """Pass ``value`` through unchanged while moving downstream operators into a new generated method.

    Whole-stage codegen fuses a chain of projections into one Java method, and the JVM does not JIT-compile methods
    larger than 8 KB. A generator such as ``explode`` starts a new method.
    """
    return explode(array(value))
