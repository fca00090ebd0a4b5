"""Exact-size stratified sampling and train/test splits.

Each row's key is hashed to a pseudorandom value, and the rows with the smallest values are selected. Ranking a whole
stratum would sort it in a single task, so the values are counted per bucket and only the bucket containing the cutoff
is sorted. This gives one cutoff per stratum, which reduces sampling to a per-row comparison.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    floor,
    lit,
    map_from_arrays,
    row_number,
    shiftright,
    unix_date,
    when,
)

from shelfcast.columns import SERIES_KEY, WEEKLY_KEY
from shelfcast.functions.draws import random_bits

TRAIN = "train"
TEST = "test"

_BUCKET_BITS = 14


def stratified_split(df: DataFrame, train_fraction: float, seed: int) -> DataFrame:
    """Add ``split``: ``train`` for exactly ``train_fraction`` of each ``month``'s rows (rounded down), else ``test``.

    ``df`` must have one row per pair and week. It is scanned several times, so it should be materialized.
    """
    is_train = _exact_sample_predicate(
        df, "month", train_fraction, random_bits(WEEKLY_KEY, seed, "split")
    )
    return df.withColumn("split", when(is_train, TRAIN).otherwise(TEST))


def sample_each_split(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Add ``sampled``: true for exactly ``fraction`` of the rows in each ``split`` (rounded down)."""
    is_sampled = _exact_sample_predicate(
        df, "split", fraction, random_bits(WEEKLY_KEY, seed, "sample")
    )
    return df.withColumn("sampled", is_sampled)


def get_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, based on the ``split`` column."""
    return df.filter(col("split") == TRAIN), df.filter(col("split") == TEST)


def _exact_sample_predicate(
    df: DataFrame, stratum: str, fraction: float, random_value: Column
) -> Column:
    """Build a predicate selecting ``fraction`` of each stratum. There are at most 12 strata (months or splits)."""
    # The row key breaks ties between equal random values.
    sort_key = array(random_value, *SERIES_KEY, unix_date("week_start"))
    cutoff_rows = _find_cutoff_rows(
        df.select(stratum, sort_key.alias("ticket")), stratum, fraction
    )
    cutoffs = dict(cutoff_rows.select(stratum, "ticket").collect())
    if not cutoffs:
        # Either the fraction is 1 or the input is empty.
        return lit(True)
    return (
        sort_key
        < map_from_arrays(lit(list(cutoffs)), lit(list(cutoffs.values())))[col(stratum)]
    )


def _find_cutoff_rows(df: DataFrame, stratum: str, fraction: float) -> DataFrame:
    bucketed = df.withColumn("bucket", shiftright(col("ticket")[0], 64 - _BUCKET_BITS))
    window = Window.partitionBy(stratum).orderBy("bucket")
    stratum_size = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    sample_size = floor(stratum_size * lit(Decimal(str(fraction))))
    rows_before = F.sum("count").over(window) - col("count")
    cutoff_buckets = (
        bucketed.groupBy(stratum, "bucket")
        .count()
        .withColumn("quota_left", sample_size - rows_before)
        .filter((col("quota_left") >= 0) & (col("quota_left") < col("count")))
    )
    position = row_number().over(Window.partitionBy(stratum).orderBy("ticket"))
    return (
        bucketed.join(broadcast(cutoff_buckets), [stratum, "bucket"])
        .withColumn("position", position)
        .filter(col("position") == col("quota_left") + 1)
    )
