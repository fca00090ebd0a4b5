"""Distributed order-dependent operations for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from shelfcast.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a running total of each of ``measures`` within each group, including the current row.

    Equivalent to a window partitioned by ``group_by``, without sending a whole group to a single task. Rows are
    range-partitioned evenly and summed per partition, then groups that span partitions are offset by their totals
    from the preceding partitions. A running total of ``F.lit(1)`` gives row numbers.

    ``order_by`` must be unique within a group. ``group_by`` may be empty, and its columns must not contain nulls.
    The last stage of ``df`` runs twice, once to sample the range boundaries, so materialize expensive inputs first.
    """
    # Range boundaries are sampled. Materialize so that both reads below see the same partition IDs.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    keys = ["_slice", *group_by]

    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(*keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *keys,
            row_number().over(group_window).alias("_piece_number"),
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in measures
            ),
        )
        .filter(col("_piece_number") > 1)
    )

    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = [
        (F.sum(measure).over(window) + coalesce(f"_carried_{name}", lit(0))).alias(name)
        for name, measure in measures.items()
    ]
    # Only a partition's first group can start in an earlier one, so this broadcasts at most one row per partition.
    return partitioned.join(broadcast(offsets), keys, "left").select(
        *df.columns, *totals
    )


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of a non-null column, or None if the input is empty.

    Avoids Spark's built-in ``median``, which collects every distinct value in a single task.
    """
    counts = df.groupBy(column).count()
    cumulative = with_running_totals(counts, [], [column], {"reached": col("count")})
    midpoint = cumulative.agg(F.sum("count") / 2).scalar()
    median_rows = cumulative.filter(
        (col("reached") >= midpoint) & (col("reached") - col("count") <= midpoint)
    )
    return median_rows.agg(avg(col(column).cast("double"))).first()[0]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Each task pre-aggregates to one row per key before the shuffle."""
    payload = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(payload, struct(*order_by)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(df.columns)
