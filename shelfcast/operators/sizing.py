"""Statistics for sizing a run: approximate distinct counts, approximate quantiles and frequent values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    xxhash64,
)

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.amounts import sum_or_zero
from shelfcast.operators.categories import totals_by_value
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.scratch import materialize

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%, in at most 16 KB.
_SKETCH_BITS = 14
_DISTINCT_ENTITIES = ("store", "product", "pair")
# The rank error of a quantile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 5000


def weekly_sketches(weekly: DataFrame) -> DataFrame:
    """Compute weekly row counts and HLL sketches of stores, products and pairs, mergeable over any range of weeks."""
    entity_keys = {
        "store": col("store_id"),
        "product": col("product_id"),
        "pair": xxhash64(*SERIES_KEY),
    }
    return weekly.groupBy("week_start").agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(entity_keys[name], _SKETCH_BITS).alias(f"{name}_sketch")
            for name in _DISTINCT_ENTITIES
        ),
    )


def rolling_distinct_counts(
    sketches: DataFrame, week_starts: Sequence[date], window_weeks: int
) -> DataFrame:
    """Estimate distinct stores, products and pairs over the trailing ``window_weeks`` for each of ``week_starts``."""
    exploded = (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_weeks - 1))))
        .withColumn("week_start", date_add("week_start", col("age") * 7))
        .drop("age")
    )
    date_spine = create_literal_df(
        sketches.sparkSession,
        ({"week_start": week} for week in week_starts),
        "week_start date",
    )
    return (
        date_spine.join(exploded, "week_start", "left")
        .groupBy("week_start")
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            *(
                _estimate_cardinality(hll_union_agg(f"{name}_sketch")).alias(
                    f"{name}_count"
                )
                for name in _DISTINCT_ENTITIES
            ),
        )
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count. Merging the sketch with itself makes the result independent of update order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def quantity_quantiles(
    weekly: DataFrame, group_by: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the weekly quantity per group. Only small summaries are shuffled, not the rows."""
    quantiles = percentile_approx(
        col("quantity_sum").cast("double"),
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        weekly.groupBy(group_by)
        .agg(
            count("*").alias("row_count"),
            lit(list(percentiles)).alias("percent"),
            quantiles.alias("quantity"),
        )
        .select(group_by, "row_count", inline(arrays_zip("percent", "quantity")))
        .select(group_by, "percent", "row_count", "quantity")
    )


def frequent_values(
    sales: DataFrame, features: Sequence[str], min_support: float
) -> DataFrame:
    """Return the values of ``features`` that occur in at least a ``min_support`` fraction of the sales.

    At least one feature must have no nulls. Counts are exact: each task emits partial counts per store and product,
    which are summed in parallel, whereas frequent-item sketches would all have to be merged in a single task.
    """
    counts = materialize(totals_by_value(sales, features, {"row_estimate": lit(1)}))
    total_rows = (
        counts.groupBy("feature")
        .agg(F.sum("row_estimate").alias("rows"))
        .agg(F.max("rows"))
        .scalar()
    )
    return counts.select(
        "feature", "value", total_rows.alias("total_rows"), "row_estimate"
    ).filter(col("row_estimate") >= col("total_rows") * lit(Decimal(str(min_support))))
