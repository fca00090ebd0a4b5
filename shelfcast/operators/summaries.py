"""Exact aggregate reports on sales and forecasts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_element_at,
    weekofyear,
    when,
    zeroifnull,
)

from shelfcast.columns import ALL, MEASURES
from shelfcast.functions.amounts import share, total
from shelfcast.operators.attributes import with_store_attributes


def monthly_rollup(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate clean sales per month by category and premise, with subtotals for each and a monthly total.

    ``sales`` must include ``category``. Sales are pre-aggregated per store before the join to the store dimension, so
    a high-volume store does not skew the join. Categories are then rolled up within each store. Each store has one
    premise, so a plain row count gives the number of distinct stores.
    """
    sum_exprs = [
        F.sum("transaction_count").alias("transaction_count"),
        *(total(name).alias(name) for name in MEASURES),
    ]
    segment_cols = ("category", "premise")
    store_month_cols = ("month_start", "store_id", "premise")
    store_totals = (
        sales.filter(col("txn_date").isNotNull())
        .withColumns(
            {"month_start": trunc("txn_date", "month"), "transaction_count": lit(1)}
        )
        .groupBy("month_start", "store_id", "category")
        .agg(*sum_exprs)
        .transform(with_store_attributes, stores, ["premise"])
        .groupingSets(
            [[*store_month_cols, "category"], store_month_cols],
            *store_month_cols,
            "category",
        )
        .agg(*sum_exprs)
    )
    return (
        store_totals.groupingSets(
            [["month_start", *segment_cols], ["month_start", "category"]],
            "month_start",
            *segment_cols,
        )
        .agg(count("store_id").alias("store_count"), *sum_exprs)
        .withColumn(
            "grain",
            _grain_label(
                {
                    "category_premise": segment_cols,
                    "category": ["category"],
                    "premise": ["premise"],
                }
            ),
        )
        .fillna(ALL, list(segment_cols))
        .select(
            "month_start",
            "grain",
            *segment_cols,
            "transaction_count",
            "store_count",
            *MEASURES,
        )
        .withColumn("discount_rate", share(col("discount"), col("gross_value")))
    )


def replenishment_totals(forecast: DataFrame) -> DataFrame:
    """Aggregate a forecast per week by ``brand``, by ``manufacturer`` and overall.

    Only stores and products with a positive quantity are counted. Each store's first order per brand, manufacturer
    and week is flagged, so summing the flags gives the distinct store count. This avoids grouping by store, and the
    size of the rollup is bounded by the product dimension.
    """
    supplier_cols = ("manufacturer", "brand")
    is_ordered = col("quantity") > 0
    grains = [
        ["week", *supplier_cols[:depth]] for depth in range(len(supplier_cols) + 1)
    ]
    store_week_window = Window.partitionBy("store_id", "week").orderBy(
        is_ordered.desc(), *supplier_cols
    )
    flags, is_group_start = {}, lit(False)
    for name in grains[-1]:
        is_group_start |= ~lag(name).over(store_week_window).eqNullSafe(col(name))
        flags[f"first_of_{name}"] = is_ordered & is_group_start
    store_count = coalesce(
        *(
            when(col(name).isNotNull(), col(f"first_of_{name}"))
            for name in grains[-1][::-1]
        )
    )
    quantity = F.sum("quantity").alias("quantity")
    return (
        forecast.withColumns(flags)
        .groupBy(*grains[-1], "product_id")
        .agg(quantity, *(count_if(flag).alias(flag) for flag in flags))
        .groupingSets(grains, *grains[-1])
        .agg(
            quantity,
            count_if(is_ordered).alias("product_count"),
            *(F.sum(flag).alias(flag) for flag in flags),
        )
        .withColumn("store_count", store_count)
        .withColumn(
            "grain",
            _grain_label({"brand": supplier_cols, "manufacturer": ["manufacturer"]}),
        )
        .fillna(ALL, list(supplier_cols))
        .select(
            "week", "grain", *supplier_cols, "quantity", "store_count", "product_count"
        )
    )


def seasonal_index(weekly: DataFrame, first_monday: date, num_weeks: int) -> DataFrame:
    """Return each category's weekly quantity relative to its mean over ``num_weeks``. Weeks without sales count as 0."""
    first_week = lit(first_monday)
    last_week = lit(first_monday + timedelta(weeks=num_weeks - 1))
    weekly_totals = (
        weekly.filter(col("week_start").between(first_week, last_week))
        .groupBy("category", "week_start")
        .agg(
            struct(
                total("quantity_sum").alias("quantity"), count("*").alias("pairs")
            ).alias("sales")
        )
    )
    categories = weekly_totals.groupBy("category").agg(
        map_from_entries(collect_list(struct("week_start", "sales"))).alias(
            "sales_by_week"
        ),
        (F.sum("sales.quantity").cast("double") / num_weeks).alias("mean_quantity"),
    )
    sales = try_element_at("sales_by_week", "week_start")
    quantity = zeroifnull(sales["quantity"])
    return categories.withColumn(
        "week_start", explode(sequence(first_week, last_week, expr("INTERVAL 7 DAYS")))
    ).select(
        "category",
        weekofyear("week_start").alias("week_of_year"),
        quantity.alias("quantity"),
        zeroifnull(sales["pairs"]).alias("selling_pairs"),
        share(quantity, col("mean_quantity")).alias("season_index"),
    )


def _grain_label(grains: Mapping[str, Sequence[str]]) -> Column:
    """Label a row with the first of ``grains`` whose columns are all non-null, defaulting to ``total``.

    Attributes are never null, so a null means that the column was rolled up.
    """
    labels = [
        when(concat(*columns).isNotNull(), label) for label, columns in grains.items()
    ]
    return coalesce(*labels, lit("total"))
