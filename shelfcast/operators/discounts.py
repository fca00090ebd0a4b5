"""Estimate the sensitivity of demand to discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.amounts import share
from shelfcast.operators.weekly import sum_by_week

# Minimum sum of squared deviations in a product's discount rate required to estimate a slope.
MIN_VARIATION = 1e-4
_DECIMALS = 5


def discount_response(sales: DataFrame) -> DataFrame:
    """Regress log weekly quantity on discount rate per product, returning the OLS slope and its standard error.

    Store fixed effects control for store size, since large stores get larger discounts. The regression needs only
    each pair's centred sums of squares and cross-products, which are additive per product.
    """
    weekly = sum_by_week(sales, F.sum("gross_value").alias("gross")).filter(
        "quantity_sum > 0 AND gross > 0"
    )
    discount_rate = share(col("discount_sum"), col("gross"))
    log_quantity = log("quantity_sum")
    moments = {
        "row_count": count("*"),
        "discounted_rows": count_if(col("x") > 0),
        "xx": var_pop("x") * count("*"),
        "xy": covar_pop("x", "y") * count("*"),
        "yy": var_pop("y") * count("*"),
    }
    product_moments = (
        weekly.select(*SERIES_KEY, discount_rate.alias("x"), log_quantity.alias("y"))
        .groupBy(*SERIES_KEY)
        .agg(*(moment.alias(name) for name, moment in moments.items()))
        .groupBy("product_id")
        .agg(
            count("*").alias("store_count"),
            *(F.sum(name).alias(name) for name in moments),
        )
    )
    variation = when(col("xx") >= MIN_VARIATION, col("xx"))
    slope = col("xy") / variation
    residual_sum_sq = greatest(col("yy") - slope * col("xy"), lit(0.0))
    degrees_of_freedom = col("row_count") - col("store_count") - 1
    return product_moments.select(
        "product_id",
        "row_count",
        "store_count",
        "discounted_rows",
        bround(slope, _DECIMALS).alias("slope"),
        bround(
            sqrt(try_divide(residual_sum_sq, variation * degrees_of_freedom)), _DECIMALS
        ).alias("std_error"),
    )
