"""Data profiling of raw tables: missing values, numeric ranges, duplicates and referential integrity."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

from shelfcast.columns import ALL, UNKNOWN_STATUS
from shelfcast.functions.amounts import (
    is_false_or_null,
    has_valid_measures,
    share,
    to_amount,
    total,
    sum_or_zero,
)
from shelfcast.functions.series import sum_columns
from shelfcast.operators.cleaning import is_excluded
from shelfcast.settings import Horizon

# Bounds of the 32-bit types. A column is downcast only if its values lie strictly between them.
_INT_LIMITS = (-(2**31), 2**31 - 1)
_FLOAT_LIMITS = (-3.4028234663852886e38, 3.4028234663852886e38)


def missing_values(table: DataFrame) -> DataFrame:
    """Count values, nulls and NaNs per column in one pass, with an ``ALL`` row for the totals."""
    row_count = F.count("*")
    counts = {
        field.name: (
            row_count,
            row_count - F.count(field.name),
            (
                count_if(isnan(field.name))
                if _is_floating(field)
                else lit(0).cast("bigint")
            ),
        )
        for field in table.schema
    }
    report_rows = [
        *counts.items(),
        (ALL, [sum_columns(metric) for metric in zip(*counts.values(), strict=True)]),
    ]
    column_names = ("column_name", "value_count", "null_count", "nan_count")
    return _report(
        table, column_names, [(lit(name), *metrics) for name, metrics in report_rows]
    )


def numeric_ranges(table: DataFrame, keep_wide: Collection[str] = ()) -> DataFrame:
    """Return each numeric column's min, max and the narrowest type that fits its range, ignoring precision.

    Columns in ``keep_wide``, such as IDs that may grow, always get the 64-bit type, as do columns with no values.
    """
    report_rows = []
    for field in table.schema:
        value = col(field.name)
        if _is_floating(field):
            value, (lower, upper), narrow, wide = (
                when(~isnan(value), value),
                _FLOAT_LIMITS,
                "float",
                "double",
            )
        elif isinstance(field.dataType, IntegralType):
            (lower, upper), narrow, wide = _INT_LIMITS, "int", "bigint"
        else:
            continue
        min_value = F.min(value).cast("double")
        max_value = F.max(value).cast("double")
        can_downcast = (
            (min_value > lower) & (max_value < upper) & lit(field.name not in keep_wide)
        )
        report_rows.append(
            (
                lit(field.name),
                min_value,
                max_value,
                when(can_downcast, narrow).otherwise(wide),
            )
        )
    return _report(
        table, ("column_name", "min_value", "max_value", "narrow_type"), report_rows
    )


def downcast_numeric_columns(
    table: DataFrame, keep_wide: Collection[str] = ()
) -> DataFrame:
    """Cast numeric columns to the types chosen by ``numeric_ranges``. Downcasting to float loses precision."""
    ranges = numeric_ranges(table.drop(*keep_wide)).collect()
    return table.withColumns(
        {row.column_name: col(row.column_name).cast(row.narrow_type) for row in ranges}
    )


def find_duplicate_rows(table: DataFrame) -> DataFrame:
    """Return the rows that occur more than once, with their count in ``copies``."""
    return (
        table.groupBy(table.columns)
        .agg(F.count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def check_primary_key(dimension: DataFrame, key: str) -> DataFrame:
    """Count the rows of a dimension table with a null key and those with a duplicate key."""
    has_key = col(key).isNotNull()
    checks = {
        "null_key": when(~has_key, col("count")),
        "repeated_key": when(has_key & (col("count") > 1), col("count")),
    }
    return _build_check_report(dimension.groupBy(key).count(), col("count"), checks)


def check_foreign_key(
    transactions: DataFrame, dimension: DataFrame, entity: str
) -> DataFrame:
    """Count transactions whose foreign key to ``entity`` (store or product) is null or missing from ``dimension``.

    Transactions are pre-aggregated by key, so hot keys do not skew the join.
    """
    key = f"{entity}_id"
    dimension_keys = dimension.select(key, lit(True).alias("registered")).distinct()
    key_counts = transactions.groupBy(key).count().join(dimension_keys, key, "left")
    has_key = col(key).isNotNull()
    checks = {
        f"null_{entity}": when(~has_key, col("count")),
        f"unknown_{entity}": when(has_key & col("registered").isNull(), col("count")),
    }
    return _build_check_report(key_counts, col("count"), checks)


def check_transaction_values(transactions: DataFrame, year: int) -> DataFrame:
    """Count transactions that fail each check: null date, date outside ``year``, and invalid measures."""
    checks = {
        "null_date": col("txn_date").isNull(),
        f"date_outside_{year}": F.year("txn_date") != year,
        "invalid_measures": is_false_or_null(has_valid_measures()),
    }
    return _build_check_report(
        transactions,
        lit(1),
        {name: failed.cast("int") for name, failed in checks.items()},
    )


def stage_counts(
    weekly_counts: DataFrame, horizon: Horizon, is_active_week: Column
) -> DataFrame:
    """Return the row count at each pipeline stage, from raw transactions to the forecast for ``horizon``.

    ``weekly_counts`` (see ``weekly_tally``) is aggregated by pair, then by product, then globally.
    """
    row_stages = ["raw", "sellable", "clean", "history"]
    by_pair = weekly_counts.groupBy("product_id", "store_id").agg(
        *(F.sum(stage).alias(stage) for stage in row_stages),
        F.count("week_start").alias("weekly"),
        F.max(col("week_start").isNotNull()).cast("int").alias("series"),
        F.max(is_active_week).cast("int").alias("active_pairs"),
    )
    stages = [*row_stages, "weekly", "series", "active_pairs"]
    by_product = by_pair.groupBy("product_id").agg(
        *(F.sum(stage).alias(stage) for stage in stages)
    )
    counts = {stage: sum_or_zero(stage) for stage in stages}
    counts |= {
        "sold_products": F.count("product_id"),
        "forecast_rows": counts["active_pairs"] * horizon.weeks,
    }
    return _report(
        by_product,
        ("stage", "row_count"),
        [(lit(stage), count) for stage, count in counts.items()],
    )


def volume_by_status(
    transactions: DataFrame, products: DataFrame, excluded_statuses: Sequence[str]
) -> DataFrame:
    """Aggregate product counts and valid sales by product status, including statuses excluded from forecasts."""
    sales = (
        transactions.filter(has_valid_measures())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("transactions"),
            F.sum(to_amount(col("quantity"))).alias("quantity"),
            F.sum(to_amount(col("net_value"))).alias("net_value"),
        )
    )
    by_status = (
        products.join(sales, "product_id", "left")
        .groupBy(coalesce("status", lit(UNKNOWN_STATUS)).alias("status"))
        .agg(
            F.max(is_excluded(excluded_statuses)).alias("excluded"),
            F.count("*").alias("product_count"),
            sum_or_zero("transactions").alias("transaction_count"),
            total("quantity").alias("quantity"),
            total("net_value").alias("net_value"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per status.
    return by_status.withColumn(
        "quantity_share",
        share(col("quantity"), F.sum("quantity").over(Window.partitionBy())),
    )


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, FloatType | DoubleType)


def _build_check_report(
    df: DataFrame, row_count: Column, failure_counts: Mapping[str, Column]
) -> DataFrame:
    report_rows = [
        (lit(name), sum_or_zero(row_count), sum_or_zero(count))
        for name, count in failure_counts.items()
    ]
    return _report(df, ("check_name", "total_rows", "bad_rows"), report_rows)


def _report(
    df: DataFrame, column_names: Sequence[str], rows: Iterable[Sequence[Column]]
) -> DataFrame:
    """Evaluate ``rows`` of aggregate expressions in one pass. Each yields an output row, even if ``df`` is empty."""
    structs = [
        struct(
            *(expr.alias(name) for expr, name in zip(row, column_names, strict=True))
        )
        for row in rows
    ]
    return df.agg(array(*structs).alias("lines")).select(inline("lines"))
