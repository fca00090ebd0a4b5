"""Data quality checks and profiling for the input tables."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.columns import SERIES_KEY
from shelfcast.operators import profiling
from shelfcast.operators.cleaning import with_rejection_reason
from shelfcast.operators.unions import union_by_name
from shelfcast.sales_data import SalesData
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import InputTables
from shelfcast.sources.schemas import PRODUCTS, STORES, TRANSACTIONS, Table
from shelfcast.sources.scratch import output_folder

log = logging.getLogger(__name__)

_MAIN_TABLES = (TRANSACTIONS, PRODUCTS, STORES)
_ID_COLUMNS = {
    field.stored_name
    for table in _MAIN_TABLES
    for field in table.fields
    if field.name in SERIES_KEY
}


def input_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a validation report on the keys, dates and measures of the three main inputs.

    Any schema mismatch is an error here, including types that the other jobs would cast.
    """
    tables = InputTables(spark, input_dir, settings.table_files)
    transactions, products, stores = (
        tables.read(table, exact_types=True) for table in _MAIN_TABLES
    )
    report = union_by_name(
        [
            _with_table_name(
                PRODUCTS, profiling.check_primary_key(products, "product_id")
            ),
            _with_table_name(STORES, profiling.check_primary_key(stores, "store_id")),
            _with_table_name(
                TRANSACTIONS, profiling.check_foreign_key(transactions, stores, "store")
            ),
            _with_table_name(
                TRANSACTIONS,
                profiling.check_foreign_key(transactions, products, "product"),
            ),
            _with_table_name(
                TRANSACTIONS,
                profiling.check_transaction_values(
                    transactions, settings.horizon.history_year
                ),
            ),
        ]
    )
    return (output_folder(spark, output_dir) / "input_validation").write_table(report)


def rejected_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine the raw transactions that cleaning removes, partitioned by rejection reason."""
    data = SalesData(spark, input_dir, settings)
    flagged_df = with_rejection_reason(
        data.transactions, data.products, settings.excluded_statuses
    )
    rejected_df = flagged_df.filter(col("reason").isNotNull())
    return (output_folder(spark, output_dir) / "rejected_transactions").write_table(
        rejected_df, ["reason"]
    )


def repeated_transactions(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate transactions. Cleaning does not deduplicate them, so they inflate weekly demand."""
    return profiling.find_duplicate_rows(
        SalesData(spark, input_dir, settings).transactions
    )


def stage_counts(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows at each pipeline stage, from raw transactions to the forecast."""
    return SalesData(spark, input_dir, settings).stage_counts


def status_filter_impact(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize products and sales volume by status, to show the impact of excluding each status."""
    data = SalesData(spark, input_dir, settings)
    return profiling.volume_by_status(
        data.transactions, data.product_register, settings.excluded_statuses
    )


def null_counts(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the nulls and NaNs in every column of the three main inputs."""
    return _profile_tables(
        InputTables(spark, input_dir, settings.table_files), profiling.missing_values
    )


def numeric_ranges(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the range of every numeric column of the three main inputs, and the narrowest type that holds it."""
    tables = InputTables(spark, input_dir, settings.table_files)
    return _profile_tables(
        tables, lambda df: profiling.numeric_ranges(df, keep_wide=_ID_COLUMNS)
    )


def narrowed_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a compact copy of the transactions, with measures downcast to 32 bits where their range allows.

    The stored types are recorded in ``_types.json``. The returned DataFrame is cast back to the original types.
    """
    transactions = SalesData(spark, input_dir, settings).transactions
    folder = output_folder(spark, output_dir) / "narrowed_transactions"
    downcast_df = folder.write_table(
        profiling.downcast_numeric_columns(transactions, keep_wide=SERIES_KEY)
    )
    folder.write_record("_types.json", dict(downcast_df.dtypes))
    log.info("stored %s as %s", folder.path, dict(downcast_df.dtypes))
    return downcast_df.select(
        [col(name).cast(original_type) for name, original_type in transactions.dtypes]
    )


def _profile_tables(
    tables: InputTables, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_by_name(
        _with_table_name(table, profile_fn(tables.read_stored(table)))
        for table in _MAIN_TABLES
    )


def _with_table_name(table: Table, df: DataFrame) -> DataFrame:
    return df.select(lit(table.name).alias("table_name"), "*")
