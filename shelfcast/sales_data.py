"""Access to the tables in an input directory and the derived DataFrames shared by most jobs."""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast import __version__
from shelfcast.columns import FORECAST_KEY, MODEL_COLUMNS
from shelfcast.execution import repartition_at_least
from shelfcast.functions.calendar import in_quarter
from shelfcast.operators import accuracy, cleaning, feed, planners, profiling
from shelfcast.operators.attributes import with_attributes, with_product_attributes
from shelfcast.operators.baselines import moving_average
from shelfcast.operators.features import feature_table
from shelfcast.operators.horizon import series_end_columns, series_states
from shelfcast.operators.recursion import recursive_forecast
from shelfcast.operators.weekly import is_history, sum_by_week, weekly_tally
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import schemas
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import InputTables, prepare_lookup, validate_dimension
from shelfcast.sources.scratch import materialize, output_folder

_BUSINESS_RULES = ("horizon", "excluded_statuses", "active_quarter", "active_year")
# Each task sorts the weekly rows derived from roughly this many bytes of transaction files.
TRANSACTION_BYTES_PER_TASK = 16 * 1024 * 1024


class SalesData:
    """Lazy DataFrames over the tables in ``input_dir``.

    Each table is loaded and validated on first access, so a job reads only the inputs it needs.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.tables = InputTables(spark, input_dir, settings.table_files)
        self.settings = settings
        self._series_stored = False

    @cached_property
    def transactions(self) -> DataFrame:
        """The raw transactions."""
        return self.tables.read(schemas.TRANSACTIONS)

    @cached_property
    def product_register(self) -> DataFrame:
        """The full product dimension table."""
        product_dim = self.tables.read(schemas.PRODUCTS)
        validate_dimension(
            product_dim.select("product_id"), schemas.PRODUCTS.name, "product_id"
        )
        return product_dim

    @cached_property
    def products(self) -> DataFrame:
        """The product lookup table, for joining to sales."""
        return prepare_lookup(
            self.tables.read(schemas.PRODUCTS).drop("description"),
            schemas.PRODUCTS.name,
            "product_id",
        )

    @cached_property
    def stores(self) -> DataFrame:
        """The store lookup table, for joining to sales."""
        return prepare_lookup(
            self.tables.read(schemas.STORES).drop("zipcode"),
            schemas.STORES.name,
            "store_id",
        )

    @cached_property
    def sellable(self) -> DataFrame:
        """The products that are still replenished."""
        return cleaning.sellable_products(
            self.products, self.settings.excluded_statuses
        )

    @cached_property
    def clean(self) -> DataFrame:
        """The valid transactions of sellable products, with no store or date filter."""
        return cleaning.clean_transactions(self.transactions, self.sellable)

    @cached_property
    def master(self) -> DataFrame:
        """The cleaned transactions enriched with product and store attributes."""
        stores = self.tables.read(schemas.STORES).drop("zipcode")
        store_bytes = validate_dimension(stores, schemas.STORES.name, "store_id")
        return cleaning.build_master_table(
            self.clean, self.products, stores, store_bytes
        )

    @cached_property
    def weekly(self) -> DataFrame:
        """The weekly series up to the start of the horizon."""
        return sum_by_week(self.clean.filter(is_history(self.settings.horizon.start)))

    @cached_property
    def weekly_tally(self) -> DataFrame:
        """The weekly series with counts of all transactions, for jobs that need both from a single scan."""
        return weekly_tally(
            self.transactions, self.sellable, self.settings.horizon.start
        )

    @cached_property
    def features(self) -> DataFrame:
        """The weekly series with all model features."""
        return feature_table(self.by_store(self.weekly), self.products, self.stores)

    @cached_property
    def series(self) -> DataFrame:
        """The model columns of ``features``, plus the initial forecast state on each store-product pair's last row."""
        end_columns = series_end_columns(self.is_active_week)
        features = feature_table(
            self.by_store(self.weekly), self.products, self.stores, end_columns
        )
        return features.select(*MODEL_COLUMNS, *end_columns)

    @property
    def is_active_week(self) -> Column:
        """Whether ``week_start`` (Monday) is in the active quarter, which qualifies the row's pair for forecasting."""
        return in_quarter(
            "week_start", self.settings.active_quarter, self.settings.active_year
        )

    @cached_property
    def stage_counts(self) -> DataFrame:
        """The row counts at each pipeline stage, from raw transactions to the forecast."""
        return profiling.stage_counts(
            self.weekly_tally, self.settings.horizon, self.is_active_week
        )

    @cached_property
    def baseline(self) -> DataFrame:
        """The moving-average forecast for the active store-product pairs."""
        return self.baseline_from(self.active_states(self.weekly))

    @cached_property
    def feed_deliveries(self) -> DataFrame:
        """The valid feed records received so far, as cleaned sales. May contain duplicates."""
        return feed.sellable_deliveries(self.tables.read(schemas.FEED), self.sellable)

    @cached_property
    def feed_lines(self) -> DataFrame:
        """The valid feed records received so far, deduplicated."""
        return feed.deduplicate_deliveries(self.feed_deliveries)

    @cached_property
    def actuals(self) -> DataFrame:
        """The actual sales from the feed, by store, product and horizon week."""
        return accuracy.actual_cells(self.feed_lines, self.settings.horizon)

    @cached_property
    def planner_entries(self) -> DataFrame:
        """All forecast entries submitted by planners."""
        return self.tables.read(schemas.PLANNER_FORECASTS)

    @cached_property
    def planner_forecasts(self) -> DataFrame:
        """Each planner's latest valid entries."""
        return planners.latest_valid_entries(
            self.planner_entries, self.settings.horizon.weeks
        )

    @cached_property
    def series_tasks(self) -> int:
        """The minimum partition count for the weekly series, so that partition size does not grow with the input."""
        return (
            self.tables.size(schemas.TRANSACTIONS) or 0
        ) // TRANSACTION_BYTES_PER_TASK + 1

    def by_store(self, weekly: DataFrame) -> DataFrame:
        """Repartition weekly rows by store, so that downstream steps by pair or by store avoid another shuffle.

        Rows per store are bounded by the number of products and weeks, regardless of transaction volume.
        """
        return repartition_at_least(weekly, self.series_tasks, "store_id")

    def with_stored_weekly(self) -> SalesData:
        """Materialize the weekly series, for jobs that would otherwise scan the transactions more than once."""
        self.weekly = materialize(self.weekly)
        return self

    def with_stored_series(self) -> SalesData:
        """Materialize ``series``, for jobs that use it for both training and forecasting."""
        if not self._series_stored:
            self.series, self._series_stored = materialize(self.series), True
        return self

    def work_folder(self, output: Folder) -> Folder:
        """Return the folder in ``output`` for resumable work, keyed by a hash of inputs, settings and code version."""
        input_fingerprint = self.tables.fingerprint(
            [schemas.TRANSACTIONS, schemas.PRODUCTS, schemas.STORES]
        )
        cache_key = json.dumps(
            [__version__, input_fingerprint, asdict(self.settings)],
            default=str,
            sort_keys=True,
        )
        return output / "work" / hashlib.sha256(cache_key.encode()).hexdigest()[:16]

    def table_folder(
        self, output_dir: str | None, name: str, from_history: bool = True
    ) -> Folder:
        """Return the folder of an incremental table, rejecting runs whose business rules or horizon differ.

        With ``from_history``, also reject runs whose transactions differ, as detected by file size.
        """
        run_config = {
            rule: value
            for rule, value in asdict(self.settings).items()
            if rule in _BUSINESS_RULES
        }
        if from_history:
            run_config["transaction_bytes"] = self.tables.size(schemas.TRANSACTIONS)
        return (output_folder(self.spark, output_dir) / name).claim(run_config)

    def active_states(self, weekly: DataFrame) -> DataFrame:
        """Return the state of each active pair at the start of the horizon, from weekly rows or feature rows."""
        return series_states(
            self.by_store(weekly), [self.settings.horizon.start], self.is_active_week
        )

    def baseline_from(self, states: DataFrame) -> DataFrame:
        """Compute the moving-average forecast starting from ``states``."""
        return recursive_forecast(
            states, self.settings.horizon.weeks, moving_average
        ).select(*FORECAST_KEY, "quantity")

    def describe(self, rows: DataFrame) -> DataFrame:
        """Enrich ``rows`` with product and store attributes."""
        return with_attributes(rows, self.products, self.stores)

    def describe_products(self, rows: DataFrame, *attributes: str) -> DataFrame:
        """Enrich ``rows`` with the given product ``attributes``."""
        return with_product_attributes(rows, self.products, attributes)
