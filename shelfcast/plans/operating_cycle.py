"""The recurring production job: ingest new data, retrain, and publish a forecast for each origin."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, lit

from shelfcast.columns import FORECAST_KEY, SERIES_KEY
from shelfcast.functions.calendar import is_before
from shelfcast.functions.series import series_window
from shelfcast.incremental.catalog import ProductCatalog
from shelfcast.incremental.weekly import WeeklyTable
from shelfcast.learning.forecasting import model_forecast
from shelfcast.learning.model import DemandModel
from shelfcast.learning.registry import ModelRegistry
from shelfcast.operators import cleaning, feed
from shelfcast.operators.attributes import with_attributes, with_product_attributes
from shelfcast.operators.features import feature_table
from shelfcast.operators.horizon import recently_active_states
from shelfcast.operators.row_limit import LimitOutcome
from shelfcast.operators.unions import union_by_name
from shelfcast.operators.weekly import is_history, sum_by_week
from shelfcast.sales_data import SalesData
from shelfcast.settings import DEFAULTS, Horizon, Settings
from shelfcast.sources.folders import Folder
from shelfcast.sources.forecast_files import ForecastFiles
from shelfcast.sources.inputs import prepare_lookup
from shelfcast.sources.schemas import FEED, PRODUCT_UPDATES, PRODUCTS
from shelfcast.sources.scratch import materialize, scratch_folder

# Default forecast origins, as week numbers counted from the start of the horizon.
DEFAULT_ORIGIN_WEEKS = (3, 5, 7)


class OperatingCycle:
    """Maintains the product dimension, weekly history, and per-origin models and forecasts in ``folder``.

    The stored history includes all products, and the status filter is applied on read. A product that becomes sellable
    therefore has its full sales history available, and status changes never rewrite history rows.
    """

    def __init__(self, data: SalesData, folder: Folder) -> None:
        self._data = data
        self._folder = folder

    def run(self, origin: date) -> DataFrame:
        """Forecast from ``origin`` (a Monday), using only data available before it. Other origins are unaffected."""
        settings = self._data.settings
        output = self._folder / f"origin-{origin}"
        horizon = Horizon(origin, settings.horizon.weeks)
        stores = self._data.stores
        product_dim, weekly = self._known_before(origin)
        products = prepare_lookup(
            product_dim.drop("description"), PRODUCTS.name, "product_id"
        )
        history = cleaning.filter_by_products(
            weekly, cleaning.sellable_products(products, settings.excluded_statuses)
        )
        features = materialize(feature_table(history, products, stores))

        registry = ModelRegistry(output / "models")
        registry.promote(
            registry.add(
                DemandModel.fit(features, settings.trees, settings.seed), scores={}
            )
        )
        full_window = series_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        series_stats = {
            "sales_weeks": count("*").over(full_window),
            "mean_quantity": avg("quantity_sum").over(full_window),
        }
        series = self._data.by_store(features).withColumns(series_stats)
        passthrough_columns = list(series_stats)
        states = with_attributes(
            recently_active_states(series, [horizon.start], passthrough_columns),
            products,
            stores,
        )
        forecast = model_forecast(
            registry.current(), states, horizon.weeks, passthrough_columns
        )
        enriched_df = with_product_attributes(forecast, products)
        result_df = materialize(
            enriched_df.select(
                "origin",
                *FORECAST_KEY,
                "status",
                "sales_weeks",
                "mean_quantity",
                "quantity",
            )
        )
        ForecastFiles(output).write(
            LimitOutcome.of(result_df, settings.row_limit).apply(result_df)
        )
        return result_df

    def _known_before(self, origin: date) -> tuple[DataFrame, DataFrame]:
        """Incrementally update the product dimension and weekly history up to ``origin``, and return both."""
        data = self._data
        state_folder = self._state_folder(origin)
        batch_id = f"{origin}-{data.tables.fingerprint([FEED, PRODUCT_UPDATES])}"
        catalog = ProductCatalog(state_folder / "register", data.product_register)
        catalog.apply(
            batch_id,
            data.tables.read(PRODUCT_UPDATES).filter(is_before("changed_at", origin)),
        )

        historical_sales = cleaning.valid_sales(data.transactions).filter(
            is_history(data.settings.horizon.start)
        )
        weekly_table = WeeklyTable(
            state_folder / "history", sum_by_week(historical_sales)
        )
        deliveries = feed.valid_deliveries(data.tables.read(FEED))
        weekly_table.merge(
            batch_id,
            deliveries.filter(
                is_before("sent_at", origin) & (col("txn_date") < lit(origin))
            ),
        )
        return catalog.read(), weekly_table.read_arranged(data.by_store).drop("change")

    def _state_folder(self, origin: date) -> Folder:
        """Return the state folder. State cannot roll back, so an earlier origin gets a scratch folder to rebuild in."""
        state_folder = self._folder / "state"
        marker = f"reached-{origin}.json"
        if any(
            existing_marker > marker
            for existing_marker in state_folder.find("reached-*.json")
        ):
            return scratch_folder(self._data.spark, "earlier_state")
        if not state_folder.contains(marker):
            state_folder.write_record(marker, {"origin": origin})
        return state_folder


def forecast_operating_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """For each origin, ingest new sales and product updates, retrain, and publish the forecast.

    In production, ``settings.cycle_origins`` contains only the Monday being processed. Output is written to
    ``<output_dir>/operating_cycle/origin-<date>``.
    """
    data = SalesData(spark, input_dir, settings)
    cycle = OperatingCycle(data, data.table_folder(output_dir, "operating_cycle"))
    return union_by_name(
        map(
            cycle.run,
            settings.cycle_origins
            or map(settings.horizon.monday, DEFAULT_ORIGIN_WEEKS),
        )
    )
