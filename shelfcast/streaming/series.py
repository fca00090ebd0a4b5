"""Incrementally update the latest sales weeks and forecasts of each store-product series from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    get,
    inline,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from shelfcast.columns import HISTORY_FEATURES, LOOKBACK_PERIODS, SERIES_KEY, WEEKLY_KEY
from shelfcast.functions.amounts import total
from shelfcast.functions.calendar import calendar_features, start_of_week
from shelfcast.functions.series import history_features
from shelfcast.incremental.tables import KeyedTable
from shelfcast.learning.model import DemandModel
from shelfcast.operators.attributes import with_attributes
from shelfcast.operators.horizon import latest_series_rows
from shelfcast.sources.folders import Folder

_FORECAST_SCHEMA = ", ".join(
    ["store_id bigint", "product_id bigint", "next_week date"]
    + [f"{name} double" for name in HISTORY_FEATURES]
    + ["quantity bigint"]
)


class SeriesState:
    """State table of the latest ``LOOKBACK_PERIODS`` sales weeks per series, initialized from ``weekly``.

    This is sufficient for arbitrarily late data: weeks are never deleted from a series, so an evicted week cannot
    re-enter the lookback window. If ``weekly`` has the ``series_end_columns``, the initial weeks are read from them.
    """

    def __init__(self, folder: Folder, weekly: DataFrame) -> None:
        if "latest_weeks" in weekly.columns:
            initial_df = latest_series_rows(weekly).select(
                *SERIES_KEY, col("latest_weeks").alias("weeks")
            )
            self._pairs = KeyedTable.starting_with(
                initial_df, folder, SERIES_KEY, in_place=True
            )
        else:
            self._pairs = KeyedTable.starting_with(
                _collect_latest_weeks(weekly), folder, SERIES_KEY
            )

    def add(self, batch_name: str, lines_df: DataFrame) -> None:
        """Merge new feed lines into each series' weekly totals by transaction date."""
        incoming_df = lines_df.select(
            *SERIES_KEY, start_of_week("txn_date"), "quantity"
        ).toDF(*WEEKLY_KEY, "quantity_sum")
        existing_df = self._pairs.read(lines_df.select(*SERIES_KEY).distinct()).select(
            *SERIES_KEY, inline("weeks")
        )
        weekly = (
            existing_df.unionByName(incoming_df)
            .groupBy(*WEEKLY_KEY)
            .agg(total("quantity_sum").alias("quantity_sum"))
        )
        self._pairs.upsert(batch_name, _collect_latest_weeks(weekly))

    def features(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the last sales week and next-week lag and rolling features for ``keys_df`` (default: all series)."""
        quantities = [
            get("weeks.quantity_sum", index) for index in range(LOOKBACK_PERIODS)
        ]
        return self._pairs.read(keys_df).select(
            *SERIES_KEY,
            col("weeks.week_start")[0].alias("last_week"),
            size("weeks").alias("values_held"),
            *(
                feature.alias(name)
                for name, feature in history_features(quantities).items()
            ),
        )


class LiveForecasts:
    """Maintain ``forecasts``: for each series updated by the feed, the prediction for the week after its last sale."""

    def __init__(
        self,
        folder: Folder,
        weekly: DataFrame,
        model: DemandModel,
        products: DataFrame,
        stores: DataFrame,
    ) -> None:
        self.forecasts = KeyedTable(
            folder / "forecasts", SERIES_KEY, StructType.fromDDL(_FORECAST_SCHEMA)
        )
        self._state = SeriesState(folder / "state", weekly)
        self._model = model
        self._products = products
        self._stores = stores

    def add(self, batch_name: str, lines_df: DataFrame) -> None:
        """Ingest new feed lines, rescore the affected series and upsert their forecasts."""
        self._state.add(batch_name, lines_df)
        affected_df = self._state.features(lines_df.select(*SERIES_KEY).distinct())
        features_df = affected_df.withColumn(
            "next_week", date_add("last_week", 7)
        ).withColumns(calendar_features("next_week"))
        scored_df = self._model.predict(
            with_attributes(features_df, self._products, self._stores)
        )
        self.forecasts.upsert(
            batch_name, scored_df.withColumnRenamed("prediction", "quantity")
        )


def _collect_latest_weeks(weekly: DataFrame) -> DataFrame:
    """Collect each series' latest weeks. With one row per week, the date range bounds the size of ``collect_list``."""
    weeks_desc = sort_array(
        collect_list(struct("week_start", "quantity_sum")), asc=False
    )
    return (
        weekly.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(F.slice(weeks_desc, 1, LOOKBACK_PERIODS).alias("weeks"))
    )
