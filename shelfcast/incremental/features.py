"""Persisted feature table, refreshed incrementally from the weekly table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.columns import LAGS, SERIES_KEY, WEEKLY_KEY, ROLLING_MEAN
from shelfcast.execution import (
    hint_hash_join,
    repartition_at_least,
    hash_join_partition_count,
)
from shelfcast.incremental.partitioning import (
    BY_STORE,
    Partitioning,
    align_tasks_to_buckets,
)
from shelfcast.incremental.tables import DELETED, KeyedTable
from shelfcast.incremental.weekly import WeeklyTable
from shelfcast.operators.attributes import with_attributes
from shelfcast.operators.features import feature_table, with_series_features
from shelfcast.sources.folders import Folder

# Change type for a week whose sales are unchanged but whose lags were affected by a change to an earlier week.
SHIFTED = "shifted"

# Task count multiplier: each task holds both its weekly rows and the much wider feature rows, so it needs fewer rows.
_WIDE_TASK_FACTOR = 8
_SHUFFLE_BUCKETS = "_shuffle_buckets"


class FeatureTable:
    """Features of the series in ``weekly``, stored in ``folder``. Sorting the series requires ``min_tasks`` tasks."""

    def __init__(
        self,
        folder: Folder,
        weekly: WeeklyTable,
        products: DataFrame,
        stores: DataFrame,
        min_tasks: int = 1,
    ) -> None:
        self._weekly = weekly
        self._products = products
        self._stores = stores
        self._tasks = min_tasks * _WIDE_TASK_FACTOR
        series = weekly.read_arranged(
            lambda df: repartition_at_least(
                df, align_tasks_to_buckets(self._tasks), "store_id"
            )
        )
        features = feature_table(series.drop("change"), products, stores)
        self._features = KeyedTable.starting_with(
            features, folder, WEEKLY_KEY, _resolve_partitioning(folder), in_place=True
        )

    def read(self) -> DataFrame:
        """Return the current feature rows."""
        return self._features.read()

    def refresh(self) -> None:
        """Apply all unprocessed batches from the weekly table."""
        processed_batches = set(self._features.batches())
        for batch_id in self._weekly.batches():
            if batch_id not in processed_batches:
                self._follow(batch_id)

    def changes(self, batch_id: str) -> DataFrame:
        """Return the feature rows upserted or deleted for ``batch_id``, with their ``change`` type."""
        weekly_changes = self._weekly.changes(batch_id).select(*WEEKLY_KEY, "change")
        feature_changes = self._features.changes(batch_id).drop("deleted")
        return feature_changes.join(weekly_changes, list(WEEKLY_KEY), "left").fillna(
            {"change": SHIFTED}
        )

    def _follow(self, batch_id: str) -> None:
        """Recompute the series affected by a batch. Upsert its weeks and any later weeks whose features changed.

        The weekly and feature tables are each shuffled once, by series key, and all later steps reuse that
        partitioning. Only rows of the affected series are sorted.
        """
        changes = self._weekly.changes(batch_id)
        min_tasks = max(self._tasks, hash_join_partition_count(changes.count()))
        changed_weeks = repartition_at_least(
            changes.select(*WEEKLY_KEY), min_tasks, *SERIES_KEY
        )
        series_keys = changed_weeks.select(*SERIES_KEY)

        def filter_affected(df: DataFrame) -> DataFrame:
            return repartition_at_least(
                df.join(
                    hint_hash_join(series_keys, min_tasks),
                    list(SERIES_KEY),
                    "left_semi",
                ),
                min_tasks,
                *SERIES_KEY,
            )

        stored_df = _exclude_matching_rows(
            self._features.read_arranged(filter_affected, series_keys),
            changed_weeks,
            ["week_start"],
        )
        recomputed_df = with_series_features(
            self._weekly.read_arranged(filter_affected, series_keys)
        )
        upserts_df = _exclude_matching_rows(
            recomputed_df, stored_df, ["week_start", *LAGS, ROLLING_MEAN]
        )
        # A week deleted by this batch may have been reinserted by a later batch.
        deleted_keys = changes.filter(col("change") == DELETED).select(*WEEKLY_KEY)
        keys_to_delete = deleted_keys.join(
            self._weekly.read(deleted_keys), list(WEEKLY_KEY), "left_anti"
        )
        self._features.upsert(
            batch_id,
            with_attributes(upserts_df, self._products, self._stores),
            deletions=(
                None if deleted_keys.isEmpty() else self._features.read(keys_to_delete)
            ),
        )


def _resolve_partitioning(folder: Folder) -> Partitioning:
    """Return the partitioning scheme of the table in ``folder``.

    Writes a marker file for a new table to select shuffle-aligned buckets. Tables without it keep ``BY_STORE``.
    """
    if not folder.table_names() and not folder.contains(_SHUFFLE_BUCKETS):
        folder.write_file(_SHUFFLE_BUCKETS, b"")
    return (
        Partitioning.like_shuffle("store_id")
        if folder.contains(_SHUFFLE_BUCKETS)
        else BY_STORE
    )


def _exclude_matching_rows(
    df: DataFrame, other_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Anti-join ``df`` against ``other_df`` on the series key and ``columns``.

    ``columns`` are compared with a single-value ``between``, since an equality would make them join keys and trigger
    another shuffle. The number of rows per series is bounded by the number of weeks.
    """
    renamed_df = other_df.select(
        *(col(name).alias(f"_other_{name}") for name in (*SERIES_KEY, *columns))
    )
    key_conditions = [col(name) == col(f"_other_{name}") for name in SERIES_KEY]
    value_conditions = [
        col(name).between(col(f"_other_{name}"), col(f"_other_{name}"))
        for name in columns
    ]
    return df.join(renamed_df, [*key_conditions, *value_conditions], "left_anti")
