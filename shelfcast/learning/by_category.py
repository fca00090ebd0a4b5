"""Per-category demand models, with a global fallback model for categories with too few rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from shelfcast.concurrency import map_concurrently, run_concurrently
from shelfcast.learning.model import DemandModel
from shelfcast.operators.unions import union_by_name
from shelfcast.settings import TreeSettings
from shelfcast.sources.folders import Folder
from shelfcast.sources.scratch import scratch_folder

MIN_TRAINING_ROWS = 1000
# Each category has its own encoding for every store. Broadcasting them would route all of them through the driver.
OWN_BROADCAST_BYTES = 4 * 1024 * 1024
_INDEX_FILE = "categories.json"
# Partition by hash because categories are free text and unsuitable as directory names.
_PARTITION_COLUMN = "category_hash"


def materialize_by_category(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` partitioned by category hash so that ``filter_by_category`` can prune partitions."""
    keyed_df = rows.withColumn(_PARTITION_COLUMN, xxhash64("category")).hint(
        "rebalance", _PARTITION_COLUMN
    )
    return scratch_folder(rows.sparkSession, "categories").write_table(
        keyed_df, [_PARTITION_COLUMN]
    )


def filter_by_category(rows: DataFrame, category: str) -> DataFrame:
    """Return the rows of one category, using partition pruning where available."""
    category_df = rows.filter(col("category") == category)
    return (
        category_df.filter(col(_PARTITION_COLUMN) == xxhash64(lit(category)))
        if _PARTITION_COLUMN in rows.columns
        else category_df
    )


@dataclass(frozen=True)
class CategoryModels:
    """Per-category models (``own``) and a ``fallback`` model for all other categories."""

    fallback: DemandModel
    own: Mapping[str, DemandModel]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        settings: TreeSettings,
        seed: int,
        least_rows: int = MIN_TRAINING_ROWS,
    ) -> CategoryModels:
        """Fit the fallback and a model for each category with at least ``least_rows`` rows in the materialized ``train``.

        Each fit is distributed, so a category may be of any size. The product register bounds the number of categories.
        """
        eligible_df = (
            train.groupBy("category").count().filter(col("count") >= least_rows)
        )
        categories = sorted(row.category for row in eligible_df.collect())
        fit_model = partial(DemandModel.fit, settings=settings, seed=seed)
        category_fits = (
            partial(
                fit_model,
                filter_by_category(train, name),
                broadcast_bytes=OWN_BROADCAST_BYTES,
            )
            for name in categories
        )
        fallback, *category_models = run_concurrently(
            train.sparkSession, partial(fit_model, train), *category_fits
        )
        return cls(fallback, dict(zip(categories, category_models, strict=True)))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Score the materialized feature ``rows`` with their category's model, or the fallback if it has none."""
        scored_dfs = [
            model.predict(filter_by_category(rows, name))
            for name, model in self.own.items()
        ]
        return union_by_name(
            [
                *scored_dfs,
                self.fallback.predict(rows.filter(~col("category").isin(*self.own))),
            ]
        )

    def save(self, folder: Folder) -> None:
        """Save all models. Categories are free text, so folders are numbered and an index file lists the names."""
        models = [self.fallback, *self.own.values()]
        map_concurrently(
            folder.spark, lambda i: models[i].save(folder / str(i)), range(len(models))
        )
        folder.write_record(_INDEX_FILE, list(self.own))

    @classmethod
    def load(cls, folder: Folder) -> CategoryModels:
        """Load the models written by ``save``."""
        categories = folder.read_record(_INDEX_FILE)
        if categories is None:
            raise FileNotFoundError(f"{folder.path} holds no finished set of models")
        fallback, *category_models = (
            DemandModel.load(folder / str(i)) for i in range(len(categories) + 1)
        )
        return cls(fallback, dict(zip(categories, category_models, strict=True)))
