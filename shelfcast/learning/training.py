"""Checkpointed training pipeline that turns a feature table into a tuned, saved model."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from shelfcast.columns import MODEL_COLUMNS
from shelfcast.functions.amounts import wmape
from shelfcast.learning.model import TARGET, DemandModel
from shelfcast.learning.search import HyperparameterSearch, Trial, best_trial
from shelfcast.operators.ordering import exact_median
from shelfcast.operators.sampling import (
    sample_each_split,
    get_train_test,
    stratified_split,
)
from shelfcast.sales_data import SalesData
from shelfcast.settings import Settings
from shelfcast.sources.folders import Folder

log = logging.getLogger(__name__)


class Training:
    """Runs the split, sample, search and refit steps, reusing any results already saved in ``folder``.

    The folder must therefore not be reused with different ``features`` or ``settings``; see ``work_folder``.
    """

    def __init__(self, features: DataFrame, settings: Settings, folder: Folder) -> None:
        self._features = features
        self._settings = settings
        self._folder = folder

    @classmethod
    def of(cls, data: SalesData, output: Folder) -> Training:
        """Persist the features of ``data`` and return the training run shared by all jobs with this ``output``."""
        folder = data.work_folder(output)
        return cls(
            (folder / "features").table_once(
                lambda: data.features.select(*MODEL_COLUMNS)
            ),
            data.settings,
            folder,
        )

    @cached_property
    def split_rows(self) -> DataFrame:
        """The feature rows with a ``split`` column."""
        return stratified_split(
            self._features, self._settings.train_share, self._settings.seed
        )

    @cached_property
    def marked_rows(self) -> DataFrame:
        """The split rows with a ``sampled`` flag."""
        return sample_each_split(
            self.split_rows, self._settings.sample_share, self._settings.seed
        )

    def samples(self) -> DataFrame:
        """Return the sampled train and test rows, persisting them on the first call."""
        return (self._folder / "samples").table_once(
            lambda: self.marked_rows.filter("sampled").drop("sampled")
        )

    def trials(self, limit: int | None = None) -> list[Trial]:
        """Run the hyperparameter search until all trials, or the first ``limit``, have finished."""
        return HyperparameterSearch(
            self.samples(), self._settings, self._folder / "trials"
        ).run(limit)

    @cached_property
    def model(self) -> DemandModel:
        """The saved model, fitted on the full training set with the best trial's hyperparameters and tree count."""
        folder = self._folder / "model"
        if not DemandModel.is_saved(folder):
            best = best_trial(self.trials())
            if best is None:
                log.warning(
                    "no trial completed; falling back to %s",
                    self._settings.search.fallback,
                )
            tree_settings = (
                self._settings.search.fallback if best is None else best.settings
            )
            tree_settings = replace(
                tree_settings, rows_per_task=self._settings.trees.rows_per_task
            )
            train_df, _ = get_train_test(self.split_rows)
            DemandModel.fit(train_df, tree_settings, self._settings.seed).save(folder)
        return DemandModel.load(folder)

    def report(self) -> dict[str, Any]:
        """Return row counts, selected hyperparameters, and test WMAPE for the model and a training-median baseline."""
        train_df, test_df = get_train_test(self.split_rows)
        actual = col(TARGET)
        median = lit(exact_median(train_df, TARGET) or 0.0)
        scores_df = self.model.predict(test_df).agg(
            count("*").alias("test_rows"),
            wmape(actual, col("prediction")).alias("holdout_wmape"),
            wmape(actual, median).alias("median_wmape"),
        )
        trials = self.trials()
        return {
            "train_rows": self.model.train_rows,
            "trials": len(trials),
            "used_fallback": best_trial(trials) is None,
            "learning_rate": self.model.settings.learning_rate,
            "trees": self.model.settings.trees,
            **scores_df.first().asDict(),
        }
