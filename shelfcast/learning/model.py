"""The demand model: a single boosted ensemble that predicts weekly sales quantity for all store-product pairs."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expm1, greatest, lit, log1p, signum

from shelfcast.columns import CALENDAR_FEATURES, HISTORY_FEATURES, LAGS, WEEKLY_KEY
from shelfcast.functions.amounts import to_units
from shelfcast.functions.draws import random_bits
from shelfcast.functions.series import sum_columns
from shelfcast.learning.binned import BinnedExamples
from shelfcast.learning.boosting import (
    MOST_MLLIB_ROWS,
    AnyBoostingDataset,
    Ensemble,
    BoostingDataset,
    as_vector,
    with_correction,
)
from shelfcast.learning.effects import EFFECT_COLUMNS, TargetEncoder, random_fold
from shelfcast.learning.evaluator import WmapeEvaluator
from shelfcast.settings import TreeSettings
from shelfcast.sources.folders import Folder

log = logging.getLogger(__name__)

TARGET = "quantity_sum"

# Weight of the store and product prior in the baseline level, in weeks of the pair's own history.
_PRIOR_WEEKS = 1.5
_MIN_LEVEL = 0.25
# A fit has converged if its last tree reduced the training error by less than this fraction.
_CONVERGENCE_THRESHOLD = 0.002
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class Featurizer:
    """Converts feature table rows into model inputs.

    Attributes:
        encoder: Target encoder for stores, products and attributes, fitted on log demand.
        seed: Random seed for fold assignment and row order.
        volume_features: Features that scale with a series' volume. They are normalized by its level.
    """

    encoder: TargetEncoder
    seed: int
    volume_features: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        seed: int,
        extra_features: Sequence[str] = (),
        broadcast_bytes: float = math.inf,
    ) -> Featurizer:
        """Fit the encodings on ``train`` only. ``extra_features`` are additional volume features."""
        encoder = TargetEncoder.fit(
            train, log1p(TARGET), random_fold(WEEKLY_KEY, seed), broadcast_bytes
        )
        return cls(encoder, seed, (*HISTORY_FEATURES, *extra_features))

    @property
    def feature_order(self) -> list[str]:
        """The feature names, in feature vector order."""
        return [
            *EFFECT_COLUMNS,
            *CALENDAR_FEATURES,
            *(f"relative_{name}" for name in self.volume_features),
            "level",
        ]

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add the ``level`` and the ``features`` vector to target-encoded rows."""
        return encoded_df.withColumn("level", self._level).withColumn(
            "features", as_vector(self._inputs)
        )

    def training_examples(
        self, train: DataFrame, rows_per_task: int
    ) -> AnyBoostingDataset:
        """Build the training dataset from the materialized rows that the encoder was fitted on."""
        labelled_df = self._labelled(train, random_fold(WEEKLY_KEY, self.seed))
        row_count = train.count()
        if row_count > MOST_MLLIB_ROWS:
            return BinnedExamples(
                labelled_df, self.feature_order, row_count, rows_per_task
            )
        return BoostingDataset.of(
            labelled_df, self.feature_order, row_count // rows_per_task + 1
        )

    def validation_examples(
        self, validation_df: DataFrame, rows_per_task: int, train: AnyBoostingDataset
    ) -> AnyBoostingDataset:
        """Build a validation dataset compatible with ``train`` from materialized rows that the encoder has not seen."""
        labelled_df = self._labelled(validation_df, None)
        row_count = validation_df.count()
        if isinstance(train, BinnedExamples):
            return BinnedExamples(
                labelled_df,
                self.feature_order,
                row_count,
                rows_per_task,
                train.thresholds,
            )
        return BoostingDataset.of(
            labelled_df, self.feature_order, row_count // rows_per_task + 1
        )

    def _labelled(self, rows: DataFrame, fold: Column | None) -> DataFrame:
        residual = (col(TARGET) / col("level") - 1).alias("leftover")
        sort_key = random_bits(WEEKLY_KEY, self.seed, "order").alias("draw")
        encoded_df = self.encoder.transform(rows, fold).withColumn("level", self._level)
        return encoded_df.select(*self._inputs, sort_key, residual, TARGET)

    @cached_property
    def _inputs(self) -> list[Column | str]:
        relative_cols = {
            f"relative_{name}": col(name) / col("level")
            for name in self.volume_features
        }
        return [
            relative_cols[name].alias(name) if name in relative_cols else name
            for name in self.feature_order
        ]

    @cached_property
    def _level(self) -> Column:
        """The baseline demand: a weighted geometric mean of the lags and the store and product prior."""
        log_prior = (
            self.encoder.mean + col("store_id_effect") + col("product_id_effect")
        )
        observed_weeks = sum_columns(signum(lag) for lag in LAGS)
        mean_log = (
            sum_columns(log1p(lag) for lag in LAGS) + log_prior * _PRIOR_WEEKS
        ) / (observed_weeks + _PRIOR_WEEKS)
        return greatest(expm1(mean_log), lit(_MIN_LEVEL))


@dataclass(frozen=True)
class DemandModel:
    """Target encodings and boosted trees. Trained only on weeks with sales, so predictions are conditional on a sale."""

    featurizer: Featurizer
    trees: GBTRegressionModel | None
    settings: TreeSettings
    train_rows: int

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        settings: TreeSettings,
        seed: int,
        extra_features: Sequence[str] = (),
        broadcast_bytes: float = math.inf,
    ) -> DemandModel:
        """Fit on materialized feature rows. If ``train`` is empty, the model has no trees and predicts the baseline level.

        Encodings larger than ``broadcast_bytes`` are not broadcast. This does not affect predictions.
        """
        featurizer = Featurizer.fit(train, seed, extra_features, broadcast_bytes)
        ensemble = Ensemble(settings, seed)
        with featurizer.training_examples(train, settings.rows_per_task) as dataset:
            if dataset.count and settings.trees:
                ensemble = ensemble.grow(dataset, settings.trees)
                _warn_if_not_converged(ensemble.errors(dataset))
        return cls.of(featurizer, dataset, ensemble)

    @classmethod
    def of(
        cls, featurizer: Featurizer, dataset: AnyBoostingDataset, ensemble: Ensemble
    ) -> DemandModel:
        """Build a model from an ensemble trained on the ``dataset`` produced by ``featurizer``."""
        return cls(
            featurizer,
            ensemble.model,
            replace(ensemble.settings, trees=len(ensemble)),
            dataset.count,
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the target encodings, the only scoring step that needs joins. A pair's encodings are the same every week."""
        return self.featurizer.encoder.transform(rows)

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add the unrounded ``estimate`` and the whole-unit ``prediction`` to encoded rows, without a shuffle."""
        corrected_df = with_correction(self.featurizer.assemble(encoded_df), self.trees)
        quantity = estimate()
        scored_df = corrected_df.withColumns(
            {"estimate": quantity, "prediction": to_units(quantity)}
        )
        return scored_df.drop("level", "features", "correction")

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``estimate`` and ``prediction`` to feature rows, including rows with values unseen in training."""
        return self.score(self.encode(rows)).select(
            *rows.columns, "estimate", "prediction"
        )

    def evaluate(self, rows: DataFrame) -> float:
        """Return the WMAPE of the whole-unit predictions for feature rows."""
        return WmapeEvaluator(TARGET).evaluate(self.predict(rows))

    def save(self, folder: Folder) -> None:
        """Save the encodings, trees, feature order and settings. ``folder`` must not already hold a complete model."""
        if self.is_saved(folder):
            raise FileExistsError(f"{folder.path} already holds a model")
        self.featurizer.encoder.save(folder / "effects")
        if self.trees is not None:
            self.trees.write().overwrite().save((folder / "trees").path)
        metadata = {
            "settings": asdict(self.settings),
            "train_rows": self.train_rows,
            "seed": self.featurizer.seed,
            "volume_features": self.featurizer.volume_features,
            "feature_order": self.featurizer.feature_order,
        }
        folder.write_record(_METADATA_FILE, metadata)

    @staticmethod
    def is_saved(folder: Folder) -> bool:
        """Return whether ``folder`` contains a fully saved model."""
        return folder.contains(_METADATA_FILE)

    @classmethod
    def load(cls, folder: Folder) -> DemandModel:
        """Load a saved model. Its predictions are identical to the original's."""
        metadata = folder.read_record(_METADATA_FILE)
        if metadata is None:
            raise FileNotFoundError(f"{folder.path} holds no finished model")
        encoder = TargetEncoder.load(folder / "effects")
        featurizer = Featurizer(
            encoder, metadata["seed"], tuple(metadata["volume_features"])
        )
        if featurizer.feature_order != metadata["feature_order"]:
            raise ValueError(
                f"the model in {folder.path} was fitted on other features: {metadata['feature_order']}"
            )
        settings = TreeSettings(**metadata["settings"])
        trees = (
            GBTRegressionModel.load((folder / "trees").path) if settings.trees else None
        )
        return cls(featurizer, trees, settings, metadata["train_rows"])


def estimate() -> Column:
    """Return the estimated quantity, from the baseline ``level`` and the predicted relative ``correction``."""
    return col("level") * (1 + col("correction"))


def _warn_if_not_converged(errors: Sequence[float]) -> None:
    if len(errors) > 1 and errors[-1] < (1 - _CONVERGENCE_THRESHOLD) * errors[-2]:
        improvement_pct = 100 * (1 - errors[-1] / errors[-2])
        log.warning(
            "the last of %d trees still lowered the error by %.1f%%; more trees may help",
            len(errors),
            improvement_pct,
        )
