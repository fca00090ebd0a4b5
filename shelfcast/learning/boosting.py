"""Incremental gradient boosting on absolute error with MLlib's ``GBTRegressor``, with early stopping.

Under absolute loss MLlib moves a prediction by at most the learning rate per tree, which suits neither a series that
sells one unit a week nor one that sells a thousand. The trees therefore predict a relative ``correction`` to a baseline
``level`` of demand, and each row is weighted by its level. The loss is still the absolute error in units of quantity,
while the step size scales with each series.

MLlib supports neither warm starts nor early stopping with patience, so the ensemble grows in stages, each fitted to the
residuals of the previous ones. The rows are partitioned once and store their residual in the ``leftover`` column, so a
stage needs no shuffle and only scores the trees of the preceding stage.

MLlib starts every fit with a least-squares tree at full weight, which would corrupt the existing ensemble. As a
workaround, that tree is forced to predict 0 and then dropped: the labels are scaled down until it finds no useful
split, and one balancing row with near-zero weight brings their mean to 0. Later trees see only the signs of the
residuals, so neither adjustment affects them.

MLlib is used for up to ``MOST_MLLIB_ROWS`` rows, where it is fast. Larger datasets are fitted with ``BinnedExamples``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, ceil, col, count, greatest, lit, when

from shelfcast.learning.binned import (
    WEIGHT_STEP,
    BinnedExamples,
    BinnedTree,
    to_mllib_trees,
)
from shelfcast.learning.blocks import BoostingStep
from shelfcast.settings import TreeSettings
from shelfcast.sources.scratch import Checkpoint

MOST_MLLIB_ROWS = 500_000

_LABEL_SCALE = 2.0**-100
# Largest correction from the initial tree that is still treated as 0.
_INITIAL_TOLERANCE = 1e-6


class BoostingDataset(Checkpoint):
    """Checkpointed training or validation rows with ``features``, ``level`` and ``leftover`` (residual) columns.

    The single row with a level of 0 is the synthetic balancing row, which ``rows`` excludes.
    """

    def __init__(self, rows: DataFrame) -> None:
        super().__init__(rows)
        self.rows = self.stored.filter(col("level") > 0)
        weighted_residual = _quantized_weight() * col("leftover")
        aggs = (
            count("*"),
            avg("level"),
            F.sum(weighted_residual),
            F.sum(F.abs(weighted_residual)) / F.sum(_quantized_weight()),
        )
        self.count, self.mean_level, self._weighted_sum, self.mean_leftover = (
            self.rows.agg(*aggs).first()
        )

    @classmethod
    def of(
        cls, rows: DataFrame, feature_cols: Sequence[str], num_partitions: int
    ) -> BoostingDataset:
        """Build a dataset from ``rows`` with ``num_partitions`` partitions.

        ``rows`` needs a ``level``, the target correction as ``leftover``, and a random sort key ``draw``. MLlib samples
        per partition to compute its bins, so a fixed row order is required for reproducible models.
        """
        zero_cols = (
            lit(0.0).alias(name)
            for name in dict.fromkeys([*feature_cols, "level", "leftover"])
        )
        balancing_df = rows.sparkSession.range(1, numPartitions=1).select(*zero_cols)
        partitioned_df = rows.unionByName(
            balancing_df, allowMissingColumns=True
        ).repartition(num_partitions, "draw")
        assembled_df = partitioned_df.sortWithinPartitions("draw").withColumn(
            "features", as_vector(feature_cols)
        )
        return cls(
            assembled_df.drop(
                "draw", *(name for name in feature_cols if name != "level")
            )
        )

    def after(self, trees: Ensemble) -> BoostingDataset:
        """Return a new dataset with the residuals that remain after applying ``trees``, without a shuffle."""
        scored_df = with_correction(self.stored, trees.model)
        return BoostingDataset(
            scored_df.withColumn("leftover", col("leftover") - col("correction")).drop(
                "correction"
            )
        )

    def for_learner(self) -> DataFrame:
        """Return the ``features``, ``weight`` and scaled ``label`` columns to pass to MLlib."""
        label = when(col("level") > 0, col("leftover")).otherwise(
            -self._weighted_sum / WEIGHT_STEP
        )
        return self.stored.select(
            "features",
            _quantized_weight().alias("weight"),
            (label * _LABEL_SCALE).alias("label"),
        )


AnyBoostingDataset = BoostingDataset | BinnedExamples


class Ensemble:
    """The trees fitted so far, each weighted by the learning rate."""

    def __init__(
        self,
        settings: TreeSettings,
        seed: int,
        trees: Sequence[JavaObject | BinnedTree] = (),
    ) -> None:
        self.settings = settings
        self._seed = seed
        self._trees = tuple(trees)

    def __len__(self) -> int:
        return len(self._trees)

    def __getitem__(self, rounds: slice) -> Ensemble:
        return Ensemble(self.settings, self._seed, self._trees[rounds])

    @cached_property
    def model(self) -> GBTRegressionModel | None:
        """All trees as a single MLlib model, or None if the ensemble is empty."""
        trees = self._trees
        if trees and isinstance(trees[0], BinnedTree):
            trees = to_mllib_trees(trees)
        return _MergedEnsemble.of(trees, self.settings.learning_rate) if trees else None

    @cached_property
    def steps(self) -> list[BoostingStep]:
        """The trees fitted on ``BinnedExamples``, as boosting steps that its tasks can apply."""
        return [tree.step(self.settings.learning_rate) for tree in self._trees]

    def grow(self, residuals: AnyBoostingDataset, num_rounds: int) -> Ensemble:
        """Return a new ensemble with ``num_rounds`` more trees, fitted to the current residuals.

        The maximum depth is that of the largest complete tree within the leaf limit.
        """
        if residuals.count == 0:
            raise ValueError("there are no rows to train on")
        if isinstance(residuals, BinnedExamples):
            seeds = range(self._seed + len(self), self._seed + len(self) + num_rounds)
            return Ensemble(
                self.settings,
                self._seed,
                (*self._trees, *residuals.fit(self.settings, seeds)),
            )
        regressor = GBTRegressor(
            lossType="absolute",
            weightCol="weight",
            maxIter=1 + num_rounds,
            stepSize=self.settings.learning_rate * _LABEL_SCALE,
            maxDepth=int(math.log2(self.settings.num_leaves)),
            featureSubsetStrategy=str(float(self.settings.feature_fraction)),
            minInstancesPerNode=self.settings.min_child_samples,
            minInfoGain=self.settings.min_split_gain,
            seed=self._seed + len(self),
        )
        initial_tree, *new_trees = regressor.fit(
            residuals.for_learner()
        )._java_obj.trees()
        initial_correction = abs(initial_tree.rootNode().prediction()) / _LABEL_SCALE
        if initial_tree.numNodes() > 1 or initial_correction > _INITIAL_TOLERANCE * max(
            1, residuals.mean_leftover
        ):
            raise RuntimeError(
                "MLlib's opening tree does not predict 0, so dropping it would spoil the fit"
            )
        return Ensemble(self.settings, self._seed, (*self._trees, *new_trees))

    def errors(self, dataset: AnyBoostingDataset) -> list[float]:
        """Compute the mean absolute error in units of quantity after each tree, in one pass over ``dataset``.

        Results are rounded because the last digits depend on task completion order.
        """
        if dataset.count == 0:
            raise ValueError("there are no rows to measure an error on")
        if isinstance(dataset, BinnedExamples):
            errors = dataset.errors(self)
        else:
            labelled_df = dataset.rows.withColumnRenamed("leftover", "label")
            errors = (
                error * dataset.mean_level
                for error in self.model.evaluateEachIteration(labelled_df, "absolute")
            )
        return [float(f"{error:.10g}") for error in errors]

    def corrected(self, dataset: AnyBoostingDataset) -> DataFrame:
        """Return the rows of ``dataset`` with the predicted ``correction``."""
        if isinstance(dataset, BinnedExamples):
            return dataset.with_correction(self)
        return with_correction(dataset.rows, self.model)


@dataclass
class ValidatedFit:
    """An ensemble and its validation error after each round. A failed boosting stage leaves both unchanged."""

    ensemble: Ensemble
    errors: tuple[float, ...] = ()

    @property
    def best(self) -> Ensemble:
        """The ensemble truncated to its best round."""
        return self.ensemble[: best_round(self.errors)]

    def boost(
        self,
        train: AnyBoostingDataset,
        valid: AnyBoostingDataset,
        get_num_rounds: Callable[[Sequence[float]], int],
    ) -> None:
        """Fit stages while ``get_num_rounds``, given the validation errors so far, returns a positive number.

        ``train`` and ``valid`` must have no trees applied. Each pair of residual datasets is released as soon as the
        next one exists, and all are released when the call ends.
        """
        num_applied = 0
        with ExitStack() as stack:
            while (num_rounds := get_num_rounds(self.errors)) > 0:
                if pending_trees := self.ensemble[num_applied:]:
                    with stack.pop_all():
                        train, valid = (
                            stack.enter_context(dataset.after(pending_trees))
                            for dataset in (train, valid)
                        )
                num_applied, extended = len(self.ensemble), self.ensemble.grow(
                    train, num_rounds
                )
                self.ensemble, self.errors = extended, (
                    *self.errors,
                    *extended[num_applied:].errors(valid),
                )


def best_round(errors: Sequence[float]) -> int:
    """Return the earliest round (1-based) with the lowest error, or 0 if ``errors`` is empty."""
    return errors.index(min(errors)) + 1 if errors else 0


def rounds_until_stalled(
    errors: Sequence[float], patience: int, max_rounds: int
) -> int:
    """Return how many more rounds must run before ``patience`` or ``max_rounds`` can stop training, so none is wasted."""
    return min(max(best_round(errors), 1) + patience, max_rounds) - len(errors)


def as_vector(columns: Sequence[Column | str]) -> Column:
    """Assemble numeric columns into an MLlib vector, at a lower cost per row than ``VectorAssembler``."""
    return array_to_vector(array(*columns))


def with_correction(rows: DataFrame, trees: GBTRegressionModel | None) -> DataFrame:
    """Add the ``correction`` that ``trees`` predict from ``features``, or 0 if there are no trees."""
    return (
        rows.withColumn("correction", lit(0.0))
        if trees is None
        else trees.transform(rows)
    )


def _quantized_weight() -> Column:
    """Round weights up to multiples of ``WEIGHT_STEP`` so that sums are exact regardless of task completion order."""
    return greatest(ceil(col("level") / WEIGHT_STEP), lit(1)) * WEIGHT_STEP


class _MergedEnsemble(GBTRegressionModel):
    """An MLlib model that combines the trees of several fits."""

    @classmethod
    def of(cls, trees: Sequence[JavaObject], weight: float) -> _MergedEnsemble:
        """Call the model's public JVM constructor, which PySpark does not wrap."""
        gateway = SparkSession.active().sparkContext._gateway
        regression = gateway.jvm.org.apache.spark.ml.regression
        java_trees = gateway.new_array(
            regression.DecisionTreeRegressionModel, len(trees)
        )
        java_weights = gateway.new_array(gateway.jvm.double, len(trees))
        for i, tree in enumerate(trees):
            java_trees[i], java_weights[i] = tree, float(weight)
        java_model = regression.GBTRegressionModel(
            "demand_trees", java_trees, java_weights
        )
        return cls(
            java_model.setPredictionCol("correction").set(
                java_model.weightCol(), "level"
            )
        )

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        """The individual trees. A plain property keeps PySpark from wrapping them all whenever a model is created."""
        return super().trees
