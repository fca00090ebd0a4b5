"""Tests for gradient boosting on binned blocks, which replaces MLlib for large datasets."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import expr

from shelfcast.learning import binned, blocks, model
from shelfcast.learning.binned import BinnedExamples
from shelfcast.learning.boosting import Ensemble, BoostingDataset, ValidatedFit
from shelfcast.learning.model import DemandModel
from shelfcast.learning.search import HyperparameterSearch, best_trial
from shelfcast.operators.sampling import get_train_test
from shelfcast.settings import DEFAULTS, EQUAL_ROUNDS, SearchBudget, TreeSettings
from tests.inputs import make_synthetic_features

FEATURES = ["a", "b", "level"]
NUM_ROWS = 3000
TREE_SETTINGS = TreeSettings(
    learning_rate=0.2, num_leaves=8, min_child_samples=150, min_split_gain=0.02
)


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = (
        "pmod(xxhash64(id, 1), 30) / 1D AS a",
        "pmod(xxhash64(id, 2), 20) / 1D AS b",
        "0.3D + id % 7 AS level",
    )
    features_df = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        *feature_exprs, "xxhash64(id) AS draw"
    )
    return features_df.withColumn(
        "leftover", expr("a / 30 - if(b > 12, 0.9, 0.3) + pmod(draw, 1000) / 3001")
    )


@pytest.fixture
def many_rows(monkeypatch):
    monkeypatch.setattr(model, "MOST_MLLIB_ROWS", 100)
    with patch.object(
        GBTRegressor, "fit", side_effect=AssertionError("MLlib was given too many rows")
    ):
        yield


def test_trees_match_mllib_without_subsampling(spark, rows):
    # BoostingDataset adds a balancing row for MLlib, so add an equivalent row to the binned input.
    balanced_df = rows.union(spark.sql("SELECT 0D, 0D, 1e-300, 0L, -1e6"))
    with BoostingDataset.of(rows, FEATURES, 1) as mllib_data, BinnedExamples(
        balanced_df, FEATURES, NUM_ROWS, NUM_ROWS
    ) as binned_data:
        expected, actual = (
            Ensemble(TREE_SETTINGS, 42).grow(dataset, 4)
            for dataset in (mllib_data, binned_data)
        )
        assert actual.errors(binned_data) == pytest.approx(
            expected.errors(mllib_data), rel=1e-9
        )
        assert actual.errors(mllib_data) == pytest.approx(
            expected.errors(mllib_data), rel=1e-9
        )
        assert [tree.numNodes for tree in actual.model.trees] == [
            tree.numNodes for tree in expected.model.trees
        ]


def test_repartitioning_and_incremental_training_give_same_errors_without_leaking_cached_rdds(
    spark, rows, monkeypatch
):
    settings = replace(TREE_SETTINGS, num_leaves=4, feature_fraction=0.6)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    incremental_fit = ValidatedFit(Ensemble(settings, 42))
    with BinnedExamples(rows, FEATURES, NUM_ROWS, NUM_ROWS) as binned_data:
        incremental_fit.boost(
            binned_data, binned_data, lambda errors: min(3, 5 - len(errors))
        )
    for name, value in {
        "_LEAST_ROWS_PER_TASK": 1,
        "_CACHE_EVERY": 1,
        "_CHECKPOINT_EVERY": 4,
    }.items():
        monkeypatch.setattr(binned, name, value)
    with BinnedExamples(rows.repartition(5), FEATURES, NUM_ROWS, 1000) as binned_data:
        assert Ensemble(settings, 42).grow(binned_data, 5).errors(binned_data) == list(
            incremental_fit.errors
        )
    assert set(get_cached_rdds()) <= initial_rdd_ids


@pytest.mark.parametrize("level", [1.0, 2.0**50])
def test_histogram_row_counts_are_exact_regardless_of_weight(level):
    block = (
        np.array([[0, 0, 3]], dtype=np.uint8),
        np.array([level, level, 2.0]),
        np.array([0.0, 1.0, -1.0]),
    )
    (root_histogram,) = blocks.histograms(block, [], [], [0], weight_step=1)
    assert root_histogram[:, 0, [0, 3]].tolist() == [
        [2, 1],
        [2 * level, 2],
        [2 * level, -2],
    ]


def test_best_trial_score_matches_saved_model_on_large_dataset(
    spark, many_rows, folder
):
    samples_df = make_synthetic_features(spark)
    budget = SearchBudget(2, EQUAL_ROUNDS, probe_rounds=1, patience=1, max_rounds=2)
    trials = HyperparameterSearch(
        samples_df, replace(DEFAULTS, search=budget), folder / "trials"
    ).run()
    assert sorted(trial.state for trial in trials) == ["complete", "pruned"]
    best, (train_df, validation_df) = best_trial(trials), get_train_test(samples_df)
    DemandModel.fit(train_df, best.settings, DEFAULTS.seed).save(folder / "model")
    assert DemandModel.load(folder / "model").evaluate(validation_df) == best.wmape
