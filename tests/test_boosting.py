"""Tests for incremental boosting, early stopping and hyperparameter search on synthetic data with a known signal."""

import math
import statistics
from dataclasses import replace
from functools import partial
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from shelfcast.learning.boosting import (
    Ensemble,
    BoostingDataset,
    ValidatedFit,
    rounds_until_stalled,
    with_correction,
)
from shelfcast.learning.evaluator import WmapeEvaluator
from shelfcast.learning.model import estimate
from shelfcast.learning.pruning import RunningMedian
from shelfcast.learning.search import (
    HyperparameterSearch,
    Trial,
    TuningData,
    best_trial,
    sample_trials,
)
from shelfcast.learning.training import Training
from shelfcast.settings import (
    DEFAULTS,
    EQUAL_PROGRESS,
    EQUAL_ROUNDS,
    EVERY_ROUND,
    SearchBudget,
    TreeSettings,
)
from shelfcast.sources.folders import Folder
from tests.inputs import create_df, make_synthetic_features

SMALL_TREES = TreeSettings(learning_rate=0.2, num_leaves=4)
SMALL_BUDGET = SearchBudget(
    trials=4, probe_progress=0, probe_rounds=1, patience=1, max_rounds=2
)
SMALL_SEARCH = replace(DEFAULTS, search=SMALL_BUDGET)


@pytest.fixture(scope="module")
def samples(spark):
    return make_synthetic_features(spark)


@pytest.fixture(scope="module")
def data(samples):
    with TuningData.prepare(samples, DEFAULTS) as tuning_data:
        yield tuning_data


@pytest.fixture(scope="module")
def ensemble(data):
    return Ensemble(SMALL_TREES, 42).grow(data.train, 8)


class StubEnsemble:
    """Ensemble stub that returns predefined validation errors."""

    def __init__(self, script, rounds=range(0)):
        self.script, self.rounds = script, rounds

    def __len__(self):
        return len(self.rounds)

    def __getitem__(self, round_slice):
        return StubEnsemble(self.script, self.rounds[round_slice])

    def grow(self, train, rounds):
        return StubEnsemble(self.script, range(len(self) + rounds))

    def errors(self, valid):
        return [self.script[index] for index in self.rounds]


def run_stubbed_search(folder, pruning, error_fn, limit=None):
    """Run a search with the default budget, generating validation curves from ``error_fn(settings, round_num)``."""

    def make_stub_ensemble(settings, seed):
        return StubEnsemble(
            [round(error_fn(settings, round_num), 4) for round_num in range(1, 1001)]
        )

    with patch("shelfcast.learning.search.Ensemble", make_stub_ensemble), patch.object(
        TuningData, "prepare"
    ) as mock_prepare:
        mock_prepare().__enter__().validation_wmape = lambda best: best.errors(None)[-1]
        return HyperparameterSearch(
            None, replace(DEFAULTS, search=SearchBudget(pruning=pruning)), folder
        ).run(limit)


def checkpoints(spark):
    return set(Folder(spark, spark.sparkContext.getCheckpointDir()).find("rdd-*"))


def test_trees_learn_median_despite_outliers(data, ensemble):
    scored_df = with_correction(data.valid.rows, ensemble.model).filter(
        "quantity_sum < 100"
    )
    assert WmapeEvaluator("quantity_sum", "level").evaluate(scored_df) > 0.25
    assert (
        WmapeEvaluator("quantity_sum").evaluate(
            scored_df.withColumn("prediction", estimate())
        )
        < 0.12
    )


def test_incremental_boosting_matches_single_fit_and_keeps_at_most_two_checkpoints(
    spark, data, ensemble
):
    initial_checkpoints = checkpoints(spark)
    checkpoint_counts = []

    def get_next_round_count(errors):
        checkpoint_counts.append(len(checkpoints(spark) - initial_checkpoints))
        return min(2, 8 - len(errors))

    incremental_fit = ValidatedFit(Ensemble(SMALL_TREES, 42))
    with patch.object(
        type(data.train.rows),
        "repartition",
        side_effect=AssertionError("rows were shuffled"),
    ):
        incremental_fit.boost(data.train, data.valid, get_next_round_count)
    assert incremental_fit.errors == pytest.approx(
        ensemble.errors(data.valid), rel=1e-6
    )
    assert incremental_fit.ensemble.errors(data.valid) == pytest.approx(
        incremental_fit.errors, rel=1e-6
    )
    assert checkpoint_counts == [0, 0, 2, 2, 2]
    assert checkpoints(spark) == initial_checkpoints


def test_grow_rejects_initial_tree_with_nonzero_prediction(data):
    unbalanced_df = data.train.for_learner().withColumn("label", F.abs("label"))
    with patch.object(
        BoostingDataset, "for_learner", return_value=unbalanced_df
    ), pytest.raises(RuntimeError, match="opening"):
        Ensemble(SMALL_TREES, 42).grow(data.train, 1)


def test_split_requires_min_split_gain(data):
    (tree,) = (
        Ensemble(replace(SMALL_TREES, min_split_gain=1), 42)
        .grow(data.train, 1)
        .model.trees
    )
    assert tree.numNodes == 1


@pytest.mark.parametrize("rounds", [1, 8])
def test_validation_curve_is_mean_absolute_error_in_units(data, ensemble, rounds):
    scored_df = with_correction(data.valid.rows, ensemble[:rounds].model)
    mae = scored_df.agg(avg(F.abs(col("quantity_sum") - estimate()))).first()[0]
    assert ensemble.errors(data.valid)[rounds - 1] == pytest.approx(mae)


def test_trees_do_not_exceed_num_leaves(ensemble):
    assert (
        max(tree.numNodes for tree in ensemble.model.trees)
        == 2 * SMALL_TREES.num_leaves - 1
    )


@pytest.mark.parametrize(
    ("script", "best_round", "rounds_run"),
    [
        ([5, 6, 7, 8, 1, 1, 1, 1, 1, 1], 1, 4),
        ([5, 6, 7, 4, 4, 9, 9, 1, 1, 1], 4, 7),
        ([9, 8, 7, 6, 5, 4, 3, 2, 1, 0], 9, 9),
    ],
)
def test_boosting_stops_exactly_at_patience_or_max_rounds(
    script, best_round, rounds_run
):
    fit = ValidatedFit(StubEnsemble(script))
    fit.boost(
        MagicMock(),
        MagicMock(),
        partial(rounds_until_stalled, patience=3, max_rounds=9),
    )
    assert (len(fit.best), len(fit.ensemble)) == (best_round, rounds_run)


def test_evaluator_scores_whole_units_and_lower_is_better(spark):
    evaluator = WmapeEvaluator()
    df = create_df(
        spark, [(10, 8.4), (0, -3), (10, 10.5)], "label double, prediction double"
    )
    assert evaluator.evaluate(df) == pytest.approx(0.1)
    assert not evaluator.isLargerBetter()


def test_sampled_trials_are_deterministic_per_seed_and_within_search_space():
    candidates = sample_trials(200, 42)
    assert candidates == sample_trials(200, 42) != sample_trials(200, 43)
    for trial in candidates:
        assert 0.03 <= trial.learning_rate <= 0.12
        assert 20 <= trial.num_leaves <= 60
        assert 0.6 <= trial.feature_fraction <= 0.9
        assert 10 <= trial.min_child_samples <= 60
    assert {math.floor(math.log10(trial.min_split_gain)) for trial in candidates} == {
        -5,
        -4,
        -3,
        -2,
    }


def test_slow_converging_trial_wins_with_equal_progress_but_is_pruned_with_equal_rounds(
    folder,
):
    def compute_error(settings, round_num):
        return (
            1 + settings.learning_rate + math.exp(-settings.learning_rate * round_num)
        )

    progress_trials, rounds_trials = (
        run_stubbed_search(folder / rule, rule, compute_error)
        for rule in (EQUAL_PROGRESS, EQUAL_ROUNDS)
    )
    slowest_trial = min(progress_trials, key=lambda trial: trial.learning_rate)
    assert best_trial(progress_trials) == slowest_trial
    assert sum(trial.state == "complete" for trial in progress_trials) == 10
    assert rounds_trials[slowest_trial.trial].state == "pruned"


def test_partial_search_includes_completed_trials(folder):
    trials = run_stubbed_search(
        folder,
        EQUAL_PROGRESS,
        lambda settings, round_num: settings.learning_rate,
        limit=10,
    )
    assert [trial.trial for trial in trials] == list(range(10))
    assert {trial.state for trial in trials} == {"complete", "pruned"}


def test_trial_is_pruned_at_first_round_its_best_error_exceeds_median(folder):
    def compute_error(settings, round_num):
        return (
            settings.feature_fraction
            + math.exp(-settings.learning_rate * round_num)
            + 0.02 * math.sin(round_num)
        )

    run_stubbed_search(folder / "resumed", EVERY_ROUND, compute_error, limit=8)
    trials = run_stubbed_search(folder / "resumed", EVERY_ROUND, compute_error)
    assert trials == run_stubbed_search(folder / "unbroken", EVERY_ROUND, compute_error)
    assert any(trial.state == "pruned" and len(trial.curve) > 1 for trial in trials)
    for trial in trials:
        prior_curves = [
            other.curve for other in trials[: trial.trial] if other.state == "complete"
        ]
        errors_by_round = [
            [curve[i] for curve in prior_curves if len(curve) > i]
            for i in range(len(trial.curve))
        ]
        rounds_above_median = [
            i + 1
            for i, errors in enumerate(errors_by_round)
            if len(prior_curves) >= 5
            and errors
            and min(trial.curve[: i + 1]) > statistics.median(errors)
        ]
        assert rounds_above_median == (
            [len(trial.curve)] if trial.state == "pruned" else []
        )


def test_running_median_requires_five_trials_and_averages_middle_two_values():
    curves = [[5, 4, 3], [6, 1], [7], [8], [9]]
    assert RunningMedian.of(curves[:4]).at(1) is None
    assert [RunningMedian.of(curves).at(round_num) for round_num in (1, 2, 3, 4)] == [
        7,
        2.5,
        3,
        None,
    ]


def test_best_trial_ignores_incomplete_trials_and_picks_earliest_on_tie():
    outcomes = [
        ("pruned", None),
        ("complete", 0.5),
        ("complete", 0.4),
        ("complete", 0.4),
    ]
    trials = [
        Trial(i, 0.1, 31, 0.8, 20, 0.01, state, wmape=score)
        for i, (state, score) in enumerate(outcomes)
    ]
    assert best_trial(trials) == trials[2]
    assert best_trial(trials[:1]) is None


def test_resumed_search_matches_uninterrupted_search_and_skips_finished_trials(
    spark, samples, folder
):
    initial_checkpoints = checkpoints(spark)
    expected_trials = HyperparameterSearch(
        samples, SMALL_SEARCH, folder / "unbroken"
    ).run()
    assert checkpoints(spark) == initial_checkpoints
    assert sorted(trial.state for trial in expected_trials) == [
        "complete",
        "complete",
        "pruned",
        "pruned",
    ]
    assert (
        len(
            HyperparameterSearch(samples, SMALL_SEARCH, folder / "resumed").run(limit=3)
        )
        == 3
    )
    assert (
        HyperparameterSearch(samples, SMALL_SEARCH, folder / "resumed").run()
        == expected_trials
    )
    with patch.object(Ensemble, "grow") as mock_grow:
        assert (
            HyperparameterSearch(samples, SMALL_SEARCH, folder / "resumed").run()
            == expected_trials
        )
    mock_grow.assert_not_called()


def test_search_records_failed_trial_and_continues(samples, folder):
    failing_settings = sample_trials(1, 42)[0].settings
    original_grow = Ensemble.grow

    def grow_or_fail(ensemble, *args):
        if ensemble.settings == failing_settings:
            raise MemoryError("made up for the test")
        return original_grow(ensemble, *args)

    with patch.object(Ensemble, "grow", grow_or_fail):
        failed, *other_trials = HyperparameterSearch(
            samples, SMALL_SEARCH, folder
        ).run()
    assert (failed.state, failed.error, failed.wmape) == (
        "failed",
        "MemoryError: made up for the test",
        None,
    )
    assert sorted(trial.state for trial in other_trials) == [
        "complete",
        "complete",
        "pruned",
    ]


def test_job_cancellation_is_not_recorded_as_trial_failure(samples, folder):
    cancellation_error = RuntimeError("[SPARK_JOB_CANCELLED] made up for the test")
    with patch.object(Ensemble, "grow", side_effect=cancellation_error), pytest.raises(
        RuntimeError
    ):
        HyperparameterSearch(samples, SMALL_SEARCH, folder).run()
    assert folder.find("*.json") == []


def test_training_falls_back_when_no_trial_completes(samples, folder):
    assert DEFAULTS.search.fallback.trees == 500
    settings = replace(
        DEFAULTS,
        sample_share=0,
        search=replace(SMALL_BUDGET, fallback=replace(SMALL_TREES, trees=4)),
    )
    report = Training(samples.drop("split"), settings, folder).report()
    assert (
        report["used_fallback"],
        report["trials"],
        report["trees"],
        report["learning_rate"],
    ) == (True, 4, 4, 0.2)
    assert report["holdout_wmape"] < report["median_wmape"]
