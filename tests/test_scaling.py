"""Tests for the optimizations that limit runtime, memory and disk usage as input size grows."""

import threading
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.ml.regression import GBTRegressor

from shelfcast import concurrency, sales_data
from shelfcast.cli import get_available_jobs
from shelfcast.incremental.tables import KeyedTable
from shelfcast.learning import by_category, model
from shelfcast.learning.model import DemandModel
from shelfcast.learning.search import HyperparameterSearch
from shelfcast.learning.training import Training
from shelfcast.settings import DEFAULTS, EVERY_ROUND, SearchBudget, TreeSettings
from shelfcast.sources.folders import Folder
from tests.comparison import assert_same_rows
from tests.failures import Interrupted
from tests.inputs import create_df, make_synthetic_features

BUDGET = SearchBudget(
    trials=2, probe_progress=0, probe_rounds=1, patience=1, max_rounds=2
)


@pytest.fixture(scope="module")
def samples(spark):
    return make_synthetic_features(spark)


@pytest.fixture
def many_rows(monkeypatch):
    monkeypatch.setattr(model, "MOST_MLLIB_ROWS", 0)
    with patch.object(
        GBTRegressor, "fit", side_effect=AssertionError("MLlib was given too many rows")
    ):
        yield


def test_search_on_large_input_prunes_worse_half_of_trials(samples, many_rows, folder):
    trials = HyperparameterSearch(
        samples, replace(DEFAULTS, search=BUDGET), folder
    ).run()
    assert [
        trial.state for trial in sorted(trials, key=lambda trial: trial.probe_mae)
    ] == ["complete", "pruned"]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def eleven_tasks(spark, input_dirs, monkeypatch):
    """Return an input directory, lowering the bytes-per-task target so that it requires eleven tasks."""
    size_bytes = sales_data.SalesData(spark, input_dirs["awkward"]).tables.size(
        sales_data.schemas.TRANSACTIONS
    )
    monkeypatch.setattr(sales_data, "TRANSACTION_BYTES_PER_TASK", size_bytes // 10)
    return input_dirs["awkward"]


@pytest.fixture
def written_plans():
    plans = []
    original_write_table = Folder.write_table

    def capture_plan_and_write(target, df, *partition_by):
        plans.append(get_executed_plan(df))
        return original_write_table(target, df, *partition_by)

    with patch.object(Folder, "write_table", capture_plan_and_write):
        yield plans


def test_forecast_job_scales_sort_partitions_with_input_size(
    spark, eleven_tasks, written_plans
):
    with patch(
        "shelfcast.plans.forecast_job.Training", side_effect=Interrupted
    ), pytest.raises(Interrupted):
        get_available_jobs()["demand_forecast_job"](spark, eleven_tasks)
    assert ", 11), REPARTITION_BY_NUM" in written_plans[-1]


def test_resumed_search_on_large_input_matches_uninterrupted_search(
    samples, many_rows, folder
):
    settings = replace(DEFAULTS, search=BUDGET)
    HyperparameterSearch(samples, settings, folder / "resumed").run(limit=1)
    resumed_trials = HyperparameterSearch(samples, settings, folder / "resumed").run()
    assert (
        resumed_trials
        == HyperparameterSearch(samples, settings, folder / "unbroken").run()
    )
    assert {trial.state for trial in resumed_trials} == {"complete", "pruned"}


def test_model_refitted_on_large_input_beats_median_baseline(
    samples, many_rows, folder
):
    budget = replace(
        BUDGET,
        trials=0,
        fallback=TreeSettings(learning_rate=0.2, num_leaves=4, trees=3),
    )
    report = Training(
        samples.drop("split"), replace(DEFAULTS, search=budget), folder
    ).report()
    assert report["trees"] == 3
    assert report["holdout_wmape"] < report["median_wmape"]


def test_trials_on_large_input_record_loss_for_every_round(samples, many_rows, folder):
    trials = HyperparameterSearch(
        samples, replace(DEFAULTS, search=replace(BUDGET, pruning=EVERY_ROUND)), folder
    ).run()
    assert [(trial.state, len(trial.curve)) for trial in trials] == [
        ("complete", 2)
    ] * 2


def count_large_fits_and_threads(spark, input_dir, job_name):
    thread_ids = []

    def fake_fit(*args, **kwargs):
        thread_ids.append(threading.get_ident())
        threading.Event().wait(0.3)
        raise Interrupted

    with patch.object(concurrency, "MOST_ROWS_AT_ONCE", 1), patch.object(
        DemandModel, "fit", fake_fit
    ):
        pytest.raises(Interrupted, get_available_jobs()[job_name], spark, input_dir)
    return len(thread_ids), len(set(thread_ids))


def test_backtest_runs_large_fits_sequentially(spark, input_dirs):
    assert count_large_fits_and_threads(
        spark, input_dirs["awkward"], "model_backtest"
    ) == (3, 1)


def test_model_refresh_runs_large_fits_sequentially(spark, input_dirs):
    assert count_large_fits_and_threads(
        spark, input_dirs["awkward"], "model_refresh"
    ) == (2, 1)


def test_weekly_rows_are_shuffled_before_exploding_by_forecast_origin(
    spark, input_dirs, written_plans
):
    with patch(
        "shelfcast.plans.model_forecasts.run_concurrently", side_effect=Interrupted
    ), pytest.raises(Interrupted):
        get_available_jobs()["sale_chance_forecast"](spark, input_dirs["awkward"])
    plan_after_explode, _ = written_plans[-1].split("Generate explode")
    assert "Exchange" not in plan_after_explode


def test_ablation_runs_large_fits_sequentially(spark, input_dirs):
    assert count_large_fits_and_threads(
        spark, input_dirs["awkward"], "leakage_ablation"
    ) == (2, 1)


def test_reading_upserted_table_reuses_caller_shuffle(spark, folder):
    def make_df(*rows):
        return create_df(spark, list(rows), "shop int, week int, units int")

    table = KeyedTable.starting_with(
        make_df((1, 1, 5), (1, 2, 6), (2, 1, 7)), folder, ["shop", "week"]
    )
    table.upsert("first", make_df((1, 2, 8), (3, 1, 9)), deletions=make_df((2, 1, 7)))
    table.upsert("second", make_df((3, 1, 10)))
    current_df = table.read_arranged(
        lambda versions_df: versions_df.repartition("shop")
    )
    assert get_executed_plan(current_df).count("Exchange") == 1
    assert_same_rows(current_df, make_df((1, 1, 5), (1, 2, 8), (3, 1, 10)))


def assert_fitted_on_blocks(spark, input_dir, job_name):
    with patch.object(model, "BinnedExamples", side_effect=Interrupted), pytest.raises(
        Interrupted
    ):
        get_available_jobs()[job_name](spark, input_dir)


def test_model_vs_baseline_fits_on_blocks(spark, input_dirs, many_rows):
    assert_fitted_on_blocks(spark, input_dirs["awkward"], "model_vs_baseline")


def test_large_category_effects_use_shuffled_hash_join_with_same_results(
    samples, monkeypatch
):
    monkeypatch.setattr(by_category, "OWN_BROADCAST_BYTES", 3000)
    common_df = samples.filter("category = 'common'")
    models = by_category.CategoryModels.fit(common_df, TreeSettings(trees=0), 42)
    category_predictions_df = models.own["common"].predict(common_df)
    fallback_predictions_df = models.fallback.predict(common_df)
    assert "ShuffledHashJoin [store_id" in get_executed_plan(category_predictions_df)
    assert_same_rows(category_predictions_df, fallback_predictions_df)


def test_stream_model_scoring_fits_on_blocks(spark, input_dirs, many_rows):
    assert_fitted_on_blocks(spark, input_dirs["awkward"], "stream_model_scoring")


def test_feature_refresh_adds_no_shuffles_for_writes_or_comparisons(
    spark, input_dirs, written_plans
):
    get_available_jobs()["feature_table_refresh"](spark, input_dirs["awkward"])
    assert not any("REBALANCE" in plan for plan in written_plans)
    shuffles = [
        line
        for line in written_plans[-1].splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert shuffles
    assert not any("week_start" in line for line in shuffles)


def test_forecast_from_saved_model_fits_on_blocks(spark, input_dirs, many_rows):
    assert_fitted_on_blocks(spark, input_dirs["awkward"], "forecast_from_saved_model")


def test_rollup_avoids_per_store_hash_aggregate_and_scales_partitions_with_input_size(
    spark, eleven_tasks
):
    plan_after_shuffle, _ = get_executed_plan(
        get_available_jobs()["forecast_rollup"](spark, eleven_tasks)
    ).split(", 11), REPARTITION")
    assert not any(
        "store_id" in line
        for line in plan_after_shuffle.splitlines()
        if "HashAggregate" in line
    )


def test_dense_weekly_features_scale_partitions_with_input_size(spark, eleven_tasks):
    assert (
        get_available_jobs()["dense_weekly_features"](
            spark, eleven_tasks
        ).rdd.getNumPartitions()
        == 44
    )


def test_holdout_predictions_job_fits_on_blocks(spark, input_dirs, many_rows):
    assert_fitted_on_blocks(spark, input_dirs["awkward"], "holdout_predictions")


def test_encoder_joins_on_hashes_or_ids_instead_of_raw_strings(samples):
    encoded_df = model.Featurizer.fit(samples, 42).encoder.transform(samples)
    join_keys = [
        line.split("Join [")[1]
        for line in get_executed_plan(encoded_df).splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert len(join_keys) == 9
    assert all(
        key.startswith(("xxhash64(", "store_id", "product_id")) for key in join_keys
    )


def capture_plans_before_fitting(spark, input_dir, job_name, plans):
    with patch.object(model.Featurizer, "fit", side_effect=Interrupted), pytest.raises(
        Interrupted
    ):
        get_available_jobs()[job_name](spark, input_dir)
    return "".join(plans)


def test_training_prunes_unused_aggregates(spark, input_dirs, written_plans):
    plans = capture_plans_before_fitting(
        spark, input_dirs["awkward"], "train_demand_model", written_plans
    )
    assert "sum(quantity" in plans
    assert "sum(net_value" not in plans


def test_model_and_baseline_share_one_window_pass(spark, input_dirs, written_plans):
    settings = replace(DEFAULTS, trees=TreeSettings(trees=0))
    scores_df = get_available_jobs()["model_vs_baseline"](
        spark, input_dirs["awkward"], settings=settings
    )
    assert (
        "".join([*written_plans, get_executed_plan(scores_df)]).count("Window [") == 1
    )


def test_stream_model_scoring_initializes_state_without_shuffle(
    spark, input_dirs, written_plans
):
    settings = replace(DEFAULTS, trees=TreeSettings(trees=0))
    with patch(
        "shelfcast.streaming.jobs.run_stream", side_effect=Interrupted
    ), pytest.raises(Interrupted):
        get_available_jobs()["stream_model_scoring"](
            spark, input_dirs["awkward"], settings=settings
        )
    assert "_sequence" in written_plans[-1]
    assert "Exchange" not in written_plans[-1]


def test_forecast_from_new_model_sorts_series_only_once(
    spark, input_dirs, written_plans
):
    settings = replace(DEFAULTS, trees=TreeSettings(trees=0))
    get_available_jobs()["forecast_from_saved_model"](
        spark, input_dirs["awkward"], settings=settings
    )
    assert "".join(written_plans).count("Window [") == 1
    assert "Exchange hashpartitioning" not in written_plans[-1]


def test_holdout_predictions_job_prunes_unused_aggregates(
    spark, input_dirs, written_plans
):
    plans = capture_plans_before_fitting(
        spark, input_dirs["awkward"], "holdout_predictions", written_plans
    )
    assert "sum(quantity" in plans
    assert "sum(net_value" not in plans
