"""Hyperparameter tuning, training and promotion of the demand model."""

from __future__ import annotations

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.concurrency import max_concurrent_fits, map_concurrently
from shelfcast.learning.boosting import Ensemble, ValidatedFit, rounds_until_stalled
from shelfcast.learning.model import DemandModel
from shelfcast.learning.registry import ModelRegistry
from shelfcast.learning.search import TuningData, best_trial, prior_trials_median
from shelfcast.learning.training import Training
from shelfcast.operators.features import feature_table
from shelfcast.operators.weekly import merge_weekly_totals, sum_by_week
from shelfcast.sales_data import SalesData
from shelfcast.settings import (
    DEFAULTS,
    EQUAL_ROUNDS,
    EVERY_ROUND,
    Settings,
    TreeSettings,
)
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.scratch import materialize, output_folder

# Hyperparameters for the learning curve, taken from the middle of the search space.
CURVE_SETTINGS = TreeSettings(
    learning_rate=0.08, num_leaves=31, feature_fraction=0.75, min_child_samples=35
)
# Number of weeks held out at the end of the horizon to compare a new model with the current one.
COMPARISON_WEEKS = 2


def train_demand_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the data, tune and refit the model, promote it in ``<output_dir>/models``, and report its error."""
    folder = output_folder(spark, output_dir)
    training = Training.of(SalesData(spark, input_dir, settings), folder)
    report = training.report()
    registry = ModelRegistry(folder / "models")
    registry.promote(registry.add(training.model, report))
    schema = """
        train_rows bigint, test_rows bigint, trials int, used_fallback boolean,
        learning_rate double, trees int, holdout_wmape double, median_wmape double
    """
    return create_literal_df(spark, [report], schema)


def tuning_trials(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune tree hyperparameters on the samples and return all trials. An interrupted search resumes where it stopped.

    MLlib's trees have no L1/L2 regularization, so ``lambda_l1`` and ``lambda_l2`` are null. The minimum split gain is
    tuned instead and is available in the stored trial records.
    """
    trials = Training.of(
        SalesData(spark, input_dir, settings), output_folder(spark, output_dir)
    ).trials()
    best = best_trial(trials)
    schema = """
        trial int, learning_rate double, num_leaves int, feature_fraction double, min_child_samples int,
        lambda_l1 double, lambda_l2 double, state string, trees int, wmape double, is_best boolean
    """
    return create_literal_df(
        spark, (asdict(trial) | {"is_best": trial == best} for trial in trials), schema
    )


def pruned_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run all trials for ``probe_rounds``, give only the better half the full budget, and report each trial's cost."""
    halving_settings = replace(
        settings, search=replace(settings.search, pruning=EQUAL_ROUNDS)
    )
    trials = Training.of(
        SalesData(spark, input_dir, halving_settings), output_folder(spark, output_dir)
    ).trials()
    probe_fields = {"probe_rounds": settings.search.probe_rounds}
    schema = """
        trial int, learning_rate double, num_leaves int, probe_rounds int, probe_mae double,
        state string, rounds_run int, wmape double
    """
    return create_literal_df(
        spark,
        (
            asdict(trial) | probe_fields | {"rounds_run": len(trial.curve)}
            for trial in trials
        ),
        schema,
    )


def search_trace(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune with a pruning check after every boosting round, and return the validation curves used for pruning.

    A failed trial ends with a round whose ``valid_mae`` is null.
    """
    pruning_settings = replace(
        settings, search=replace(settings.search, pruning=EVERY_ROUND)
    )
    trials = Training.of(
        SalesData(spark, input_dir, pruning_settings), output_folder(spark, output_dir)
    ).trials()
    best, rows = best_trial(trials), []
    for trial in trials:
        trial_fields, median_curve = asdict(trial) | {
            "is_best": trial == best
        }, prior_trials_median(trial.trial, trials)
        curve = trial_fields.pop("curve") + [None] * (
            trial_fields.pop("error") is not None
        )
        rows += (
            trial_fields
            | {
                "boost_round": boost_round,
                "valid_mae": valid_mae,
                "median_mae": median_curve.at(boost_round),
            }
            for boost_round, valid_mae in enumerate(curve, start=1)
        )
    schema = """
        trial int, boost_round int, learning_rate double, lambda_l1 double, lambda_l2 double, min_split_gain double,
        valid_mae double, median_mae double, state string, wmape double, is_best boolean
    """
    return create_literal_df(spark, rows, schema)


def early_stopping_curve(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on the samples with early stopping, and return the training and validation MAE per boosting round.

    The model from the best round is registered in ``<output_dir>/models`` but not promoted.
    """
    folder = output_folder(spark, output_dir)
    training = Training.of(SalesData(spark, input_dir, settings), folder)
    search_settings = settings.search
    fit = ValidatedFit(Ensemble(CURVE_SETTINGS, settings.seed))
    get_remaining_rounds = partial(
        rounds_until_stalled,
        patience=search_settings.patience,
        max_rounds=search_settings.max_rounds,
    )
    with TuningData.prepare(training.samples(), settings) as samples:
        fit.boost(samples.train, samples.valid, get_remaining_rounds)
        errors = zip(fit.ensemble.errors(samples.train), fit.errors, strict=True)
    model = DemandModel.of(samples.featurizer, samples.train, fit.best)
    ModelRegistry(folder / "models").add(model, {"valid_mae": min(fit.errors)})
    curve = [
        {
            "boost_round": boost_round,
            "train_mae": train_mae,
            "valid_mae": valid_mae,
            "is_best": boost_round == len(fit.best),
        }
        for boost_round, (train_mae, valid_mae) in enumerate(errors, start=1)
    ]
    return create_literal_df(
        spark,
        curve,
        "boost_round int, train_mae double, valid_mae double, is_best boolean",
    )


def model_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a challenger on history and the feed's first weeks, and promote it only if it beats the current model.

    The incumbent is the current model in ``<output_dir>/models``, or a model fit on history alone if there is none.
    Both use the same hyperparameters, are scored on the last weeks of the horizon, and are saved with those scores.
    """
    data = SalesData(spark, input_dir, settings).with_stored_weekly()
    merged_weekly = merge_weekly_totals(
        data.by_store(data.weekly.unionByName(sum_by_week(data.feed_lines)))
    )
    refreshed_features = materialize(
        feature_table(merged_weekly, data.products, data.stores)
    )
    holdout_weeks = [
        settings.horizon.monday(week)
        for week in settings.horizon.steps[-COMPARISON_WEEKS:]
    ]
    holdout_df = refreshed_features.filter(col("week_start").isin(holdout_weeks))
    challenger_train = refreshed_features.filter(
        col("week_start") < lit(holdout_weeks[0])
    )

    registry = ModelRegistry(output_folder(spark, output_dir) / "models")
    if registry.current_version() is None:
        fit_model = partial(
            DemandModel.fit, settings=settings.trees, seed=settings.seed
        )
        models = map_concurrently(
            spark,
            fit_model,
            [materialize(data.features), challenger_train],
            max_concurrent_fits(refreshed_features),
        )
    else:
        incumbent = registry.current()
        models = [
            incumbent,
            DemandModel.fit(challenger_train, incumbent.settings, settings.seed),
        ]

    eval_row_count = holdout_df.count()
    errors = map_concurrently(spark, lambda model: model.evaluate(holdout_df), models)
    scores = [
        {
            "model": name,
            "train_rows": model.train_rows,
            "eval_rows": eval_row_count,
            "wmape": error,
        }
        for name, model, error in zip(
            ("incumbent", "challenger"), models, errors, strict=True
        )
    ]
    versions = [
        registry.add(model, score) for model, score in zip(models, scores, strict=True)
    ]
    best_index = errors.index(min(errors))
    registry.promote(versions[best_index])
    schema = "model string, train_rows bigint, eval_rows bigint, wmape double, is_current boolean"
    return create_literal_df(
        spark,
        (score | {"is_current": score is scores[best_index]} for score in scores),
        schema,
    )
