"""Evaluation jobs for the baseline and planner forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, zeroifnull

from shelfcast.columns import FORECAST_KEY
from shelfcast.functions.amounts import wmape_from_totals
from shelfcast.learning.consensus import PlannerForecasts
from shelfcast.operators import accuracy, bootstrap, planners
from shelfcast.operators.baselines import moving_average
from shelfcast.operators.diagnostics import one_step_scores
from shelfcast.operators.horizon import recently_active_states
from shelfcast.operators.recursion import recursive_forecast
from shelfcast.sales_data import SalesData
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.scratch import materialize, output_folder

WORST_PAIRS_PER_CATEGORY = 20
# Number of weeks at the start of the horizon used to fit the planner consensus weights.
FIT_WEEKS = 2


def one_step_wmape(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the last value and the rolling mean as forecasts of a pair's next sales week, per month and overall."""
    return one_step_scores(SalesData(spark, input_dir, settings).weekly)


def baseline_backtest(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the baseline from past forecast origins and score each horizon week."""
    weekly = SalesData(spark, input_dir, settings).with_stored_weekly().weekly
    origins = settings.past_origins
    horizon_weeks = settings.horizon.weeks
    forecast = recursive_forecast(
        recently_active_states(weekly, origins), horizon_weeks, moving_average
    )
    return accuracy.backtest_scores(forecast, weekly, origins, horizon_weeks)


def forecast_accuracy(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the baseline forecast against actuals from the feed, per week and for the whole horizon."""
    return accuracy.accuracy_by_week(
        _baseline_cells(SalesData(spark, input_dir, settings)), settings.horizon
    )


def accuracy_by_segment(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the baseline's over- and under-forecast error by each product and store attribute."""
    data = SalesData(spark, input_dir, settings)
    return accuracy.accuracy_by_segment(data.describe(_baseline_cells(data)))


def worst_forecast_pairs(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the pairs with the largest baseline error in each category."""
    data = SalesData(spark, input_dir, settings)
    errors = data.describe_products(
        accuracy.errors_by_pair(_baseline_cells(data)), "category"
    )
    return accuracy.worst_pairs(materialize(errors), WORST_PAIRS_PER_CATEGORY)


def wmape_interval(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the baseline's WMAPE, to separate real forecast differences from noise."""
    forecast_vs_actuals = _baseline_cells(SalesData(spark, input_dir, settings))
    return bootstrap.wmape_interval(
        forecast_vs_actuals, settings.horizon, settings.seed
    )


def active_rule_coverage(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare pair selection rules by forecast row count and demand coverage."""
    data = SalesData(spark, input_dir, settings)
    return accuracy.selection_rule_coverage(
        data.weekly, data.actuals, settings.horizon, settings.row_limit
    )


def planner_forecast_audit(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each planner's entries against the forecast rules: keys, weeks, whole units and the row limit."""
    entries = SalesData(spark, input_dir, settings).planner_entries
    return planners.audit_entries(entries, settings.horizon.weeks, settings.row_limit)


def planner_leaderboard(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the planners by WMAPE against actuals from the feed, and show who outperforms the in-house baseline."""
    data = SalesData(spark, input_dir, settings)
    return planners.leaderboard(data.planner_forecasts, data.actuals)


def planner_consensus(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a weighted ensemble of planner forecasts on the first ``FIT_WEEKS`` weeks and evaluate it on the rest.

    The consensus forecast for the holdout weeks is written to ``<output_dir>/planner_consensus``.
    """
    data = SalesData(spark, input_dir, settings)
    ensemble = PlannerForecasts.of(materialize(data.planner_forecasts), data.actuals)
    is_fit_week = col("week") <= FIT_WEEKS
    weights = ensemble.best_weights(is_fit_week)
    consensus = ensemble.consensus(weights)
    forecast = ensemble.cells.filter(~is_fit_week).select(
        *FORECAST_KEY, consensus.alias("quantity")
    )
    (output_folder(spark, output_dir) / "planner_consensus").write_table(forecast)

    def score_forecast(predicted: Column) -> Column:
        periods = {"fit_wmape": is_fit_week, "test_wmape": ~is_fit_week}
        return struct(
            *(
                _unrounded_wmape(predicted, in_period).alias(name)
                for name, in_period in periods.items()
            )
        )

    consensus_scores, *planner_scores = ensemble.cells.agg(
        *map(score_forecast, [consensus, *ensemble.forecasts])
    ).first()
    consensus_fields = {
        f"consensus_{name}": score for name, score in consensus_scores.asDict().items()
    }
    rows = [
        {"planner": planner, "weight": weight, **scores.asDict(), **consensus_fields}
        for planner, weight, scores in zip(
            ensemble.planners, weights, planner_scores, strict=True
        )
    ]
    schema = """
        planner string, weight double, fit_wmape double, test_wmape double,
        consensus_fit_wmape double, consensus_test_wmape double
    """
    return create_literal_df(spark, rows, schema)


def _baseline_cells(data: SalesData) -> DataFrame:
    return accuracy.compare_to_actuals(data.baseline, data.actuals)


def _unrounded_wmape(predicted: Column, in_period: Column) -> Column:
    terms = F.abs(predicted - col("actual")), col("actual")
    return wmape_from_totals(
        *(zeroifnull(F.sum(when(in_period, term))) for term in terms)
    )
