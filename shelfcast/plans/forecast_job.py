"""End-to-end pipeline from raw sales to published forecast files, checkpointed so a restart skips completed stages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.columns import FORECAST_KEY
from shelfcast.concurrency import run_concurrently
from shelfcast.learning.forecasting import make_predictor
from shelfcast.learning.training import Training
from shelfcast.operators.features import feature_table
from shelfcast.operators.profiling import stage_counts
from shelfcast.operators.recursion import initialize_states, advance_states
from shelfcast.operators.row_limit import LimitOutcome
from shelfcast.operators.unions import union_by_name
from shelfcast.operators.weekly import weekly_history_from_tally
from shelfcast.sales_data import SalesData
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import Folder
from shelfcast.sources.forecast_files import EXPORT_NAMES, ForecastFiles
from shelfcast.sources.scratch import output_folder

log = logging.getLogger(__name__)


class ForecastRun:
    """A single run of the forecast job.

    Features, samples, trials, the model and each forecast week are checkpointed to a work folder keyed by the input
    files and settings. Requesting a stage also runs any upstream stages that no run has completed yet.
    """

    def __init__(self, data: SalesData, output: Folder) -> None:
        # Load the three inputs first so they are validated before anything is written.
        self._tally = data.weekly_tally
        self._registers = (data.products, data.stores)
        self._data = data
        self._files = ForecastFiles(output)
        self._files.finish_switch()
        self._stages: dict[str, DataFrame] = {}
        self.work = data.work_folder(output)
        self.number = None if self.report() else self._sign_in()

    def report(self) -> dict[str, Any] | None:
        """Return the row counts, scores and row limit outcome, or None if this job's output is not fully published."""
        report = self._files.report()
        return report if report and report["work"] == self.work.name else None

    def tally(self) -> DataFrame:
        """Return the checkpointed weekly totals and row counts. This is the only stage that scans the transactions."""
        return self._stage("tally", lambda: self._tally)

    def features(self) -> DataFrame:
        """Return the checkpointed feature table."""

        def build_features() -> DataFrame:
            return feature_table(
                self._data.by_store(weekly_history_from_tally(self.tally())),
                *self._registers,
            )

        return self._stage("features", build_features)

    @cached_property
    def training(self) -> Training:
        """The hyperparameter search and model training stage."""
        return Training(self.features(), self._data.settings, self.work)

    def week(self, week: int) -> DataFrame:
        """Return a checkpointed forecast week, with the state for the next week and the run that produced it."""
        return self._stage(f"week-{week}", lambda: self._forecast_week(week))

    def forecast(self) -> DataFrame:
        """Return all forecast weeks, before the row limit is applied."""
        week_dfs = (self.week(week) for week in self._data.settings.horizon.steps)
        return union_by_name(
            df.select(*FORECAST_KEY, "made_in_run", col("prediction").alias("quantity"))
            for df in week_dfs
        )

    def publish(self) -> DataFrame:
        """Write the forecast files and report unless already published, and return the published rows."""
        if self.report() is None:
            spark = self._data.spark
            counts = stage_counts(
                self.tally(), self._data.settings.horizon, self._data.is_active_week
            )
            _, stage_rows = run_concurrently(
                spark, lambda: self.training.model, lambda: dict(counts.collect())
            )
            forecast, scores = run_concurrently(
                spark, self.forecast, self.training.report
            )
            limit_outcome = LimitOutcome.of(forecast, self._data.settings.row_limit)
            report = {
                "work": self.work.name,
                "stage_rows": stage_rows,
                "model": scores,
                "row_limit": asdict(limit_outcome),
            }
            self._files.write(limit_outcome.apply(forecast), report)
            log.info("published %s: %s", self._files.parquet.path, report)
        return self._files.read_parquet().toDF(*EXPORT_NAMES)

    def _stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._stages:
            self._stages[name] = (self.work / name).table_once(compute)
        return self._stages[name]

    def _forecast_week(self, week: int) -> DataFrame:
        model = self.training.model
        if week == 1:
            states = initialize_states(
                model.encode(
                    self._data.describe(self._data.active_states(self.features()))
                )
            )
        else:
            states = advance_states(self.week(week - 1))
        return make_predictor(model)(states).withColumn("made_in_run", lit(self.number))

    def _sign_in(self) -> int:
        runs_folder = self.work / "runs"
        run_number = len(runs_folder.find("run-*.json")) + 1
        run_metadata = {
            "application": self.work.spark.sparkContext.applicationId,
            "settings": asdict(self._data.settings),
        }
        runs_folder.write_record(f"run-{run_number:04d}.json", run_metadata)
        return run_number


def demand_forecast_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Generate weekly forecasts per store and product from raw sales, and publish them as CSV and Parquet.

    The job builds the features, tunes and fits the model, and forecasts ``settings.horizon`` recursively. A rerun
    with the same arguments resumes from the last checkpoint, or is a no-op if the job already completed.
    """
    return ForecastRun(
        SalesData(spark, input_dir, settings), output_folder(spark, output_dir)
    ).publish()


def forecast_job_resume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Simulate recovery by running the job with three interruptions, and show which run produced each published row.

    The runs stop after the features, after half of the trials and after half of the forecast weeks. They share state
    only through their checkpoints.
    """
    output = output_folder(spark, output_dir)

    def start_run() -> ForecastRun:
        return ForecastRun(SalesData(spark, input_dir, settings), output)

    start_run().features()
    start_run().training.trials(limit=settings.search.trials // 2)
    start_run().week(max(settings.horizon.weeks // 2, 1))
    last_run = start_run()
    published = last_run.publish()
    return last_run.forecast().join(published, list(FORECAST_KEY), "left_semi")
