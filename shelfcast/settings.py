"""Configuration for a forecasting run."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

# Lifecycle statuses of products that are no longer replenished. Matched exactly.
EXCLUDED_STATUSES = ("Discontinued", "Close Out", "Clearing", "Allocated")

# Trial pruning strategies for the hyperparameter search; see ``SearchBudget``.
EQUAL_PROGRESS = "equal_progress"
EQUAL_ROUNDS = "equal_rounds"
EVERY_ROUND = "every_round"
PRUNING_RULES = (EQUAL_PROGRESS, EQUAL_ROUNDS, EVERY_ROUND)


def _check_range(
    config: object, name: str, min_value: float, max_value: float = math.inf
) -> None:
    value = getattr(config, name)
    if not min_value <= value <= max_value:
        raise ValueError(
            f"{name} has to lie between {min_value} and {max_value}, not at {value}"
        )


@dataclass(frozen=True)
class Horizon:
    """The consecutive weeks to forecast. Data dated before ``start`` is treated as history."""

    start: date = date(2023, 1, 2)
    weeks: int = 5

    def __post_init__(self) -> None:
        if self.start.weekday() != 0:
            raise ValueError(
                f"a forecast starts on a Monday, but {self.start} is a {self.start:%A}"
            )
        _check_range(self, "weeks", 1)

    @property
    def steps(self) -> range:
        """The 1-based indices of the forecast weeks."""
        return range(1, self.weeks + 1)

    @property
    def history_year(self) -> int:
        """The year in which the last week of history starts."""
        return self.weeks_earlier(1).year

    def monday(self, week: int) -> date:
        """Return the start date of the given 1-based forecast ``week``."""
        return self.start + timedelta(weeks=week - 1)

    def weeks_earlier(self, weeks: int) -> date:
        """Return the Monday ``weeks`` weeks before ``start``."""
        return self.start - timedelta(weeks=weeks)

    def past_origins(self, count: int) -> list[date]:
        """Return the origins of the ``count`` consecutive horizons immediately before this one, oldest first."""
        return [
            self.weeks_earlier(self.weeks * offset) for offset in range(count, 0, -1)
        ]


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a gradient-boosted tree ensemble.

    Attributes:
        learning_rate: Shrinkage applied to each tree.
        num_leaves: Maximum number of leaves per tree.
        feature_fraction: Fraction of features considered at each split.
        min_child_samples: Minimum number of rows per leaf.
        trees: Number of trees.
        min_split_gain: Minimum variance of the residual signs that a split must explain. This variance is at most 1.
        rows_per_task: Training rows per task. Each task has a fixed overhead for every level of every tree, so fits
            on more than 500,000 rows treat this as a lower bound and use larger tasks.
    """

    learning_rate: float = 0.1
    num_leaves: int = 31
    feature_fraction: float = 1.0
    min_child_samples: int = 20
    trees: int = 500
    min_split_gain: float = 1e-3
    rows_per_task: int = 50_000

    def __post_init__(self) -> None:
        _check_range(self, "learning_rate", 0, 1)
        _check_range(self, "num_leaves", 2)
        _check_range(self, "feature_fraction", 0, 1)
        _check_range(self, "min_child_samples", 1)
        _check_range(self, "trees", 0)
        _check_range(self, "min_split_gain", 1e-12, 1)
        _check_range(self, "rows_per_task", 1)


@dataclass(frozen=True)
class SearchBudget:
    """Compute budget for the hyperparameter search.

    Attributes:
        trials: Number of candidate configurations.
        pruning: With ``equal_progress`` or ``equal_rounds``, each trial runs a short probe fit and is pruned if its
            error is above the median. With ``every_round``, trials run sequentially, and each is pruned as soon as
            it performs worse than the median of the previously completed trials.
        probe_progress: Probe length under ``equal_progress``, as boosting rounds times learning rate.
        probe_rounds: Probe length under ``equal_rounds``, in boosting rounds.
        patience: Number of rounds without improvement before early stopping.
        max_rounds: Maximum number of boosting rounds per fit.
        fallback: Hyperparameters to use if no trial completes.
    """

    trials: int = 20
    pruning: str = EQUAL_PROGRESS
    probe_progress: float = 0.9
    probe_rounds: int = 20
    patience: int = 30
    max_rounds: int = 1000
    fallback: TreeSettings = TreeSettings()

    def __post_init__(self) -> None:
        _check_range(self, "trials", 0)
        _check_range(self, "probe_progress", 0)
        _check_range(self, "probe_rounds", 1, min(self.patience, self.max_rounds))
        if self.pruning not in PRUNING_RULES:
            raise ValueError(
                f"pruning has to be one of {PRUNING_RULES}, not {self.pruning!r}"
            )


@dataclass(frozen=True)
class Settings:
    """Business rules and resource limits for a run.

    Attributes:
        horizon: Weeks to forecast.
        excluded_statuses: Products with these statuses are excluded from both history and forecast.
        active_quarter: A store-product pair is forecast if one of its sales weeks starts in this quarter.
        active_year: Restricts ``active_quarter`` to one year. Defaults to any year.
        train_share: Fraction of each month's rows used for training.
        sample_share: Fraction of the training and test sets sampled for the hyperparameter search.
        row_limit: Maximum row count accepted by the downstream consumer of the forecast files.
        service_level: Desired probability that a stock target covers demand over the horizon.
        backtests: Number of past horizons to backtest.
        sale_chance_horizons: Number of past horizons that supply labels for the sale probability classifier. This
            caps its training rows per pair and forecast week; its features always use the full history.
        cycle_origins: Forecast origins (Mondays) for the operating cycle. Defaults to 2, 4 and 6 weeks after the
            horizon start.
        seed: Seed for all random operations.
        search: Hyperparameter search budget.
        trees: Hyperparameters for jobs that train without tuning; a fit warns if it had too few trees. Its
            ``rows_per_task`` applies to all fits.
        feed_batch_bytes: Approximate bytes of the feed to read per micro-batch.
        feed_poll_interval: Streaming trigger interval, such as ``"5 minutes"``. By default a stream processes the
            available files and then stops.
        table_files: File or folder name overrides for input tables that are not stored as ``<table>.parquet``.
    """

    horizon: Horizon = Horizon()
    excluded_statuses: tuple[str, ...] = EXCLUDED_STATUSES
    active_quarter: int = 4
    active_year: int | None = None
    train_share: float = 0.8
    sample_share: float = 0.1
    row_limit: int = 1_500_000
    service_level: float = 0.95
    backtests: int = 3
    sale_chance_horizons: int = 3
    cycle_origins: tuple[date, ...] = ()
    seed: int = 42
    search: SearchBudget = SearchBudget()
    trees: TreeSettings = TreeSettings(
        learning_rate=0.25, feature_fraction=0.8, trees=10
    )
    feed_batch_bytes: int = 16 * 1024**3
    feed_poll_interval: str | None = None
    table_files: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _check_range(self, "active_quarter", 1, 4)
        _check_range(self, "train_share", 0, 1)
        _check_range(self, "sample_share", 0, 1)
        _check_range(self, "service_level", 0.5, 0.9999)
        _check_range(self, "backtests", 1)
        _check_range(self, "sale_chance_horizons", 1)

    @property
    def past_origins(self) -> list[date]:
        """The forecast origins used for backtesting."""
        return self.horizon.past_origins(self.backtests)


DEFAULTS = Settings()
