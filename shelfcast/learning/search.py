"""Resumable random search over tree hyperparameters, with pruning.

All candidates are sampled up front (Bergstra and Bengio, 2012). Unpruned trials run until early stopping.
No decision depends on the order in which fits finish, so results are deterministic even when the search runs
concurrently or is interrupted and resumed.
"""

from __future__ import annotations

import logging
import math
import random
import statistics
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from shelfcast.concurrency import is_interruption, map_concurrently
from shelfcast.learning.boosting import (
    AnyBoostingDataset,
    Ensemble,
    ValidatedFit,
    rounds_until_stalled,
)
from shelfcast.learning.evaluator import WmapeEvaluator
from shelfcast.learning.model import TARGET, Featurizer, estimate
from shelfcast.learning.pruning import (
    STARTUP_TRIALS,
    RunningMedian,
    interpolate_error,
    warmup_rounds,
)
from shelfcast.operators.sampling import get_train_test
from shelfcast.settings import EVERY_ROUND, Settings, TreeSettings
from shelfcast.sources.folders import Folder

log = logging.getLogger(__name__)

# Search space, with inclusive bounds. The split gain is sampled log-uniformly.
LEARNING_RATE_RANGE = (0.03, 0.12)
LEAF_COUNT_RANGE = (20, 60)
FEATURE_FRACTION_RANGE = (0.6, 0.9)
CHILD_SAMPLES_RANGE = (10, 60)
SPLIT_GAIN_RANGE = (1e-5, 1e-1)

PROBED = "probed"
PRUNED = "pruned"
COMPLETE = "complete"
FAILED = "failed"


@dataclass(frozen=True)
class Trial:
    """A hyperparameter candidate and its training state.

    ``curve`` holds the validation error after each round. ``trees`` (the best round) and ``wmape`` are set once the
    trial completes.
    """

    trial: int
    learning_rate: float
    num_leaves: int
    feature_fraction: float
    min_child_samples: int
    min_split_gain: float
    state: str | None = None
    probe_mae: float | None = None
    curve: list[float] = field(default_factory=list)
    trees: int | None = None
    wmape: float | None = None
    error: str | None = None

    @property
    def settings(self) -> TreeSettings:
        """The candidate's tree settings, including the best tree count if known."""
        tree_params = self.num_leaves, self.feature_fraction, self.min_child_samples
        return TreeSettings(
            self.learning_rate, *tree_params, self.trees or 0, self.min_split_gain
        )


def sample_trials(num_trials: int, seed: int) -> list[Trial]:
    """Sample ``num_trials`` pending trials from the search space."""
    rng = random.Random(seed)
    return [
        Trial(
            trial=trial_number,
            learning_rate=rng.uniform(*LEARNING_RATE_RANGE),
            num_leaves=rng.randint(*LEAF_COUNT_RANGE),
            feature_fraction=rng.uniform(*FEATURE_FRACTION_RANGE),
            min_child_samples=rng.randint(*CHILD_SAMPLES_RANGE),
            min_split_gain=math.exp(rng.uniform(*map(math.log, SPLIT_GAIN_RANGE))),
        )
        for trial_number in range(num_trials)
    ]


def best_trial(trials: Iterable[Trial]) -> Trial | None:
    """Return the completed trial with the lowest WMAPE, if any, breaking ties by lowest trial number."""
    completed = (trial for trial in trials if trial.state == COMPLETE)
    return min(completed, key=lambda trial: (trial.wmape, trial.trial), default=None)


def prior_trials_median(trial_number: int, trials: Iterable[Trial]) -> RunningMedian:
    """Build the median pruning rule from the completed trials that precede ``trial_number``."""
    return RunningMedian.of(
        [
            trial.curve
            for trial in trials
            if trial.state == COMPLETE and trial.trial < trial_number
        ]
    )


@dataclass(frozen=True)
class TuningData:
    """Training and validation samples shared by all trials, encoded once by a featurizer fit on the training sample."""

    featurizer: Featurizer
    train: AnyBoostingDataset
    valid: AnyBoostingDataset

    @classmethod
    @contextmanager
    def prepare(cls, samples: DataFrame, settings: Settings) -> Iterator[TuningData]:
        """Encode materialized feature rows with a ``split`` column, for the duration of a ``with`` block."""
        train_df, valid_df = get_train_test(samples)
        featurizer = Featurizer.fit(train_df, settings.seed)
        rows_per_task = settings.trees.rows_per_task
        with (
            featurizer.training_examples(train_df, rows_per_task) as train_set,
            featurizer.validation_examples(
                valid_df, rows_per_task, train_set
            ) as valid_set,
        ):
            yield cls(featurizer, train_set, valid_set)

    def validation_wmape(self, ensemble: Ensemble) -> float:
        """Compute the validation WMAPE of the ensemble's predictions, rounded to whole units."""
        scored_df = ensemble.corrected(self.valid).withColumn("prediction", estimate())
        return WmapeEvaluator(TARGET).evaluate(scored_df)


class HyperparameterSearch:
    """Runs a search on ``samples``, checkpointing each probe and trial to ``folder`` as it finishes.

    The folder must not be reused with different samples or settings.
    """

    def __init__(self, samples: DataFrame, settings: Settings, folder: Folder) -> None:
        self._samples = samples
        self._settings = settings
        self._budget = settings.search
        self._folder = folder
        self._candidates = sample_trials(settings.search.trials, settings.seed)
        self._probe_fits: dict[int, ValidatedFit] = {}
        self._held = ExitStack()
        self._data: TuningData | None = None

    def run(self, limit: int | None = None) -> list[Trial]:
        """Run or resume all trials, or only the first ``limit``, and return every finished trial."""
        finished = self._recorded("trial")
        pending = [
            trial for trial in self._candidates[:limit] if trial.trial not in finished
        ]
        self._data = None
        with self._held:
            if self._budget.pruning == EVERY_ROUND:
                self._run_in_turn(pending)
            elif pending:
                self._run_after_probes(pending)
        return list(self._recorded("trial").values())

    def _run_after_probes(self, pending: Sequence[Trial]) -> None:
        probed = self._recorded("probe")
        self._fit_all(
            "probe",
            self._probe,
            [trial for trial in self._candidates if trial.trial not in probed],
        )
        probes = self._recorded("probe")
        errors = [probe.probe_mae for probe in probes.values() if probe.state == PROBED]
        unpruned = []
        for probe in (probes[trial.trial] for trial in pending):
            if probe.state == PROBED and probe.probe_mae <= statistics.median(errors):
                unpruned.append(probe)
            else:
                self._record(
                    "trial",
                    probe if probe.state == FAILED else replace(probe, state=PRUNED),
                )
        self._fit_all("trial", self._continue_probe, unpruned)

    def _run_in_turn(self, pending: Sequence[Trial]) -> None:
        """Run the unprunable startup trials concurrently and the rest sequentially, as they depend on prior trials."""
        while pending:
            finished = self._recorded("trial").values()
            batch_size = max(
                1, STARTUP_TRIALS - sum(trial.state == COMPLETE for trial in finished)
            )
            self._fit_all(
                "trial",
                partial(self._race, prior_trials_median(pending[0].trial, finished)),
                pending[:batch_size],
            )
            pending = pending[batch_size:]

    def _probe(self, trial: Trial, fit: ValidatedFit) -> Trial:
        probe_rounds = warmup_rounds(trial.learning_rate, self._budget)
        fit.boost(
            self._data.train,
            self._data.valid,
            lambda errors: math.ceil(probe_rounds) - len(errors),
        )
        self._probe_fits[trial.trial] = fit
        return replace(
            trial, state=PROBED, probe_mae=interpolate_error(fit.errors, probe_rounds)
        )

    def _continue_probe(self, trial: Trial, fit: ValidatedFit) -> Trial:
        """Finish an unpruned trial. Probe trees are not persisted, so a restart refits them deterministically."""
        self._probe(trial, fit)
        return self._race(RunningMedian(()), trial, fit)

    def _race(self, pruner: RunningMedian, trial: Trial, fit: ValidatedFit) -> Trial:
        """Boost until early stopping or pruning. No batch of rounds runs past the point where either could trigger."""

        def remaining_rounds(errors: Sequence[float]) -> int:
            until_early_stop = rounds_until_stalled(
                errors, self._budget.patience, self._budget.max_rounds
            )
            return min(until_early_stop, pruner.rounds_until_pruned(errors))

        fit.boost(self._data.train, self._data.valid, remaining_rounds)
        if pruner.rounds_until_pruned(fit.errors) == 0:
            return replace(trial, state=PRUNED)
        return replace(
            trial,
            state=COMPLETE,
            trees=len(fit.best),
            wmape=self._data.validation_wmape(fit.best),
        )

    def _fit_all(
        self,
        kind: str,
        train_fn: Callable[[Trial, ValidatedFit], Trial],
        trials: Sequence[Trial],
    ) -> None:
        """Train ``trials`` concurrently. A failed trial is recorded with its error and does not stop the others."""
        if trials and self._data is None:
            self._data = self._held.enter_context(
                TuningData.prepare(self._samples, self._settings)
            )

        def run_trial(trial: Trial) -> None:
            fit = self._probe_fits.get(trial.trial) or ValidatedFit(
                Ensemble(trial.settings, self._settings.seed)
            )
            try:
                result = train_fn(trial, fit)
            except Exception as error:
                if is_interruption(error):
                    raise
                log.warning("trial %d failed: %s", trial.trial, error)
                result = replace(
                    trial, state=FAILED, error=f"{type(error).__name__}: {error}"
                )
            self._record(kind, replace(result, curve=list(fit.errors)))

        map_concurrently(self._folder.spark, run_trial, trials)

    def _record(self, kind: str, trial: Trial) -> None:
        self._folder.write_record(f"{kind}-{trial.trial:04d}.json", asdict(trial))

    def _recorded(self, kind: str) -> dict[int, Trial]:
        trials = (
            Trial(**self._folder.read_record(name))
            for name in self._folder.find(f"{kind}-*.json")
        )
        return {trial.trial: trial for trial in trials}
