"""Pruning rules for underperforming trials, based only on validation errors."""

from __future__ import annotations

import math
import statistics
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfcast.settings import EQUAL_ROUNDS, SearchBudget

# Median pruning is disabled until this many earlier trials have completed.
STARTUP_TRIALS = 5


def warmup_rounds(learning_rate: float, budget: SearchBudget) -> float:
    """Return the number of rounds, possibly fractional, after which a candidate is compared with the others.

    A fixed round count penalizes low learning rates, which converge more slowly. Equal-progress pruning instead
    gives every candidate the same product of learning rate and rounds.
    """
    rounds = (
        budget.probe_rounds
        if budget.pruning == EQUAL_ROUNDS
        else budget.probe_progress / learning_rate
    )
    return min(max(rounds, 1), budget.max_rounds)


def interpolate_error(errors: Sequence[float], rounds: float) -> float:
    """Linearly interpolate the validation error at a possibly fractional round count."""
    return float(np.interp(rounds, range(1, len(errors) + 1), errors))


@dataclass(frozen=True)
class RunningMedian:
    """Per-round median error of the previously completed trials that reached each round.

    A trial is pruned at the first round where its best error so far exceeds the median.
    """

    medians: tuple[float, ...]

    @classmethod
    def of(cls, curves: Sequence[Sequence[float]]) -> RunningMedian:
        """Build the pruning rule from the validation curves of previously completed trials."""
        num_rounds = max(map(len, curves)) if len(curves) >= STARTUP_TRIALS else 0
        return cls(
            tuple(
                statistics.median(curve[i] for curve in curves if i < len(curve))
                for i in range(num_rounds)
            )
        )

    def at(self, boost_round: int) -> float | None:
        """Return the median at a 1-based round, or None if the round is out of range."""
        return (
            self.medians[boost_round - 1]
            if 1 <= boost_round <= len(self.medians)
            else None
        )

    def rounds_until_pruned(self, errors: Sequence[float]) -> float:
        """Return the rounds left before pruning if the trial stops improving, or 0 if it is already pruned."""
        best_error = min(errors, default=math.inf)
        rounds = range(max(len(errors), 1), len(self.medians) + 1)
        return next(
            (
                round_num - len(errors)
                for round_num in rounds
                if best_error > self.at(round_num)
            ),
            math.inf,
        )
