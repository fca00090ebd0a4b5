"""Consensus forecast: the weighted mean of the planners' forecasts that minimizes absolute error.

The error is convex in the weights, so it is minimized with the cutting-plane method (Kelley, 1960). Each pass over the
data computes the error and its subgradient for a few dozen candidate weight vectors. The accumulated planes give a
lower bound on the error, and the search stops when the best candidate is within tolerance of that bound.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    posexplode,
    signum,
    when,
    zeroifnull,
)

from shelfcast.columns import FORECAST_KEY
from shelfcast.execution import repartition_for_fanout
from shelfcast.functions.series import sum_columns
from shelfcast.sources.scratch import materialize

# Maximum WMAPE gap between the fitted and the optimal weights.
TOLERANCE = 1e-4
# Each planner is a column, and each pass collects a planners-by-planners matrix to the driver.
MAX_PLANNERS = 200

_STEP_SIZES = (1, 0.3, 0.1, 0.03, 0.01, 0.003)
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PlannerForecasts:
    """Materialized ``cells`` that have a forecast or an ``actual``, with one column per planner. Missing values are 0."""

    planners: list[str]
    cells: DataFrame

    @classmethod
    def of(cls, forecasts_df: DataFrame, actuals_df: DataFrame) -> PlannerForecasts:
        """Pivot the current forecasts by planner and add the actuals. ``forecasts_df`` should be materialized."""
        planners = sorted(
            name
            for (name,) in forecasts_df.select("planner")
            .distinct()
            .take(MAX_PLANNERS + 1)
        )
        if len(planners) > MAX_PLANNERS:
            raise ValueError(f"a consensus takes at most {MAX_PLANNERS} planners")
        pivot_exprs = {"actual": col("actual")} | {
            f"forecast_{i}": when(col("planner") == name, col("quantity"))
            for i, name in enumerate(planners)
        }
        combined_df = forecasts_df.unionByName(actuals_df, allowMissingColumns=True)
        aggs = (
            zeroifnull(F.sum(expr)).cast("double").alias(name)
            for name, expr in pivot_exprs.items()
        )
        return cls(planners, materialize(combined_df.groupBy(*FORECAST_KEY).agg(*aggs)))

    @property
    def forecasts(self) -> list[Column]:
        """The forecast column of each planner."""
        return [col(f"forecast_{i}") for i in range(len(self.planners))]

    def consensus(self, weights: Sequence[float]) -> Column:
        """Return the unrounded weighted sum of the planners' forecasts."""
        return sum_columns(
            [
                lit(0.0),
                *(
                    forecast * weight
                    for forecast, weight in zip(self.forecasts, weights, strict=True)
                ),
            ]
        )

    def best_weights(self, train_filter: Column) -> list[float]:
        """Find non-negative weights that sum to 1 and minimize the error over the rows matching ``train_filter``."""
        if not self.planners:
            return []
        errors = {
            f"error_{i}": forecast - col("actual")
            for i, forecast in enumerate(self.forecasts)
        }
        train_df = self.cells.filter(train_filter)
        error_counts_df = materialize(
            train_df.withColumns(errors).groupBy(*errors).count()
        )
        allowed_gap = TOLERANCE * (train_df.agg(F.sum("actual")).first()[0] or 0.0)

        vertices = np.eye(len(self.planners))
        candidates = vertices
        planes = _error_subgradients(error_counts_df, list(errors), vertices)
        while True:
            losses = (candidates * planes).sum(axis=1)
            best, (minimizer, lower_bound) = candidates[losses.argmin()], solve_minimax(
                planes
            )
            if losses.min() - lower_bound <= allowed_gap + _ROUNDING_TOLERANCE * max(
                losses.min(), 1
            ):
                return best.tolist()
            new_candidates = np.array(
                [
                    (1 - step) * best + step * target
                    for target in (minimizer, *vertices)
                    for step in _STEP_SIZES
                ]
            )
            candidates = np.vstack([candidates, new_candidates])
            planes = np.vstack(
                [
                    planes,
                    _error_subgradients(error_counts_df, list(errors), new_candidates),
                ]
            )


def solve_minimax(planes: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the weights that minimize the maximum of ``planes`` and 0, along with that minimum.

    This is the value of a matrix game, solved by the simplex method with Bland's rule. Rational arithmetic keeps it
    exact even when an outlier forecast makes some slopes a billion times steeper than the others.
    """
    num_planners = planes.shape[1]
    constraints = [
        [Fraction(slope) + 1 for slope in plane] + [Fraction(1)]
        for plane in (*planes, np.zeros(num_planners))
    ]
    tableau = np.array([*constraints, [Fraction(-1)] * num_planners + [Fraction(0)]])
    nonbasic_vars = list(range(num_planners))
    basic_vars = list(range(num_planners, num_planners + len(constraints)))
    while entering_candidates := [
        column for column in range(num_planners) if tableau[-1, column] < 0
    ]:
        column = min(entering_candidates, key=nonbasic_vars.__getitem__)
        leaving_candidates = np.flatnonzero(tableau[:-1, column] > 0)
        _, _, row = min(
            (tableau[row, -1] / tableau[row, column], basic_vars[row], row)
            for row in leaving_candidates
        )
        pivot_row = tableau[row].copy()
        pivot_column = tableau[:, column].copy()
        pivot = tableau[row, column]
        tableau -= np.outer(pivot_column, pivot_row / pivot)
        tableau[row], tableau[:, column], tableau[row, column] = (
            pivot_row / pivot,
            -pivot_column / pivot,
            1 / pivot,
        )
        basic_vars[row], nonbasic_vars[column] = nonbasic_vars[column], basic_vars[row]
    basic_values = dict(zip(basic_vars, tableau[:-1, -1], strict=True))
    weights = [
        float(basic_values.get(planner, 0) / tableau[-1, -1])
        for planner in range(num_planners)
    ]
    return np.array(weights), float(1 / tableau[-1, -1] - 1)


def _error_subgradients(
    error_counts_df: DataFrame, error_cols: Sequence[str], candidates: np.ndarray
) -> np.ndarray:
    """Compute a subgradient of the total absolute error per candidate. Its dot product with the weights is that error."""
    weights = from_json(lit(str(candidates.tolist())), "array<array<double>>")
    exploded_df = repartition_for_fanout(error_counts_df, *error_cols).select(
        "*", posexplode(weights).alias("trial", "weights")
    )
    error_sign = signum(
        sum_columns(col("weights")[i] * col(name) for i, name in enumerate(error_cols))
    )
    sums_df = exploded_df.groupBy("trial").agg(
        *(F.sum(error_sign * col("count") * col(name)) for name in error_cols)
    )
    subgradients = np.zeros_like(candidates)
    for candidate_index, *subgradient in sums_df.collect():
        subgradients[candidate_index] = subgradient
    return subgradients
