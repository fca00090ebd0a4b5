"""Logistic regression on many series using Newton's method, without exploding each series to one row per week.

The objective matches MLlib's ``LogisticRegression``: mean log loss plus a ridge penalty on the standardized
coefficients. MLlib caches every row and scans them dozens of times. This implementation caches nothing and needs only
a few passes, in which each task returns one small matrix.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# The fit has converged when a step's predicted loss reduction is below this.
_TOLERANCE = 1e-10
# A feature is treated as constant if its variance is below this fraction of its mean square.
_MIN_VARIANCE = 1e-10


def fit_weekly_logistic(
    series_df: DataFrame,
    feature_cols: Sequence[str],
    num_weeks: int,
    reg_param: float,
    max_iter: int,
) -> list[float]:
    """Fit a model of whether a week is in ``sold_in``. Return the feature coefficients, week coefficient and intercept.

    ``series_df`` must be materialized and non-empty. Each row represents one example per week from 1 to ``num_weeks``.
    """
    coefficients = np.zeros(len(feature_cols) + 2)
    loss, gradient, hessian = _log_loss_with_derivatives(
        series_df, feature_cols, num_weeks, coefficients
    )
    # With zero coefficients every probability is 0.5, so the derivatives give the feature moments and the positive count.
    moments = 4 * hessian
    num_examples = moments[-1, -1]
    num_positives = num_examples / 2 - gradient[-1]
    if num_positives in (0, num_examples):
        return [*coefficients[:-1].tolist(), math.inf if num_positives else -math.inf]
    squared_deviations = moments.diagonal() - moments[-1] ** 2 / num_examples
    is_trainable = np.append(
        squared_deviations[:-1] > _MIN_VARIANCE * moments.diagonal()[:-1], True
    )
    ridge = np.append(
        reg_param * squared_deviations[:-1] * num_examples / (num_examples - 1), 0.0
    )

    step, step_size = np.zeros_like(coefficients), 1.0
    for _ in range(max_iter):
        penalized_gradient = gradient + ridge * coefficients
        step[is_trainable] = -step_size * np.linalg.solve(
            (hessian + np.diag(ridge))[np.ix_(is_trainable, is_trainable)],
            penalized_gradient[is_trainable],
        )
        candidate = coefficients + step
        if -penalized_gradient @ step < _TOLERANCE * num_examples:
            return candidate.tolist()
        candidate_result = _log_loss_with_derivatives(
            series_df, feature_cols, num_weeks, candidate
        )
        if (
            candidate_result[0] + ridge @ candidate**2 / 2
            <= loss + ridge @ coefficients**2 / 2
        ):
            coefficients, step_size, (loss, gradient, hessian) = (
                candidate,
                1.0,
                candidate_result,
            )
        else:
            step_size /= 2
    log.warning("the logistic regression has not converged in %d passes", max_iter)
    return coefficients.tolist()


def _log_loss_with_derivatives(
    series_df: DataFrame,
    feature_cols: Sequence[str],
    num_weeks: int,
    coefficients: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total log loss over all examples, with its gradient and Hessian."""
    num_coefficients = len(coefficients)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        gradient = np.zeros(num_coefficients)
        hessian = np.zeros((num_coefficients, num_coefficients))
        weeks = np.arange(1.0, num_weeks + 1)
        for batch in batches:
            num_rows, sold_in = len(batch), batch["sold_in"]
            labels = np.zeros((num_weeks, num_rows))
            labels[
                sold_in.flatten().to_numpy() - 1,
                sold_in.value_parent_indices().to_numpy(),
            ] = 1
            static_features = np.stack(
                [
                    *(batch[name].to_numpy() for name in feature_cols),
                    np.zeros(num_rows),
                    np.ones(num_rows),
                ]
            )
            margin = coefficients @ static_features + coefficients[-2] * weeks[:, None]
            negative_class_loss = np.logaddexp(0, margin)
            probability = np.exp(margin - negative_class_loss)
            error = probability - labels
            curvature = probability * (1 - probability)
            loss += (negative_class_loss - labels * margin).sum()
            gradient += static_features @ error.sum(0)
            gradient[-2] += weeks @ error.sum(1)
            week_cross_terms = static_features @ (weeks @ curvature)
            hessian += (static_features * curvature.sum(0)) @ static_features.T
            hessian[-2] += week_cross_terms
            hessian[:, -2] += week_cross_terms
            hessian[-2, -2] += weeks**2 @ curvature.sum(1)
        sums = np.concatenate([[loss], gradient, hessian.ravel()])
        yield pa.record_batch([np.arange(len(sums)), sums], names=["entry", "value"])

    partials_df = series_df.mapInArrow(sum_partition, "entry bigint, value double")
    totals = np.array(
        [
            value
            for _, value in sorted(
                partials_df.groupBy("entry").agg(F.sum("value")).collect()
            )
        ]
    )
    return (
        totals[0],
        totals[1 : num_coefficients + 1],
        totals[num_coefficients + 1 :].reshape(num_coefficients, num_coefficients),
    )
