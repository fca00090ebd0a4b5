"""Demand quantiles calibrated on the ratio of actual quantities to the demand model's estimates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    percentile,
    rint,
    when,
    zeroifnull,
)

from shelfcast.columns import LAGS
from shelfcast.learning.model import TARGET, DemandModel

# Prior weight, in rows, used to shrink each band's factors towards the overall factors.
SMOOTHING_ROWS = 100

_NUM_SIZE_CLASSES = 7
_MIN_ESTIMATE = 0.01
# Histogram bins per unit of log ratio. Log-scale binning bounds the histogram size without clipping any ratio.
_STEPS = 1000


@dataclass(frozen=True)
class QuantileModel:
    """Predicts quantiles by scaling the point estimate by quantiles of the training actual-to-estimate ratio.

    Low-volume and short series are noisier, so rows are grouped into calibration bands with separate factors.
    Factors are non-negative and monotonic in the percentile, so predicted quantiles are non-negative and never cross.
    """

    model: DemandModel
    percents: Sequence[int]
    overall_factors: Sequence[float]
    band_factors: Mapping[int, Sequence[float]]

    @classmethod
    def fit(
        cls, model: DemandModel, train_df: DataFrame, percents: Sequence[int]
    ) -> QuantileModel:
        """Fit the scaling factors for ``percents`` in a single pass over ``train_df``."""
        ratio = zeroifnull(
            exp(rint(log(col(TARGET) / _clipped_estimate()) * _STEPS) / _STEPS)
        )
        histogram = (
            model.predict(train_df)
            .groupBy(_calibration_band().alias("band"), ratio.alias("ratio"))
            .count()
        )
        factors = percentile(
            "ratio", [percent / 100 for percent in percents], col("count")
        )
        band_stats = histogram.rollup("band").agg(factors, F.sum("count")).collect()
        overall = next(
            (raw_factors for band, raw_factors, _ in band_stats if band is None),
            [1.0] * len(percents),
        )
        smoothed = {
            band: np.average(
                [raw_factors, overall], axis=0, weights=[row_count, SMOOTHING_ROWS]
            ).tolist()
            for band, raw_factors, row_count in band_stats
            if band is not None
        }
        return cls(model, tuple(percents), overall, smoothed)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unrounded quantile column, such as ``q90``, for each percentile."""
        cases = [
            when(col("band") == band, lit(list(factors)))
            for band, factors in self.band_factors.items()
        ]
        factors = coalesce(*cases, lit(list(self.overall_factors)))
        banded_df = (
            self.model.predict(df)
            .withColumn("band", _calibration_band())
            .withColumn("factors", factors)
        )
        quantiles = [
            (_clipped_estimate() * col("factors")[index]).alias(f"q{percent}")
            for index, percent in enumerate(self.percents)
        ]
        return banded_df.select(*df.columns, *quantiles)


def _clipped_estimate() -> Column:
    return greatest("estimate", lit(_MIN_ESTIMATE))


def _calibration_band() -> Column:
    size_class = least(floor(log2(1 + _clipped_estimate())), lit(_NUM_SIZE_CLASSES - 1))
    has_history = (col(LAGS[1]) > 0).cast("int")
    return has_history * _NUM_SIZE_CLASSES + size_class
