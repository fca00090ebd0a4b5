"""Weekly sale probability per store-product pair. The demand model never sees zero-sales weeks, so cannot learn it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count_if,
    exp,
    explode,
    least,
    lit,
    log1p,
    size,
    when,
)

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.calendar import horizon_week, weeks_between
from shelfcast.functions.series import sum_columns
from shelfcast.learning.boosting import MOST_MLLIB_ROWS, as_vector
from shelfcast.learning.effects import EFFECT_COLUMNS, TargetEncoder, random_fold
from shelfcast.learning.logistic import fit_weekly_logistic
from shelfcast.operators.horizon import explode_weeks
from shelfcast.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200
PENALTY = 1e-3
RATE_WINDOWS = (4, 13, 52)
ACTIVITY_FEATURES = (
    *(f"log_odds_{window}" for window in RATE_WINDOWS),
    "log_idle_weeks",
    "log_age",
    "missed_sales",
)
_INPUT_COLUMNS = (*ACTIVITY_FEATURES, *EFFECT_COLUMNS, "week")


def buying_habits(weekly: DataFrame, origins: Sequence[date], weeks: int) -> DataFrame:
    """Compute sales frequency and recency features, plus labels, for each series at each forecast origin.

    Returns:
        One row per ``origin`` and series with a prior sale, containing its ``ACTIVITY_FEATURES`` and ``sold_in``,
        the weeks with a sale in the ``weeks``-week horizon starting at the origin.
    """
    weeks_ago = weeks_between("week_start", "origin")
    lag = when(weeks_ago > 0, weeks_ago)
    week = horizon_week("week_start", col("origin"))
    stats_df = (
        weekly.withColumn("origin", explode(lit(list(origins))))
        .groupBy("origin", *SERIES_KEY)
        .agg(
            F.min(lag).alias("idle_weeks"),
            F.max(lag).alias("age"),
            *(
                count_if(lag <= window).alias(f"sales_{window}")
                for window in RATE_WINDOWS
            ),
            array_compact(
                array(
                    *(F.max(when(week == step, step)) for step in range(1, weeks + 1))
                )
            ).alias("sold_in"),
        )
        .filter(col("age").isNotNull())
    )

    def smoothed_rate(window: int) -> Column:
        return (col(f"sales_{window}") + 0.5) / (least("age", lit(window)) + 1)

    max_window = max(RATE_WINDOWS)
    feature_exprs = [
        *(
            F.log(smoothed_rate(window) / (1 - smoothed_rate(window)))
            for window in RATE_WINDOWS
        ),
        F.log(least("idle_weeks", lit(max_window))),
        F.log(least("age", lit(max_window))),
        log1p(smoothed_rate(max_window) * least("idle_weeks", lit(max_window))),
    ]
    feature_cols = [
        expr.alias(name)
        for expr, name in zip(feature_exprs, ACTIVITY_FEATURES, strict=True)
    ]
    return stats_df.select("origin", *SERIES_KEY, *feature_cols, "sold_in")


@dataclass(frozen=True)
class SaleProbabilityModel:
    """Logistic regression on activity features, store and product target encodings, and the horizon week.

    The ``coefficients`` are in that order, followed by the intercept.
    """

    encoder: TargetEncoder
    coefficients: Sequence[float] | None

    @classmethod
    def fit(cls, df: DataFrame, weeks: int, seed: int) -> SaleProbabilityModel:
        """Fit on materialized ``buying_habits`` rows with attributes and fully observed ``weeks``-week horizons."""
        fold = random_fold(SERIES_KEY, seed)
        encoder = TargetEncoder.fit(df, size("sold_in") / weeks, fold)
        encoded_df = encoder.transform(df, fold)
        features = [*ACTIVITY_FEATURES, *EFFECT_COLUMNS]
        num_rows = df.count()
        if num_rows == 0:
            return cls(encoder, None)
        if num_rows > MOST_MLLIB_ROWS:
            series_df = materialize(encoded_df.select(*features, "sold_in"))
            return cls(
                encoder,
                fit_weekly_logistic(
                    series_df, features, weeks, PENALTY, MAX_ITERATIONS
                ),
            )
        horizon_df = encoded_df.select("*", explode_weeks(weeks))
        labelled_df = horizon_df.withColumn(
            "label", array_contains("sold_in", col("week")).cast("double")
        )
        regression = LogisticRegression(regParam=PENALTY, maxIter=MAX_ITERATIONS).fit(
            _assemble_features(labelled_df)
        )
        if regression.summary.totalIterations >= MAX_ITERATIONS:
            log.warning(
                "the sale-chance regression has not converged in %d iterations",
                MAX_ITERATIONS,
            )
        return cls(
            encoder, [*regression.coefficients.toArray().tolist(), regression.intercept]
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``sale_chance`` to rows with activity features, attributes and a ``week``.

        Falls back to the series' own sale rate if there was no training data. Model output is rounded to remove
        floating-point noise caused by task completion order during fitting.
        """
        if self.coefficients is None:
            return df.withColumn(
                "sale_chance", 1 / (1 + exp(-col(f"log_odds_{max(RATE_WINDOWS)}")))
            )
        *weights, intercept = self.coefficients
        logit = (
            sum_columns(
                col(name) * w for name, w in zip(_INPUT_COLUMNS, weights, strict=True)
            )
            + intercept
        )
        probability = F.round(1 / (1 + exp(-logit)), 6).alias("sale_chance")
        return self.encoder.transform(df).select(*df.columns, probability)


def _assemble_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", as_vector(_INPUT_COLUMNS))
