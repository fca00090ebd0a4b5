"""Tests for fitting sale probabilities on large numbers of series."""

from unittest.mock import patch

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, expr, floor, lit, pmod, xxhash64

from shelfcast.columns import ATTRIBUTES, FORECAST_KEY
from shelfcast.learning import sale_chance
from shelfcast.learning.logistic import fit_weekly_logistic
from shelfcast.learning.sale_chance import ACTIVITY_FEATURES, SaleProbabilityModel
from shelfcast.operators.horizon import explode_weeks
from shelfcast.sources.scratch import materialize
from tests.comparison import to_sorted_tuples


def test_large_input_bypasses_mllib_and_matches_its_probabilities(spark, monkeypatch):
    columns = {
        name: pmod(xxhash64("id", lit(name)), lit(100)) / 50
        for name in ACTIVITY_FEATURES
    }
    columns |= {
        "store_id": col("id") % 50,
        "product_id": floor(col("id") / 50),
        "log_age": lit(0.7),
    }
    series_df = spark.range(1000, numPartitions=2).withColumns(
        columns | dict.fromkeys(ATTRIBUTES, lit("same"))
    )
    sold_in = expr(
        "filter(sequence(1, 3), week -> pmod(xxhash64(id, week), 100) < 30 * log_odds_4 + 8 * week)"
    )
    train_df = materialize(series_df.withColumn("sold_in", sold_in))

    def fit_and_predict():
        scored_df = SaleProbabilityModel.fit(train_df, 3, 42).predict(
            train_df.select("*", explode_weeks(3))
        )
        return [
            probability
            for *_, probability in to_sorted_tuples(
                scored_df, *FORECAST_KEY, "sale_chance"
            )
        ]

    with patch.object(
        sale_chance,
        "LogisticRegression",
        lambda **kwargs: LogisticRegression(**kwargs, tol=1e-14),
    ):
        expected = fit_and_predict()
    monkeypatch.setattr(sale_chance, "MOST_MLLIB_ROWS", 100)
    with patch.object(
        LogisticRegression,
        "fit",
        side_effect=AssertionError("MLlib was given too many rows"),
    ):
        assert fit_and_predict() == pytest.approx(expected, abs=2e-6)


def test_series_without_sales_have_zero_probability(spark):
    series_df = spark.range(4, numPartitions=1).selectExpr(
        "id / 2 AS age", "CAST(array() AS array<int>) AS sold_in"
    )
    assert fit_weekly_logistic(series_df, ["age"], 2, 1e-3, 10) == [0, 0, float("-inf")]
