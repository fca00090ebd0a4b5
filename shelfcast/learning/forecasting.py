"""Forecasting future weeks with the demand model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.calendar import calendar_features
from shelfcast.functions.series import history_features, recent_value_columns
from shelfcast.learning.model import DemandModel
from shelfcast.operators.recursion import Predictor, recursive_forecast


def make_predictor(model: DemandModel) -> Predictor:
    """Build a predictor for states already encoded by ``model``. Calendar features are based on the week's Monday."""
    features = calendar_features("week_start") | history_features(
        recent_value_columns()
    )
    return lambda states_df: model.score(states_df.withColumns(features))


def model_forecast(
    model: DemandModel,
    enriched_states_df: DataFrame,
    num_weeks: int,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Run ``recursive_forecast`` on states enriched with attributes, and add the history features used for each row.

    Store-product pairs are encoded once; all weeks are then scored in a single pass.
    """
    forecast_df = recursive_forecast(
        model.encode(enriched_states_df),
        num_weeks,
        make_predictor(model),
        passthrough_cols,
    )
    return forecast_df.withColumns(history_features(recent_value_columns()))
