"""Tests that lag features of dense series match window-based lags without sorting the gap-filled rows."""

from datetime import date, timedelta

from shelfcast.operators.features import fill_idle_weeks, with_history_features
from shelfcast.plans.preparation import dense_weekly_features
from tests.comparison import to_sorted_tuples
from tests.inputs import create_df

END_DATE = date(2023, 1, 2)
WEEKLY_SCHEMA = "store_id long, product_id long, week_start date, quantity_sum double"


def test_no_sort_or_shuffle_after_gap_filling(spark, input_dirs):
    plan = (
        dense_weekly_features(spark, input_dirs["awkward"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    post_fill_plan, pre_fill_plan = plan.split("Generate explode")
    assert not any(
        operator in post_fill_plan for operator in ("Sort", "Window", "Exchange")
    )
    assert (pre_fill_plan.count("Sort ["), pre_fill_plan.count("Window [")) == (1, 1)


def test_lags_match_window_lags_for_all_gap_patterns_and_nulls(spark):
    week_starts = [END_DATE - timedelta(weeks=week) for week in range(1, 9)]
    gap_pattern_rows = [
        (1, bitmask, week_start, week + 0.1)
        for bitmask in range(1 << len(week_starts))
        for week, week_start in enumerate(week_starts)
        if bitmask >> week & 1
    ]
    null_rows = [
        (None, None, week_starts[7], 2.0),
        (None, None, week_starts[5], None),
        (None, 1, week_starts[6], 0.0),
    ]
    for weekly_df in (
        create_df(spark, [*gap_pattern_rows, *null_rows], WEEKLY_SCHEMA),
        create_df(spark, [], WEEKLY_SCHEMA),
    ):
        actual_df = with_history_features(
            fill_idle_weeks(weekly_df, END_DATE, with_recent=True), has_recent=True
        )
        expected_df = with_history_features(fill_idle_weeks(weekly_df, END_DATE))
        assert actual_df.dtypes == expected_df.dtypes
        assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)
