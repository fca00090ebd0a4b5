"""Tests for top-down forecast allocation, discount effects, planner consensus and exact spike thresholds."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from shelfcast.learning.consensus import solve_minimax
from shelfcast.operators.diagnostics import demand_spikes
from shelfcast.plans.analysis import discount_response
from shelfcast.plans.baseline_forecasts import top_down_forecast
from shelfcast.plans.evaluation import planner_consensus
from tests.comparison import to_sorted_tuples
from tests.inputs import (
    create_df,
    make_feed_line,
    planner_entries,
    products,
    make_sale,
    series,
    write_inputs,
)


def test_remaining_units_are_allocated_by_largest_remainder_then_lowest_store_id(
    spark, tmp_path
):
    equal = [
        row
        for store_id in (3, 1, 2)
        for row in series(store_id, 1, [13.33], "2022-12-26")
    ]
    unequal = [
        row
        for store_id, units in ((1, 2), (2, 7), (3, 11))
        for row in series(store_id, 2, [units], "2022-12-26")
    ]
    zero_weight = series(1, 3, [0.004], "2022-12-26")
    inputs = write_inputs(
        tmp_path,
        pos_transactions=equal + unequal + zero_weight,
        products=products(1, 2, 3),
    )
    first_week_df = top_down_forecast(spark, inputs).where("week = 1")
    assert to_sorted_tuples(
        first_week_df, "product_id", "store_id", "product_forecast", "quantity"
    ) == [
        *((1, store_id, 10, units) for store_id, units in ((1, 4), (2, 3), (3, 3))),
        *((2, store_id, 5, units) for store_id, units in ((1, 0), (2, 2), (3, 3))),
        (3, 1, 0, 0),
    ]


def test_discount_slope_uses_only_within_store_variation(spark, tmp_path):
    # Ten percentage points of discount double the quantity in both stores, although the larger store discounts less.
    weeks = [
        (1, "2022-03-07", 100, 0),
        (1, "2022-03-14", 200, 1),
        (2, "2022-03-07", 1, 5),
        (2, "2022-03-14", 2, 6),
    ]
    sales = [
        make_sale(store_id, 1, day, units, discount=float(discount))
        for store_id, day, units, discount in weeks
    ]
    sales += [make_sale(3, 1, "2022-03-07", 50), *series(1, 2, [1, 2, 3])]
    inputs = write_inputs(tmp_path, pos_transactions=sales, products=products(1, 2))
    slope = round(10 * math.log(2), 5)
    assert to_sorted_tuples(discount_response(spark, inputs)) == [
        (1, 5, 3, 4, slope, 0),
        (2, 3, 1, 3, None, None),
    ]


def test_consensus_weights_are_no_worse_than_grid_search(spark, tmp_path, folder):
    rng = random.Random(5)
    keys = list(product((1, 2, 3), range(40)))
    actuals = np.array([rng.randint(1, 30) for _ in keys])
    forecasts = np.array(
        [
            [max(0, actual + rng.randint(-noise, noise)) for noise in (4, 6, 9, 9)]
            for actual in actuals
        ]
    )
    forecasts[0, 3] = 10**9
    feed = [
        make_feed_line(
            i,
            "2023-02-01",
            (store_id, 1),
            f"2023-01-{7 * week - 5:02}",
            float(actuals[i]),
        )
        for i, (week, store_id) in enumerate(keys)
    ]
    entries = [
        (name, *key, 1, float(row[i]))
        for key, row in zip(keys, forecasts)
        for i, name in enumerate("abcd")
    ]
    tables = {
        "products": products(1),
        "pos_feed": feed,
        "planner_forecasts": planner_entries(*entries),
    }
    consensus = (
        planner_consensus(
            spark, write_inputs(tmp_path / "input", **tables), folder.path
        )
        .toArrow()
        .to_pandas()
    )

    grid = (
        np.array([(a, b, 100 - a - b, 0) for a in range(101) for b in range(101 - a)])
        / 100
    )
    errors = np.abs(
        forecasts[:80] @ np.vstack([consensus["weight"], grid]).T - actuals[:80, None]
    ).sum(axis=0)
    assert consensus["weight"].min() >= 0
    assert consensus["weight"].sum() == pytest.approx(1, abs=1e-12)
    assert consensus["consensus_fit_wmape"][0] == pytest.approx(
        errors[0] / actuals[:80].sum()
    )
    assert errors[0] <= errors.min() + 1e-4 * actuals[:80].sum()
    saved_rows = to_sorted_tuples(
        (folder / "planner_consensus").read_table(), "week", "store_id", "quantity"
    )
    assert (
        saved_rows
        == [
            (*key, pytest.approx(mean))
            for key, mean in zip(keys, forecasts @ consensus["weight"])
        ][80:]
    )


def test_consensus_is_empty_without_planners(spark, input_dirs):
    assert planner_consensus(spark, input_dirs["empty"]).isEmpty()


def test_solve_minimax_finds_optimum_of_two_intersecting_planes():
    weights, objective = solve_minimax(np.array([[3.0, 1.0], [0.0, 4.0]]))
    assert (*weights, objective) == pytest.approx((0.5, 0.5, 2))


def test_spike_threshold_is_exact_across_magnitudes(spark):
    rows = [
        (
            power,
            offset,
            date(2022, 1, 3) + timedelta(weeks=week),
            Decimal(units * 10**power) + Decimal(hundredths) / 100,
        )
        for power, offset in product((0, 11, 12, 15, 24), (0, 1))
        for week, (units, hundredths) in enumerate(
            [(2, 0), (2, 0), (2, 0), (6, 0), (9, offset)]
        )
    ]
    weekly_df = create_df(
        spark,
        rows,
        "store_id long, product_id long, week_start date, quantity_sum decimal(28,2)",
    )
    assert to_sorted_tuples(demand_spikes(weekly_df), "store_id", "product_id") == [
        (power, 1) for power in (0, 11, 12, 15, 24)
    ]
