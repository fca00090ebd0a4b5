"""Tests that order-dependent operations match single-partition results, even when a group spans many partitions."""

import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from shelfcast.operators.ordering import (
    exact_median,
    latest_per_key,
    with_running_totals,
)
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.inputs import create_df


@pytest.fixture
def sliced_spark(spark):
    """Return a session with AQE partition coalescing disabled, so small inputs still span several partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("group", [[], ["team"]])
def test_running_totals_match_window_aggregates(sliced_spark, group):
    team = when(col("id") % 2 == 0, 50).otherwise(col("id") % 101)
    df = sliced_spark.range(5000).select(
        "id", team.alias("team"), (col("id") % 7).alias("points")
    )
    order_by = [desc("points"), "id"]
    window = Window.partitionBy(*group).orderBy(*order_by)
    assert_same_rows(
        with_running_totals(
            df, group, order_by, {"place": lit(1), "so_far": col("points")}
        ),
        df.withColumns(
            {"place": count("*").over(window), "so_far": F.sum("points").over(window)}
        ),
    )


@pytest.mark.parametrize(
    "values", [[], [3], [1, 1, 5, 9], [1, 2, 2, 2, 8, 9], list(range(101))]
)
def test_exact_median(sliced_spark, values):
    actual = exact_median(
        create_df(sliced_spark, [(value,) for value in values], "x double"), "x"
    )
    assert actual == (statistics.median(values) if values else None)


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        [(1, 5, 1, "old"), (1, 5, 2, None), (1, 4, 9, "older")],
        "key int, at int, id int, text string",
    )
    assert to_sorted_tuples(latest_per_key(df, ["key"], ["at", "id"])) == [
        (1, 5, 2, None)
    ]
