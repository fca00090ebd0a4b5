"""Tests for the query plan properties that determine how jobs perform on large and skewed inputs."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast import execution
from shelfcast.learning.by_category import filter_by_category, materialize_by_category
from shelfcast.plans.analysis import feature_correlations, monthly_sales_rollup
from shelfcast.plans.baseline_forecasts import forecast_rollup
from shelfcast.plans.evaluation import baseline_backtest, worst_forecast_pairs
from shelfcast.plans.forecast_job import ForecastRun
from shelfcast.plans.preparation import consolidated_sales
from shelfcast.sales_data import SalesData
from shelfcast.sources.folders import Folder
from tests.comparison import assert_same_rows, get_expected_rows, to_sorted_tuples
from tests.inputs import create_df


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def data(spark, input_dirs):
    return SalesData(spark, input_dirs["small"])


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def parse_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_weekly_scan_pushes_down_filters_and_prunes_columns(data, plan_of):
    plan = plan_of(data.weekly)
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*)\nReadSchema: (.*)", plan
    ).groups()
    assert "GreaterThan(quantity,0.0)" in pushed_filters
    assert "LessThan(transaction_date,2023-01-02)" in pushed_filters
    assert "taxes" not in read_schema
    assert "reference_date" not in read_schema


@pytest.mark.parametrize("table", ["features", "baseline"])
def test_features_and_recursive_baseline_use_two_shuffles_and_one_window(
    data, plan_of, table
):
    plan = plan_of(getattr(data, table))
    operators = parse_operators(plan)
    assert (operators.count("Exchange"), operators.count("Window")) == (2, 1)
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_stage_counts_use_single_scan(data, plan_of):
    assert plan_of(data.stage_counts).count("pos_transactions.parquet") == 1


def test_worst_pairs_apply_window_group_limit_before_shuffle(
    spark, input_dirs, plan_of
):
    operators = parse_operators(
        plan_of(worst_forecast_pairs(spark, input_dirs["small"]))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_forecast_job_and_backtest_each_scan_transactions_once(
    spark, input_dirs, plan_of, folder
):
    inputs, write_table, plans = input_dirs["example"], Folder.write_table, []

    def explain_and_write(target, df, *partition_by):
        plans.append(plan_of(df))
        return write_table(target, df, *partition_by)

    with patch.object(Folder, "write_table", explain_and_write):
        run = ForecastRun(SalesData(spark, inputs), folder)
        plans += map(
            plan_of, [run.features(), run.tally(), baseline_backtest(spark, inputs)]
        )
    assert [plan.count("pos_transactions.parquet") for plan in plans] == [
        1,
        0,
        1,
        0,
        0,
        0,
    ]
    assert_same_rows(run.features(), get_expected_rows(inputs, "feature_table"))


def test_sales_are_aggregated_before_store_join(
    without_broadcasts, input_dirs, plan_of
):
    plan = plan_of(monthly_sales_rollup(without_broadcasts, input_dirs["awkward"]))
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)#", plan)
    assert shuffle_keys.index("month_start") < shuffle_keys.index("store_id")


def test_forecast_is_aggregated_before_rollup(spark, input_dirs, plan_of):
    operators = parse_operators(plan_of(forecast_rollup(spark, input_dirs["small"])))
    assert operators.count("Expand") == 1
    assert operators[operators.index("Expand") - 1] == "HashAggregate"


def test_category_filter_uses_partition_pruning(spark, plan_of):
    partitioned_df = materialize_by_category(
        create_df(spark, [("Wine",), ("wine",), ("",), ("a/b",)], "category string")
    )
    assert re.search(
        r"PartitionFilters: .*category_hash#\w+ = ",
        plan_of(filter_by_category(partitioned_df, "")),
    )
    assert to_sorted_tuples(filter_by_category(partitioned_df, ""), "category") == [
        ("",)
    ]


def test_lookup_tables_over_size_limit_are_not_broadcast(
    without_broadcasts, input_dirs, plan_of
):
    features_df = SalesData(without_broadcasts, input_dirs["awkward"]).features
    assert "Broadcast" not in plan_of(features_df)
    assert_same_rows(
        features_df, get_expected_rows(input_dirs["awkward"], "feature_table")
    )


def test_hot_and_null_keys_are_salted_when_lookup_is_too_large_to_broadcast(
    without_broadcasts, monkeypatch
):
    monkeypatch.setattr(execution, "ROWS_PER_SALT", 50)
    without_broadcasts.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = without_broadcasts.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = without_broadcasts.range(3000).selectExpr("id AS key", "-id AS value")
    joined_df = execution.join_lookup(
        skewed_df, lookup_df, "key", measured_bytes=72_000
    )
    assert_same_rows(
        joined_df, skewed_df.join(lookup_df, "key", "left").select("id", "key", "value")
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1500
    )


@pytest.mark.parametrize("job", [consolidated_sales, feature_correlations])
def test_salting_preserves_results(without_broadcasts, monkeypatch, input_dirs, job):
    monkeypatch.setattr(execution, "ROWS_PER_SALT", 5)
    inputs = input_dirs["awkward"]
    assert_same_rows(
        job(without_broadcasts, inputs), get_expected_rows(inputs, job.__name__)
    )
