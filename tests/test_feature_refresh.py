"""Tests that a feature refresh bounds the data per task regardless of history size and batch size."""

import re
from unittest.mock import patch

import pytest

from shelfcast import execution, sales_data
from shelfcast.columns import WEEKLY_KEY
from shelfcast.incremental.features import FeatureTable
from shelfcast.incremental.partitioning import BY_STORE
from shelfcast.incremental.tables import KeyedTable
from shelfcast.incremental.weekly import WeeklyTable
from shelfcast.plans.maintenance import feature_table_refresh
from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import TRANSACTIONS
from tests.comparison import assert_same_rows, get_expected_rows


@pytest.fixture(scope="module")
def awkward(input_dirs):
    return input_dirs["awkward"]


@pytest.fixture(scope="module")
def large_refresh(spark, awkward, tmp_path_factory):
    """Run a refresh with the history split across three tasks and the batch across many.

    Return the result DataFrame, the physical plan of each write and the output directory.
    """
    session = spark.newSession()
    output_dir = tmp_path_factory.mktemp("refresh")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    transaction_bytes = sales_data.SalesData(session, awkward).tables.size(TRANSACTIONS)
    plans = []
    original_write_table = Folder.write_table

    def capture_plan_and_write(folder, df, *partition_by):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write_table(folder, df, *partition_by)

    with (
        patch.object(sales_data, "TRANSACTION_BYTES_PER_TASK", transaction_bytes // 2),
        patch.object(execution, "HASHED_KEYS_PER_TASK", 8),
        patch.object(Folder, "write_table", capture_plan_and_write),
    ):
        return (
            feature_table_refresh(session, awkward, str(output_dir)),
            plans,
            output_dir,
        )


def test_multi_task_refresh_handles_null_keys_and_duplicate_lines(
    large_refresh, awkward
):
    result_df, _, _ = large_refresh
    assert_same_rows(result_df, get_expected_rows(awkward, "feature_table_refresh"))


def test_key_lookups_use_shuffled_hash_join_with_partitions_scaled_to_batch_size(
    large_refresh,
):
    result_df, (*_, merge_plan, refresh_plan), _ = large_refresh
    changed_week_count = result_df.filter("change <> 'shifted'").count()
    for plan in (merge_plan, refresh_plan):
        assert set(re.findall(r"(\w+Join) .*LeftSemi", plan)) == {"ShuffledHashJoin"}
        assert (
            min(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)))
            > changed_week_count // 8
        )


def test_feature_snapshot_is_repartitioned_and_writes_one_file_per_task(large_refresh):
    _, (_, snapshot_plan, *_), output_dir = large_refresh
    assert ", 32), REPARTITION_BY_NUM" in snapshot_plan
    assert snapshot_plan.count("Window [") == 1
    task_ids = [
        path.name.split("-")[1]
        for path in output_dir.glob("*/features/*snapshot*/*/part-*")
    ]
    assert len(task_ids) == len(set(task_ids)) > 1


def test_feature_table_lookups_use_existing_store_bucketing(spark, awkward, folder):
    data = sales_data.SalesData(spark, awkward)
    KeyedTable.starting_with(data.features, folder / "features", WEEKLY_KEY, BY_STORE)
    weekly_table = WeeklyTable(folder / "weekly", data.weekly, BY_STORE)
    features = FeatureTable(
        folder / "features", weekly_table, data.products, data.stores
    )
    weekly_table.merge("feed", data.feed_deliveries.filter("store_id = 9"))
    features.refresh()
    expected_df = spark.createDataFrame(
        get_expected_rows(awkward, "feature_table_refresh")
    ).filter("store_id = 9")
    assert_same_rows(features.changes("feed").select(expected_df.columns), expected_df)
