"""Tests that incremental tables reach the same state regardless of batching, replays or interruptions."""

import re
from datetime import date, datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, pmod

from shelfcast.incremental.catalog import ProductCatalog
from shelfcast.incremental.features import FeatureTable
from shelfcast.incremental.forecasts import AdjustedForecast, upsert_planner_entries
from shelfcast.incremental.partitioning import Partitioning
from shelfcast.incremental.tables import CompactedTable, KeyedTable
from shelfcast.incremental.weekly import WeeklyTable
from shelfcast.operators.features import feature_table
from shelfcast.plans import maintenance
from shelfcast.sales_data import SalesData
from shelfcast.settings import Horizon, Settings
from shelfcast.sources.schemas import PRODUCT_UPDATES
from shelfcast.streaming.jobs import stream_forecast_accuracy
from tests.comparison import assert_same_rows, get_expected_rows, to_sorted_tuples
from tests.failures import Interrupted, interrupted_at
from tests.inputs import (
    append_feed_file,
    create_df,
    make_feed_line,
    products,
    series,
    make_worked_example,
    write_inputs,
)


@pytest.fixture(scope="module")
def awkward(input_dirs):
    return input_dirs["awkward"]


@pytest.fixture(scope="module")
def data(spark, awkward):
    return SalesData(spark, awkward)


def entries(spark, *rows):
    return create_df(spark, rows, "key int, value string")


def test_keyed_table_applies_each_batch_once_across_snapshots(spark, folder):
    table = KeyedTable(folder, ["key"], entries(spark).schema, snapshot_every=2)
    assert to_sorted_tuples(table.read()) == []
    table.upsert("first", entries(spark, (1, "a"), (2, "b"), (3, "c")))
    table.upsert("second", entries(spark, (1, "A")), deletions=entries(spark, (2, "b")))
    table.upsert(
        "third", entries(spark, (2, "back")), deletions=entries(spark, (3, "c"))
    )
    table.upsert("first", entries(spark, (1, "replayed")))
    assert to_sorted_tuples(table.read()) == [(1, "A"), (2, "back")]
    assert to_sorted_tuples(
        table.read(matching=entries(spark, (2, ""), (3, "")).select("key"))
    ) == [(2, "back")]
    assert table.batches() == ["first", "second", "third"]
    assert len(folder.find("*snapshot*")) == 1


def test_snapshot_rewrites_only_changed_partitions_and_lookup_prunes_partitions(
    spark, folder, capsys
):
    def open_table():
        return KeyedTable(
            folder,
            ["key"],
            entries(spark).schema,
            Partitioning("key", lambda key: key),
            1,
        )

    open_table().upsert("first", entries(spark, (1, "a"), (2, "b"), (3, "c")))
    open_table().upsert(
        "second", entries(spark, (1, "A")), deletions=entries(spark, (2, "b"))
    )
    assert to_sorted_tuples(open_table().read()) == [(1, "A"), (3, "c")]
    assert [path.split("-", 1)[1] for path in folder.find("*snapshot*/partition=*")][
        3:
    ] == [
        "snapshot-3/partition=1",
        "snapshot-3/partition=2",
    ]
    open_table().read(entries(spark, (3, "")).select("key")).explain("formatted")
    assert re.findall(
        r"PartitionFilters: .*partition#\d+ = (\d)", capsys.readouterr().out
    ) == ["3"]


def test_lines_are_deduplicated_after_ledger_is_compacted_by_id_range(
    spark, tmp_path, folder
):
    feed = [
        make_feed_line(line_id, "2023-01-03", (1, 10), "2023-01-02", 1)
        for line_id in (1, 2, 2**24, 2**24 + 1)
    ]
    data = SalesData(
        spark, write_inputs(tmp_path / "input", products=products(10), pos_feed=feed)
    )
    with patch(
        "shelfcast.incremental.weekly.CompactedTable",
        partial(CompactedTable, snapshot_every=2),
    ):
        for batch_id, line_ids in enumerate(
            [(1,), (1, 2**24), (1, 2, 2**24, 2**24 + 1)]
        ):
            table = WeeklyTable(folder, data.weekly)
            table.merge(
                str(batch_id),
                data.feed_deliveries.filter(col("line_id").isin(*line_ids)),
            )
    assert len(folder.find("lines/*snapshot*/partition=*")) == 2
    assert to_sorted_tuples(table.read(), "quantity_sum") == [(4,)]


@pytest.mark.parametrize(
    "job", [maintenance.forecast_override_merge, stream_forecast_accuracy]
)
def test_saved_forecast_rejects_mismatched_horizon_or_history(
    spark, input_dirs, folder, job
):
    job(spark, input_dirs["example"], folder.path)
    with pytest.raises(
        ValueError, match="built for horizon .*2023-01-02.*, not .*2023-01-09"
    ):
        job(
            spark,
            input_dirs["example"],
            folder.path,
            settings=Settings(horizon=Horizon(date(2023, 1, 9))),
        )
    with pytest.raises(ValueError, match="built for transaction_bytes"):
        job(spark, input_dirs["awkward"], folder.path)


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, folder):
    table = KeyedTable.starting_with(entries(spark, (1, "a")), folder, ["key"])
    table.upsert("change", entries(spark, (1, "torn"), (2, "torn")))
    next(Path(folder.path).glob("*-change/_SUCCESS")).unlink()
    table = KeyedTable.starting_with(entries(spark), folder, ["key"])
    assert to_sorted_tuples(table.read()) == [(1, "a")]
    table.upsert("change", entries(spark, (1, "whole")))
    assert to_sorted_tuples(table.read()) == [(1, "whole")]


def test_weekly_merge_deduplicates_lines_across_overlapping_and_interrupted_batches(
    data, awkward, folder
):
    def make_batch(excluded_remainder):
        return data.feed_deliveries.filter(
            pmod("line_id", lit(3)) != excluded_remainder
        )

    WeeklyTable(folder, data.weekly).merge("c", make_batch(2))
    with interrupted_at("weeks"), pytest.raises(Interrupted):
        WeeklyTable(folder, data.weekly).merge("a", make_batch(0))
    table = WeeklyTable(folder, data.weekly)
    table.merge("b", make_batch(1))
    table.merge("c", make_batch(2))
    assert_same_rows(table.read(), get_expected_rows(awkward, "weekly_sales_merge"))


def test_merge_job_processes_only_new_feed_lines(spark, tmp_path, folder):
    first_line = make_feed_line(1, "2023-01-03", (1, 10), "2022-10-03", 1)
    input_dir = write_inputs(
        tmp_path / "input", **make_worked_example(), pos_feed=[first_line]
    )
    maintenance.weekly_sales_merge(spark, input_dir, folder.path)
    append_feed_file(
        input_dir,
        [first_line, make_feed_line(2, "2023-01-04", (1, 10), "2022-10-03", 5)],
    )
    changed_df = maintenance.weekly_sales_merge(spark, input_dir, folder.path).filter(
        "change <> 'unchanged'"
    )
    assert to_sorted_tuples(
        changed_df, "quantity_sum", "first_sale_date", "change"
    ) == [(8, date(2022, 10, 3), "updated")]


def test_feature_refresh_matches_full_rebuild_after_merge_and_restatement(data, folder):
    weekly_table = WeeklyTable(folder / "weekly", data.weekly)
    features = FeatureTable(
        folder / "features", weekly_table, data.products, data.stores
    )
    weekly_table.merge("feed", data.feed_deliveries)
    weekly_table.restate(
        "register",
        data.transactions,
        data.products.filter("product_id % 2 = 0"),
        date(2023, 1, 2),
    )
    features.refresh()
    features.refresh()
    assert_same_rows(
        features.read(),
        feature_table(weekly_table.read().drop("change"), data.products, data.stores),
    )


def test_late_arriving_sale_shifts_lags_of_only_next_four_rows(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        pos_transactions=[*series(1, 1, range(1, 9)), *series(2, 1, range(1, 9))],
        products=products(1),
        pos_feed=[make_feed_line(1, "2023-01-03", (1, 1), "2022-10-11", 10)],
    )
    changed_rows = to_sorted_tuples(
        maintenance.feature_table_refresh(spark, input_dir),
        "store_id",
        "week_start",
        "change",
    )
    assert [(store_id, change) for store_id, _, change in changed_rows] == [
        (1, "updated"),
        *[(1, "shifted")] * 4,
    ]


def test_restatement_matches_rebuild_with_new_products_and_is_idempotent(
    spark, data, awkward, folder
):
    rebuilt_data = SalesData(spark, awkward)
    rebuilt_data.sellable = data.products.filter("product_id % 2 = 0")
    table = WeeklyTable(folder, data.weekly)
    for batch_id in ("first", "second"):
        table.restate(
            batch_id, data.transactions, rebuilt_data.sellable, date(2023, 1, 2)
        )
    assert to_sorted_tuples(table.changes("first").select("change").distinct()) == [
        ("deleted",),
        ("inserted",),
    ]
    assert table.changes("second").isEmpty()
    assert_same_rows(table.read().drop("change"), rebuilt_data.weekly)


def test_out_of_order_product_update_does_not_overwrite_newer_data(
    data, awkward, folder
):
    updates_df = data.tables.read(PRODUCT_UPDATES)
    catalog = ProductCatalog(folder, data.product_register)
    is_newer = col("changed_at") > lit(datetime(2023, 1, 5, 6).isoformat()).cast(
        "timestamp_ntz"
    )
    catalog.apply("newer", updates_df.filter(is_newer))
    catalog.apply("older", updates_df.filter(~is_newer))
    assert_same_rows(
        catalog.read(), get_expected_rows(awkward, "product_catalog_upsert")
    )


def test_planner_upsert_does_not_depend_on_arrival_order(data, awkward, folder):
    for parity in (1, 0):
        batch_df = data.planner_entries.filter(col("entry_id") % 2 == parity)
        current_df = upsert_planner_entries(folder, f"part-{parity}", batch_df, weeks=5)
    assert_same_rows(current_df, get_expected_rows(awkward, "planner_forecast_upsert"))
    quarantined_df = data.spark.read.parquet(f"{folder.path}/quarantine/*")
    expected_errors = (
        get_expected_rows(awkward, "planner_entry_faults")
        .select(["entry_id", "fault"])
        .drop_null()
    )
    assert to_sorted_tuples(quarantined_df, "entry_id", "reason") == to_sorted_tuples(
        expected_errors
    )


def test_repeated_overrides_preserve_baseline_quantity(spark, folder):
    def make_forecast_df(*rows):
        return create_df(
            spark,
            rows,
            "week bigint, store_id bigint, product_id bigint, quantity bigint",
        )

    forecast = AdjustedForecast(folder, make_forecast_df((1, 1, 1, 5), (2, 1, 1, 6)))
    forecast.override("monday", make_forecast_df((1, 1, 1, 9), (3, 1, 1, 9)))
    forecast.override("tuesday", make_forecast_df((1, 1, 1, 0), (3, 1, 1, 2)))
    assert to_sorted_tuples(
        forecast.read(), "week", "quantity", "baseline_quantity", "change"
    ) == [
        (1, 0, 5, "updated"),
        (2, 6, 6, "unchanged"),
        (3, 2, None, "inserted"),
    ]


def test_reforecast_preserves_other_origin_partitions(spark, input_dirs, folder):
    versions_folder = folder / "forecast_versions"
    for origin in ("2022-12-26", "2023-01-09"):
        (versions_folder / f"origin={origin}").write_table(
            create_df(spark, [(7, 7)], "store_id long, product_id long")
        )
    maintenance.rolling_reforecast(spark, input_dirs["example"], folder.path)
    assert to_sorted_tuples(versions_folder.read_table().groupBy("origin").count()) == [
        (date(2022, 12, 26), 1),
        (date(2023, 1, 2), 15),
        (date(2023, 1, 9), 15),
    ]
