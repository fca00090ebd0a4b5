"""Tests for input loading, the shared scratch folder, and forecast output files."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from shelfcast.plans.baseline_forecasts import forecast_export
from shelfcast.plans.forecast_job import demand_forecast_job
from shelfcast.plans.preparation import (
    clean_transactions,
    consolidated_sales,
    feature_table,
    weekly_sales,
)
from shelfcast.plans.quality import (
    input_validation,
    narrowed_transactions,
    rejected_transactions,
)
from shelfcast.settings import DEFAULTS, Horizon
from shelfcast.sources import scratch
from shelfcast.sources.folders import Folder
from shelfcast.sources.forecast_files import ForecastFiles
from shelfcast.sources.schemas import InputError
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.failures import Interrupted
from tests.inputs import create_df, make_sale, make_worked_example, write_inputs


def rewrite_parquet(path, transform):
    pq.write_table(transform(pq.read_table(path)), path)


def cast_column(table, column, data_type):
    return table.set_column(
        table.column_names.index(column), column, table[column].cast(data_type)
    )


def test_schema_error_reports_both_missing_and_mistyped_columns(spark, tmp_path):
    input_dir = write_inputs(tmp_path, **make_worked_example())
    rewrite_parquet(
        tmp_path / "pos_transactions.parquet",
        lambda table: table.drop_columns("discount"),
    )
    rewrite_parquet(
        tmp_path / "pos_transactions.parquet",
        lambda table: cast_column(table, "quantity", pa.string()),
    )
    with pytest.raises(
        InputError, match="quantity is string, not double; column discount is missing"
    ):
        clean_transactions(spark, input_dir)


@pytest.mark.parametrize("date_type", [pa.string(), pa.timestamp("us")])
def test_jobs_cast_compatible_types_that_validation_rejects(
    spark, tmp_path, input_dirs, date_type
):
    input_dir = write_inputs(tmp_path, **make_worked_example())
    rewrite_parquet(
        tmp_path / "pos_transactions.parquet",
        lambda table: cast_column(table, "transaction_date", date_type),
    )
    rewrite_parquet(
        tmp_path / "products.parquet",
        lambda table: cast_column(table, "produto", pa.int32()),
    )
    assert_same_rows(
        clean_transactions(spark, input_dir),
        clean_transactions(spark, input_dirs["example"]),
    )
    with pytest.raises(InputError, match="transaction_date"):
        input_validation(spark, input_dir)


@pytest.mark.parametrize("register", ["products", "stores"])
@pytest.mark.parametrize(
    "job", [consolidated_sales, feature_table, demand_forecast_job]
)
def test_duplicate_dimension_key_fails_job_before_writing(
    spark, tmp_path, folder, job, register
):
    tables = make_worked_example()
    tables[register].append(tables[register][0])
    with pytest.raises(InputError, match=f"{register}: .* is repeated"):
        job(spark, write_inputs(tmp_path / "input", **tables), folder.path)
    assert not Path(folder.path).exists()


def test_validation_reports_invalid_dimension_keys_instead_of_failing(spark, tmp_path):
    stores = [{"store_id": 1}, {"store_id": 1}, {"store_id": None}, {"store_id": None}]
    input_dir = write_inputs(
        tmp_path, stores=stores, pos_transactions=[make_sale(1, 10, "2022-05-02", 1)]
    )
    report = {
        (table, check): counts
        for table, check, *counts in to_sorted_tuples(
            input_validation(spark, input_dir)
        )
    }
    assert report["stores", "repeated_key"] == [4, 2]
    assert report["stores", "null_key"] == [4, 2]
    assert report["pos_transactions", "unknown_store"] == [1, 0]


def test_table_file_names_are_configurable(spark, tmp_path):
    input_dir = write_inputs(tmp_path, **make_worked_example())
    (tmp_path / "pos_transactions.parquet").rename(tmp_path / "sales_2022.parquet")
    settings = replace(DEFAULTS, table_files={"pos_transactions": "sales_2022.parquet"})
    assert clean_transactions(spark, input_dir, settings=settings).count() == 10


def test_rerun_overwrites_existing_table(spark, input_dirs, folder):
    weekly_sales(spark, input_dirs["example"], folder.path)
    earlier_horizon_settings = replace(DEFAULTS, horizon=Horizon(date(2022, 10, 3)))
    weekly_sales(
        spark, input_dirs["example"], folder.path, settings=earlier_horizon_settings
    )
    assert to_sorted_tuples(
        (folder / "weekly_sales").read_table(), "store_id", "product_id"
    ) == [(2, 11), (9, 10)]


def test_rejected_transactions_are_partitioned_by_reason(spark, input_dirs, folder):
    rejected_transactions(spark, input_dirs["example"], folder.path)
    assert (
        folder / "rejected_transactions" / "reason=excluded_status"
    ).read_table().count() == 4


def test_measures_are_downcast_only_when_all_values_are_in_range(
    spark, tmp_path, folder
):
    sales = [
        make_sale(1, 2, "2022-05-02", 0.1, taxes=None),
        make_sale(1, 2, "2022-05-02", 1, net_value=9.99e99, taxes=None),
    ]
    downcast_df = narrowed_transactions(
        spark, write_inputs(tmp_path / "input", pos_transactions=sales), folder.path
    )
    table_folder = folder / "narrowed_transactions"
    dtypes = dict(table_folder.read_table().dtypes)
    assert table_folder.read_record("_types.json") == dtypes
    assert [dtypes[name] for name in ("store_id", "quantity", "net_value")] == [
        "bigint",
        "float",
        "double",
    ]
    assert dtypes["taxes"] == "double"
    assert to_sorted_tuples(downcast_df, "quantity") == [(0.10000000149011612,), (1,)]


@pytest.mark.parametrize(
    ("limit", "rows", "status"),
    [(15, 15, "within"), (10, 10, "zeros_dropped"), (9, 10, "over")],
)
def test_row_limit_drops_only_zero_forecasts(spark, input_dirs, limit, rows, status):
    exported_df = forecast_export(
        spark, input_dirs["example"], settings=replace(DEFAULTS, row_limit=limit)
    )
    assert to_sorted_tuples(exported_df, "limit_status") == [(status,)] * rows


def test_forecast_files_are_sorted_plainly_formatted_and_fully_overwritten(
    spark, input_dirs, folder
):
    forecast_export(spark, input_dirs["small"], folder.path)
    forecast_export(spark, input_dirs["awkward"], folder.path)
    files = ForecastFiles(folder)
    expected = to_sorted_tuples(files.read_parquet())
    assert expected[0][1] == -(2**63)

    csv_parts = [
        path.read_text().splitlines()
        for path in sorted(Path(files.csv.path).glob("part-*"))
    ]
    assert {header for header, *_ in csv_parts} == {"semana;pdv;produto;quantidade"}
    assert [line for _, *lines in csv_parts for line in lines] == [
        ";".join(map(str, row)) for row in expected
    ]
    assert [
        tuple(row.values()) for row in pq.read_table(files.parquet.path).to_pylist()
    ] == expected


def make_single_cell_df(spark, quantity):
    return create_df(
        spark,
        [(1, 1, 1, quantity)],
        "week long, store_id long, product_id long, quantity long",
    )


@pytest.mark.parametrize("failing_format", ["parquet", "csv"])
def test_failed_write_preserves_previous_csv_and_parquet(spark, folder, failing_format):
    files = ForecastFiles(folder)
    original_write = getattr(DataFrameWriter, failing_format)

    def write_and_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise Interrupted

    files.write(make_single_cell_df(spark, 5), {"run": 1})
    with patch.object(DataFrameWriter, failing_format, write_and_fail), pytest.raises(
        Interrupted
    ):
        files.write(make_single_cell_df(spark, 6), {"run": 2})
    assert (
        to_sorted_tuples(files.read_csv())
        == to_sorted_tuples(files.read_parquet())
        == [(1, 1, 1, 5)]
    )
    assert files.report() == {"run": 1}
    ForecastFiles(folder).write(make_single_cell_df(spark, 7))
    assert (
        to_sorted_tuples(files.read_csv())
        == to_sorted_tuples(files.read_parquet())
        == [(1, 1, 1, 7)]
    )


@pytest.mark.parametrize("moves_done", range(4))
def test_interrupted_commit_never_exposes_mixed_versions_and_completes_on_restart(
    spark, folder, moves_done
):
    files = ForecastFiles(folder)
    original_move = Folder.move
    allowed_moves = iter(range(moves_done))

    def move_or_fail(*args):
        if next(allowed_moves, None) is None:
            raise Interrupted
        original_move(*args)

    files.write(make_single_cell_df(spark, 5))
    with patch.object(Folder, "move", move_or_fail), pytest.raises(Interrupted):
        files.write(make_single_cell_df(spark, 6))
    assert len(folder.find("forecast.*")) < 2 or to_sorted_tuples(
        files.read_csv()
    ) == to_sorted_tuples(files.read_parquet())
    ForecastFiles(folder).finish_switch()
    assert (
        to_sorted_tuples(files.read_csv())
        == to_sorted_tuples(files.read_parquet())
        == [(1, 1, 1, 6)]
    )


def test_claim_rejects_non_empty_folder_without_build_metadata(folder):
    folder.write_record("left_by_someone.json", {})
    with pytest.raises(ValueError, match="does not say what it was built for"):
        folder.claim({"weeks": 5})


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    (path,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_folder = scratch.scratch_folder(spark, "test")
        scoped_folder.write_table(unscoped_df)
    assert not scoped_folder.has_table()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.default_shared_folder(master)


def test_table_without_success_marker_is_recomputed(spark, folder):
    folder.write_table(spark.range(3))
    assert folder.table_once(lambda: spark.range(5)).count() == 3
    (Path(folder.path) / "_SUCCESS").unlink()
    assert folder.table_once(lambda: spark.range(5)).count() == 5


def test_write_table_overwrites_all_partitions_and_marks_success_regardless_of_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    folder = Folder(session, tmp_path / "table")
    for partition_value in (1, 2):
        written_df = folder.write_table(
            session.range(1).selectExpr("id", f"{partition_value} AS part"), ["part"]
        )
    assert to_sorted_tuples(written_df) == [(0, 2)]
    assert folder.has_table()
