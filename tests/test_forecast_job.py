"""End-to-end tests for the forecast job: outputs, data leakage and restarts."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.columns import FORECAST_KEY, SERIES_KEY
from shelfcast.plans.forecast_job import (
    ForecastRun,
    demand_forecast_job,
    forecast_job_resume,
)
from shelfcast.sales_data import SalesData
from shelfcast.settings import DEFAULTS, SearchBudget
from shelfcast.sources.folders import Folder
from shelfcast.sources.forecast_files import ForecastFiles
from tests.comparison import (
    assert_same_rows,
    get_expected_rows,
    run_sql,
    to_sorted_tuples,
)
from tests.failures import Interrupted, interrupted_at
from tests.inputs import make_worked_example, write_inputs

SHORT_SEARCH = replace(
    DEFAULTS, search=SearchBudget(trials=4, probe_rounds=1, patience=2, max_rounds=3)
)


@pytest.fixture(scope="module")
def small(input_dirs):
    return input_dirs["small"]


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    return Folder(spark, tmp_path_factory.mktemp("unbroken"))


@pytest.fixture(scope="module")
def forecast(spark, small, output) -> pa.Table:
    return demand_forecast_job(
        spark, small, output.path, settings=SHORT_SEARCH
    ).toArrow()


def get_modification_times(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder.path).rglob("*")
        if path.is_file()
    }


def test_forecast_covers_all_active_pairs_and_correlates_with_history(forecast, small):
    assert to_sorted_tuples(forecast, *FORECAST_KEY) == to_sorted_tuples(
        get_expected_rows(small, "forecast_scaffold"), *FORECAST_KEY
    )
    forecast_pdf = forecast.to_pandas()
    assert (forecast_pdf["quantity"] >= 0).all()
    historical_means = (
        get_expected_rows(small, "feature_table")
        .to_pandas()
        .groupby(list(SERIES_KEY))["quantity_sum"]
        .mean()
    )
    first_week_pdf = forecast_pdf[forecast_pdf["week"] == 1].join(
        historical_means, on=list(SERIES_KEY)
    )
    assert (
        first_week_pdf["quantity"].rank().corr(first_week_pdf["quantity_sum"].rank())
        > 0.8
    )


def test_csv_parquet_and_report_match_returned_forecast(spark, forecast, small, output):
    files = ForecastFiles(output)
    assert (
        to_sorted_tuples(files.read_csv())
        == to_sorted_tuples(files.read_parquet())
        == to_sorted_tuples(forecast)
    )
    report = ForecastRun(SalesData(spark, small, SHORT_SEARCH), output).report()
    assert report["stage_rows"] == dict(
        to_sorted_tuples(get_expected_rows(small, "stage_counts"))
    )
    assert report["row_limit"] == {
        "status": "within",
        "rows_before": len(forecast),
        "rows_after": len(forecast),
    }
    assert report["model"]["holdout_wmape"] < report["model"]["median_wmape"]


def test_rerunning_completed_job_is_idempotent(spark, forecast, small, output):
    initial_mtimes = get_modification_times(output)
    assert_same_rows(
        demand_forecast_job(spark, small, output.path, settings=SHORT_SEARCH), forecast
    )
    assert get_modification_times(output) == initial_mtimes


def test_resumed_job_matches_uninterrupted_run(spark, forecast, small):
    resumed_df = forecast_job_resume(spark, small, settings=SHORT_SEARCH)
    assert_same_rows(resumed_df.drop("made_in_run"), forecast)
    assert sorted(set(to_sorted_tuples(resumed_df, "week", "made_in_run"))) == [
        (1, 3),
        (2, 3),
        (3, 4),
        (4, 4),
        (5, 4),
    ]


def test_failed_run_publishes_nothing_and_preserves_completed_steps(
    spark, input_dirs, folder
):
    settings = replace(SHORT_SEARCH, row_limit=1)
    with interrupted_at("week-2"), pytest.raises(Interrupted):
        demand_forecast_job(
            spark, input_dirs["awkward"], folder.path, settings=settings
        )
    assert folder.find("*") == ["work"]
    completed_mtimes = {
        path: mtime
        for path, mtime in get_modification_times(folder).items()
        if "week-2" not in path.parts
    }

    run = ForecastRun(SalesData(spark, input_dirs["awkward"], settings), folder)
    assert_same_rows(
        run.publish(), run.forecast().where("quantity > 0").drop("made_in_run")
    )
    assert sorted(set(to_sorted_tuples(run.forecast(), "week", "made_in_run"))) == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 2),
    ]
    assert run.report()["row_limit"]["status"] == "over"
    assert completed_mtimes.items() <= get_modification_times(folder).items()


def test_forecast_ignores_rejected_sales_future_sales_and_unused_columns(
    spark, forecast, small, tmp_path
):
    queries_by_table = {
        "pos_transactions": """
            SELECT * REPLACE (-1 AS discount, quantity * 50 AS quantity) FROM pos_transactions
            UNION ALL SELECT * REPLACE (DATE '2023-01-02' AS transaction_date) FROM pos_transactions
            UNION ALL SELECT * REPLACE (7 AS taxes, DATE '2020-01-01' AS reference_date) FROM pos_transactions
        """,
        "products": "SELECT * REPLACE ('changed' AS descricao) FROM products",
        "stores": "SELECT * REPLACE (1 AS zipcode) FROM stores",
    }
    for table, sql in queries_by_table.items():
        pq.write_table(run_sql(small, sql), tmp_path / f"{table}.parquet")
    assert_same_rows(
        demand_forecast_job(spark, str(tmp_path), settings=SHORT_SEARCH), forecast
    )


def test_work_folder_changes_with_inputs_or_settings(spark, tmp_path, folder):
    def get_work_path(settings=DEFAULTS):
        return SalesData(spark, input_dir, settings).work_folder(folder).path

    input_dir = write_inputs(tmp_path / "input", **make_worked_example())
    original_path = get_work_path()
    assert get_work_path() == original_path != get_work_path(replace(DEFAULTS, seed=1))
    write_inputs(tmp_path / "input", **make_worked_example() | {"stores": []})
    assert get_work_path() != original_path
