"""Tests for the command-line interface and settings validation."""

from datetime import date

import pytest

from shelfcast.cli import parse_arguments, run_job
from shelfcast.settings import DEFAULTS, Horizon, SearchBudget, Settings, TreeSettings
from shelfcast.sources.forecast_files import ForecastFiles
from tests.comparison import to_sorted_tuples


def test_uses_default_settings_without_options():
    assert (
        parse_arguments(["demand_forecast_job", "--input", "sales"]).settings
        == DEFAULTS
    )


def test_parses_training_options_into_settings():
    options = "--trees 80 --learning-rate 0.05 --rows-per-task 900 --label-horizons 8 --pruning every_round"
    settings = parse_arguments(
        ["sale_chance_forecast", "--input", "sales", *options.split()]
    ).settings
    assert (
        settings.trees.trees,
        settings.trees.learning_rate,
        settings.trees.rows_per_task,
    ) == (80, 0.05, 900)
    assert (
        settings.sale_chance_horizons,
        settings.backtests,
        settings.search.pruning,
    ) == (8, 3, "every_round")


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["--start", "2023-01-03"], "2023-01-03 is a Tuesday"),
        (["--model-dir", "models"], "does not use a saved model"),
    ],
)
def test_invalid_options_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        parse_arguments(["forecast_scaffold", "--input", "sales", *arguments])
    assert message in capsys.readouterr().err


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (Horizon, {"start": date(2023, 1, 1)}),
        (Horizon, {"weeks": 0}),
        (TreeSettings, {"num_leaves": 1}),
        (SearchBudget, {"probe_rounds": 31}),
        (SearchBudget, {"pruning": "never"}),
        (Settings, {"train_share": 1.2}),
        (Settings, {"active_quarter": 5}),
    ],
)
def test_rejects_invalid_settings(kind, values):
    with pytest.raises(ValueError):
        kind(**values)


def test_run_job_writes_result_when_job_does_not_write_output(
    spark, input_dirs, folder
):
    arguments = [
        "active_pairs",
        "--input",
        input_dirs["example"],
        "--output",
        folder.path,
        "--active-quarter",
        "3",
    ]
    run_job(spark, parse_arguments(arguments))
    assert to_sorted_tuples(
        (folder / "active_pairs").read_table(), "store_id", "product_id"
    ) == [(9, 10)]


def test_run_job_passes_output_dir_when_job_writes_output(spark, input_dirs, folder):
    arguments = [
        "forecast_export",
        "--input",
        input_dirs["example"],
        "--output",
        folder.path,
        "--weeks",
        "2",
    ]
    run_job(spark, parse_arguments(arguments))
    assert ForecastFiles(folder).read_csv().count() == 6
