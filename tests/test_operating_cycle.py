"""Tests that the operating cycle is point-in-time correct at each forecast origin, regardless of run order."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from shelfcast.columns import FORECAST_KEY, SERIES_KEY
from shelfcast.plans.operating_cycle import forecast_operating_cycle
from shelfcast.settings import DEFAULTS
from shelfcast.sources.folders import Folder
from shelfcast.sources.forecast_files import ForecastFiles
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.inputs import make_feed_line, products, series, write_inputs

FIRST = date(2023, 1, 16)
SECOND = date(2023, 1, 30)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    duplicate_line = make_feed_line(1, "2023-01-03", (1, 1), "2023-01-02", 6)
    feed = [
        duplicate_line,
        duplicate_line,
        make_feed_line(2, "2023-01-16", (1, 1), "2022-12-26", 4),
        make_feed_line(3, "2023-01-10", (1, 1), "2023-01-16", 8),
        make_feed_line(4, "2023-01-04", (1, 2), "2023-01-03", 9),
        make_feed_line(5, "2023-01-04", (1, 4), "2023-01-03", 1),
    ]
    statuses = {2: "Core", 3: "Discontinued", 4: None}
    return write_inputs(
        tmp_path_factory.mktemp("cycle"),
        pos_transactions=[
            *(
                row
                for product_id in (1, 2, 3)
                for row in series(1, product_id, [2, 4], "2022-12-19")
            ),
            *series(2, 1, [7], "2022-10-17"),
        ],
        products=[*products(1, 3), *products(2, status="Clearing")],
        pos_feed=feed,
        product_updates=[
            {
                "update_id": product_id,
                "changed_at": datetime(2023, 1, 16),
                "product_id": product_id,
                "status": status,
            }
            for product_id, status in statuses.items()
        ],
    )


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    return Folder(spark, tmp_path_factory.mktemp("cycle_output"))


@pytest.fixture(scope="module")
def both(spark, inputs, output):
    return run(spark, inputs, output, FIRST, SECOND)


def run(spark, inputs, output, *origins):
    settings = replace(
        DEFAULTS, cycle_origins=origins, trees=replace(DEFAULTS.trees, trees=1)
    )
    return forecast_operating_cycle(spark, inputs, output.path, settings=settings)


def test_history_reflects_feed_and_product_dimension_as_of_each_origin(both):
    assert both.count() == 5 * 6
    assert to_sorted_tuples(
        both.filter("week = 1"),
        "origin",
        *SERIES_KEY,
        "status",
        "sales_weeks",
        "mean_quantity",
    ) == [
        (FIRST, 1, 1, "Core", 3, 4),
        (FIRST, 1, 3, "Core", 2, 3),
        (FIRST, 2, 1, "Core", 1, 7),
        (SECOND, 1, 1, "Core", 4, 6),
        (SECOND, 1, 2, "Core", 3, 5),
        (SECOND, 1, 4, "Desconhecido", 1, 1),
    ]


def test_skipping_an_origin_does_not_change_the_next(spark, inputs, both, folder):
    assert_same_rows(
        run(spark, inputs, folder, SECOND), both.filter(both.origin == SECOND)
    )


def test_rerunning_earlier_origin_leaves_later_output_unchanged(
    spark, inputs, output, both
):
    def get_other_file_mtimes():
        paths = (
            path
            for path in Path(output.path).rglob("*")
            if f"origin-{FIRST}" not in path.parts
        )
        return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}

    mtimes_before = get_other_file_mtimes()
    rerun_df = run(spark, inputs, output, FIRST)
    assert_same_rows(rerun_df, both.filter(both.origin == FIRST))
    assert get_other_file_mtimes() == mtimes_before
    files = ForecastFiles(output / "operating_cycle" / f"origin-{FIRST}")
    assert (
        to_sorted_tuples(files.read_csv())
        == to_sorted_tuples(files.read_parquet())
        == to_sorted_tuples(rerun_df, *FORECAST_KEY, "quantity")
    )
