"""Shared fixtures for the Spark session and input datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from shelfcast.cli import get_available_jobs
from shelfcast.session import build_session
from shelfcast.sources.folders import Folder
from tests.inputs import (
    make_edge_case_tables,
    make_three_series,
    make_worked_example,
    write_inputs,
)

pytest.register_assert_rewrite("tests.comparison")


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line(
        "markers", "runs(job, inputs): the job whose rows the fixture `result` holds"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[*]", config) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def input_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    return {
        "small": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"),
        "medium": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "example": write_inputs(
            tmp_path_factory.mktemp("example"), **make_worked_example()
        ),
        "three": write_inputs(tmp_path_factory.mktemp("three"), **make_three_series()),
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, tmp_path / "output")


@pytest.fixture(scope="module")
def module_results(
    request: pytest.FixtureRequest, spark: SparkSession, input_dirs: dict[str, str]
) -> dict[tuple[str, str], Future[pa.Table]]:
    """Run the jobs needed by the module's selected tests concurrently, since each spends most of its time waiting."""

    def run_job(job_name: str, dataset: str) -> pa.Table:
        return get_available_jobs()[job_name](spark, input_dirs[dataset]).toArrow()

    tests = (test for test in request.session.items if test.module is request.module)
    requested_runs = dict.fromkeys(
        mark.args for test in tests for mark in test.iter_markers("runs")
    )
    with ThreadPoolExecutor(4) as pool:
        return {args: pool.submit(run_job, *args) for args in requested_runs}


@pytest.fixture
def result(
    request: pytest.FixtureRequest,
    module_results: dict[tuple[str, str], Future[pa.Table]],
) -> pa.Table:
    return module_results[request.node.get_closest_marker("runs").args].result()


@pytest.fixture
def input_dir(request: pytest.FixtureRequest, input_dirs: dict[str, str]) -> str:
    return input_dirs[request.node.get_closest_marker("runs").args[1]]
