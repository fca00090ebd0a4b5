"""Tests that streaming jobs match batch results despite out-of-order records, duplicates and restarts after failure."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import date_add

from shelfcast.columns import HISTORY_FEATURES, SERIES_KEY
from shelfcast.functions.calendar import calendar_features
from shelfcast.learning.model import DemandModel
from shelfcast.sales_data import SalesData
from shelfcast.settings import DEFAULTS
from shelfcast.sources.folders import Folder
from shelfcast.streaming import jobs
from tests.comparison import assert_same_rows, get_expected_rows, to_sorted_tuples
from tests.failures import interrupted_at
from tests.inputs import (
    make_edge_case_tables,
    append_feed_file,
    make_feed_line,
    make_worked_example,
    write_inputs,
)

ONE_FILE_PER_BATCH = replace(
    DEFAULTS, feed_batch_bytes=1, trees=replace(DEFAULTS.trees, trees=3)
)


def run_with_a_failure(spark, job, failing_table, tmp_path):
    """Stream a shuffled feed as three overlapping files, fail a table write in the second micro-batch, then restart."""
    tables = make_edge_case_tables()
    feed = tables.pop("pos_feed")
    random.Random(3).shuffle(feed)
    input_dir = write_inputs(tmp_path / "input", **tables, pos_feed=feed[:400])
    output_dir = str(tmp_path / "output")
    job(spark, input_dir, output_dir, settings=ONE_FILE_PER_BATCH)
    append_feed_file(input_dir, feed[300:700])
    append_feed_file(input_dir, feed[700:] + feed[:50])
    with interrupted_at(failing_table), pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        job(spark, input_dir, output_dir, settings=ONE_FILE_PER_BATCH)
    return input_dir, job(spark, input_dir, output_dir, settings=ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    ("job", "failing_table"),
    [
        (jobs.stream_feed_ingest, "quarantine"),
        (jobs.stream_weekly_sales, "weeks"),
        (jobs.stream_closed_weeks, "closed"),
        (jobs.stream_series_state, "state"),
        (jobs.stream_forecast_accuracy, "scores"),
        (jobs.stream_forecast_overruns, "alerts"),
    ],
)
def test_stream_recovers_from_failure(spark, tmp_path, job, failing_table):
    input_dir, streamed_df = run_with_a_failure(spark, job, failing_table, tmp_path)
    assert_same_rows(streamed_df, get_expected_rows(input_dir, job.__name__))


def test_stream_scoring_matches_batch_scoring_with_same_model(spark, tmp_path, folder):
    input_dir, streamed_df = run_with_a_failure(
        spark, jobs.stream_model_scoring, "forecasts", tmp_path
    )
    states_df = spark.createDataFrame(
        get_expected_rows(input_dir, "stream_series_state")
    )
    feed_df = spark.createDataFrame(get_expected_rows(input_dir, "stream_feed_ingest"))
    updated_states_df = states_df.join(
        feed_df, list(SERIES_KEY), "left_semi"
    ).withColumn("next_week", date_add("last_week", 7))
    features_df = SalesData(spark, input_dir).describe(
        updated_states_df.withColumns(calendar_features("next_week"))
    )
    model = DemandModel.load(
        Folder(spark, (folder / "live_forecasts").read_record("model.json")["path"])
    )
    assert len(folder.find("work/*/untuned_models/version-*")) == 1
    scored_df = model.predict(features_df).withColumnRenamed("prediction", "quantity")
    assert_same_rows(
        streamed_df,
        scored_df.select(*SERIES_KEY, "next_week", *HISTORY_FEATURES, "quantity"),
    )


def test_polling_stream_ingests_files_added_while_running(spark, tmp_path):
    input_dir = write_inputs(tmp_path, **make_worked_example())
    with ThreadPoolExecutor(1) as pool:
        settings = replace(DEFAULTS, feed_poll_interval="1 second")
        future = pool.submit(
            jobs.stream_weekly_sales, spark, input_dir, settings=settings
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_feed_file(
                input_dir, [make_feed_line(1, "2023-01-03", (1, 10), "2023-01-02", 4)]
            )
            # Wait twice: the first call may return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert to_sorted_tuples(future.result(), "week_start", "quantity_sum") == [
        (date(2023, 1, 2), 4)
    ]


def test_stream_restart_fails_when_checkpoint_is_missing(spark, input_dirs, tmp_path):
    jobs.stream_weekly_sales(spark, input_dirs["awkward"], str(tmp_path / "whole"))
    shutil.copytree(
        tmp_path / "whole",
        tmp_path / "damaged",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        jobs.stream_weekly_sales(
            spark, input_dirs["awkward"], str(tmp_path / "damaged")
        )


def test_rejected_lines_are_quarantined_once_with_their_reason(spark, tmp_path, folder):
    feed = [
        make_feed_line(1, "2023-01-03", (None, 10), "2023-01-02", 1),
        make_feed_line(2, "2023-01-03", (1, 10), "02/01/2023", 1),
        make_feed_line(3, "2023-01-03", (1, 12), "2023-01-02", 1),
        make_feed_line(4, "2023-01-03", (1, 10), "2023-01-02", -1),
    ]
    jobs.stream_feed_ingest(
        spark,
        write_inputs(tmp_path / "input", **make_worked_example(), pos_feed=feed * 2),
        folder.path,
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{folder.path}/feed_lines/quarantine/*"),
        "line_id",
        "reason",
    ) == [
        (1, "missing_store"),
        (2, "unreadable_date"),
        (3, "excluded_status"),
        (4, "bad_quantity"),
    ]


def test_week_is_emitted_at_cutoff_and_late_lines_are_stored_separately(
    spark, tmp_path, folder
):
    on_time_line = make_feed_line(1, "2023-01-10T23:59:59", (1, 10), "2023-01-02", 2)
    input_dir = write_inputs(
        tmp_path / "input", **make_worked_example(), pos_feed=[on_time_line]
    )
    assert jobs.stream_closed_weeks(spark, input_dir, folder.path).isEmpty()
    append_feed_file(
        input_dir, [make_feed_line(2, "2023-01-11T00:00:00", (2, 10), "2023-01-08", 3)]
    )
    assert to_sorted_tuples(
        jobs.stream_closed_weeks(spark, input_dir, folder.path)
    ) == [(10, date(2023, 1, 2), 1, 2, 1, 3)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{folder.path}/closed_weeks/late_lines/*"), "line_id"
    ) == [(2,)]


def test_week_is_closed_by_line_from_later_week_and_emitted_once(
    spark, tmp_path, folder
):
    input_dir = write_inputs(tmp_path / "input", **make_worked_example())
    for line_id, day in enumerate(["2023-01-02", "2023-02-06", "2023-03-06"], start=1):
        append_feed_file(
            input_dir, [make_feed_line(line_id, day, (1, 10), day, line_id)]
        )
        closed_weeks_df = jobs.stream_closed_weeks(spark, input_dir, folder.path)
    assert to_sorted_tuples(closed_weeks_df, "week_start", "on_time_quantity") == [
        (date(2023, 1, 2), 1),
        (date(2023, 2, 6), 2),
    ]
    assert spark.read.parquet(f"{folder.path}/closed_weeks/closed/*").count() == 2


def test_alert_is_updated_by_out_of_order_line_and_not_duplicated_by_later_line(
    spark, tmp_path, folder
):
    input_dir = write_inputs(tmp_path / "input", **make_worked_example())
    for line_id, sent_at, quantity in [
        (1, "2023-01-05", 8),
        (2, "2023-01-06", 1),
        (3, "2023-01-04", 7.5),
    ]:
        append_feed_file(
            input_dir,
            [make_feed_line(line_id, sent_at, (1, 10), "2023-01-03", quantity)],
        )
        alerts_df = jobs.stream_forecast_overruns(spark, input_dir, folder.path)
    assert to_sorted_tuples(alerts_df, "forecast", "line_id", "sold_so_far") == [
        (7, 3, Decimal("7.5"))
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{folder.path}/overruns/alerts/*"), "line_id"
    ) == [(1,), (3,)]
