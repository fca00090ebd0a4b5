"""Tests that splits and samples are exactly sized, random, and independent of partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit, make_date, when

from shelfcast.columns import WEEKLY_KEY
from shelfcast.functions.draws import random_bits
from shelfcast.operators.sampling import sample_each_split, stratified_split
from tests.comparison import assert_same_rows, get_expected_rows, to_sorted_tuples


def make_weekly_df(spark, num_rows, month_col):
    return spark.range(num_rows).select(
        (col("id") % 97 - 40).alias("store_id"),
        col("id").alias("product_id"),
        make_date(lit(2022), month_col, lit(1)).alias("week_start"),
        month_col.cast("int").alias("month"),
    )


@pytest.fixture
def many_rows(spark):
    return make_weekly_df(spark, 150_000, least(col("id") % 5 + 1, lit(3)))


@pytest.mark.parametrize(
    ("share", "train_rows"), [(0.8, [8, 5, 0]), (1, [10, 7, 1]), (0, [0, 0, 0])]
)
def test_train_size_is_rounded_down_per_month(spark, share, train_rows):
    weekly_df = make_weekly_df(
        spark, 18, when(col("id") < 10, 1).when(col("id") < 17, 2).otherwise(3)
    )
    counts_df = (
        stratified_split(weekly_df, share, 42)
        .groupBy("month")
        .agg(count_if(col("split") == "train"))
    )
    assert [count for _, count in to_sorted_tuples(counts_df)] == train_rows


def test_each_split_is_sampled_separately(spark):
    split_df = make_weekly_df(spark, 34, lit(1)).withColumn(
        "split", expr("if(product_id < 25, 'train', 'test')")
    )
    counts_df = (
        sample_each_split(split_df, 0.1, 42).groupBy("split").agg(count_if("sampled"))
    )
    assert to_sorted_tuples(counts_df) == [("test", 0), ("train", 2)]


def test_split_matches_monthly_window_ranking_regardless_of_partitioning(many_rows):
    month_window = Window.partitionBy("month")
    row_number = F.row_number().over(
        month_window.orderBy(random_bits(WEEKLY_KEY, 42, "split"))
    )
    expected_split = when(
        row_number * 5 <= F.count("*").over(month_window) * 4, "train"
    ).otherwise("test")
    assert_same_rows(
        stratified_split(many_rows.repartition(13), 0.8, 42),
        many_rows.withColumn("split", expected_split),
    )


def test_different_seeds_produce_independent_splits(many_rows):
    first_split_df = stratified_split(many_rows, 0.8, 42).withColumnRenamed(
        "split", "first"
    )
    overlap_df = stratified_split(first_split_df, 0.8, 43).where(
        "split = 'train' AND first = 'train'"
    )
    assert overlap_df.count() / 150_000 == pytest.approx(0.64, abs=0.005)


@pytest.mark.runs("stratified_split", "awkward")
def test_split_job_covers_every_weekly_row(result, input_dir):
    assert to_sorted_tuples(result, *WEEKLY_KEY, "month") == to_sorted_tuples(
        get_expected_rows(input_dir, "feature_table"), *WEEKLY_KEY, "month"
    )
    for _, month_pdf in result.to_pandas().groupby("month"):
        assert (month_pdf["split"] == "train").sum() == len(month_pdf) * 8 // 10


@pytest.mark.runs("tuning_sample", "medium")
def test_sample_job_selects_ten_percent_of_each_split_evenly_across_months(result):
    result_pdf = result.to_pandas()
    for _, split_pdf in result_pdf.groupby("split"):
        assert split_pdf["sampled"].sum() == len(split_pdf) // 10
    monthly_fractions = result_pdf.groupby(
        [day.month for day in result_pdf["week_start"]]
    )["sampled"].mean()
    assert monthly_fractions.between(0.075, 0.125).all()
