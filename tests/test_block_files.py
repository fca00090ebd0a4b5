"""Tests for training on block files: histogram aggregation, shared Spark jobs and cleanup."""

import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from shelfcast.learning import binned, block_files, blocks
from shelfcast.learning.binned import BinnedExamples
from shelfcast.learning.boosting import Ensemble, as_vector, with_correction
from shelfcast.learning.passes import BlockPassRunner
from shelfcast.settings import TreeSettings
from shelfcast.sources.scratch import mounted_scratch

FEATURES = ["a", "b", "level"]
NUM_ROWS = 3000
TREE_SETTINGS = TreeSettings(
    learning_rate=0.2, num_leaves=32, min_child_samples=5, min_split_gain=1e-5
)


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = (
        "pmod(xxhash64(id, 1), 30) / 1D AS a",
        "pmod(xxhash64(id, 2), 20) / 1D AS b",
        "0.3D + id % 7 AS level",
    )
    features_df = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        *feature_exprs, "xxhash64(id) AS draw"
    )
    return features_df.withColumn(
        "leftover", expr("a / 90 - if(b > 12, 0.8, 0.5) + pmod(draw, 1000) / 1001")
    )


def test_histograms_of_multiple_deep_nodes_match_bincount():
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 32, (5, 4000), dtype=np.uint8)
    weights = rng.integers(1, 9, 4000).astype(float)
    residuals = rng.normal(size=4000)
    positions = range(1, 16, 2)
    splits = [[(node, depth, 15) for node in range(2**depth)] for depth in range(4)]
    node_assignments = sum((bins[depth] > 15) * 2 ** (3 - depth) for depth in range(4))
    for position, histogram in zip(
        positions,
        blocks.histograms((bins, weights, residuals), [], splits, list(positions), 1),
    ):
        row_stats = [
            stat * (node_assignments == position)
            for stat in (1, weights, weights * np.sign(residuals))
        ]
        assert histogram.tolist() == [
            [np.bincount(column, stat, 32).tolist() for column in bins]
            for stat in row_stats
        ]


def test_block_files_yield_same_trees_as_cached_blocks_and_are_cleaned_up(
    spark, rows, monkeypatch
):
    with BinnedExamples(rows, FEATURES, NUM_ROWS, NUM_ROWS) as file_backed_data:
        trees = file_backed_data.fit(TREE_SETTINGS, range(3))
        assert list(Path(mounted_scratch(spark)).glob("blocks-*/*.bins"))
    assert not list(Path(mounted_scratch(spark)).glob("*/*.leftover"))
    for name, value in {
        "mounted_scratch": lambda _: None,
        "_CACHE_EVERY": 1,
        "_CHECKPOINT_EVERY": 2,
    }.items():
        monkeypatch.setattr(binned, name, value)
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with BinnedExamples(rows, FEATURES, NUM_ROWS, NUM_ROWS) as cached_data:
        for tree, expected in zip(
            trees, cached_data.fit(TREE_SETTINGS, range(3)), strict=True
        ):
            assert tree.splits == expected.splits
            np.testing.assert_equal(tree.totals, expected.totals)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


def run_side_by_side(spark, tmp_path, map_fns):
    block_name = block_files.write(
        str(tmp_path),
        (np.zeros((1, 2), np.uint8), np.array([1.0, 2.0]), np.array([3.0, 4.0])),
    )
    runner = BlockPassRunner(spark.sparkContext, str(tmp_path), [(block_name, 2)], 1)
    barrier = threading.Barrier(len(map_fns))

    def fit(map_fn):
        with runner.shared() as aggregate:
            barrier.wait()
            return aggregate(str(tmp_path), map_fn)

    with patch.object(
        runner, "_totals", wraps=runner._totals
    ) as job_spy, ThreadPoolExecutor(len(map_fns)) as pool:
        futures = [pool.submit(fit, map_fn) for map_fn in map_fns]
    return futures, job_spy.call_count


def test_concurrent_fits_share_one_job(spark, tmp_path):
    futures, num_jobs = run_side_by_side(
        spark, tmp_path, [lambda _, block, i=i: block[i].sum() for i in range(3)]
    )
    assert ([future.result() for future in futures], num_jobs) == ([0, 3, 7], 1)


def test_failure_in_shared_job_does_not_affect_other_fits(spark, tmp_path):
    (succeeded, failed), _ = run_side_by_side(
        spark, tmp_path, [lambda _, block: block[1].sum(), lambda _, block: block[9]]
    )
    assert succeeded.result() == 3
    assert "IndexError" in str(failed.exception())


def test_corrections_stay_aligned_with_rows_across_scoring_batches(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(binned, "_BATCHES_PER_WALK", 2)
    replicated_df = rows.withColumn("copy", explode(sequence(lit(1), lit(9)))).coalesce(
        1
    )
    with BinnedExamples(replicated_df, FEATURES, 9 * NUM_ROWS, NUM_ROWS) as binned_data:
        ensemble = Ensemble(TREE_SETTINGS, 42).grow(binned_data, 2)
    scored_df = ensemble.corrected(binned_data).withColumnRenamed("correction", "own")
    comparison_df = with_correction(
        scored_df.withColumn("features", as_vector(FEATURES)), ensemble.model
    )
    assert (
        comparison_df.filter(F.abs(col("own") - col("correction")) < 1e-12).count()
        == 9 * NUM_ROWS
    )
