"""Histogram-based gradient boosting for datasets too large for MLlib to hold in memory.

MLlib caches several JVM objects per row and scans them all for each level of each tree. This module stores each row as
one byte per feature plus two doubles, in columnar blocks. Each tree level is one job that aggregates histograms over
the blocks, and only for the smaller child of each split: the sibling's is derived by subtraction from the parent's.
Blocks are stored as files if the checkpoint directory is on a mounted filesystem, and cached by Spark otherwise.

The loss, weights, bin count, gain and constraints match the MLlib fit, and the trees are converted to an MLlib model.
This implementation needs no balancing weight, and does its own random sampling for the bin thresholds and for each
split's candidate features.
"""

from __future__ import annotations

import copy
import math
import operator
import random
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from shelfcast.concurrency import map_concurrently
from shelfcast.learning import block_files, blocks
from shelfcast.learning.passes import BlockPassRunner, reduce_partials
from shelfcast.settings import TreeSettings
from shelfcast.sources.scratch import (
    mounted_folder,
    mounted_scratch,
    prepare_checkpoints,
    remove_checkpoint,
)

if TYPE_CHECKING:
    from shelfcast.learning.boosting import Ensemble

WEIGHT_STEP = 1 / 16

# Approximate sample size for computing bin thresholds, as in MLlib. Trees are fitted on all rows.
_BIN_SAMPLE_ROWS = 10_000
_LEAST_ROWS_PER_TASK = 400_000
_MAX_ROWS_PER_TASK = 4_000_000
# Intervals, in trees, for re-caching and checkpointing the residuals.
_CACHE_EVERY = 6
_CHECKPOINT_EVERY = 36
# Arrow batches scored together, to amortize the per-node overhead of tree traversal.
_BATCHES_PER_WALK = 8

# Maps a tree's current splits and node positions at the next level to those nodes' histograms over all rows.
NodeHistogramFn = Callable[[blocks.Splits, Sequence[int]], np.ndarray]
# Builds a tree from a histogram function and a seed.
TreeBuilder = Callable[[NodeHistogramFn, int], "BinnedTree"]


@dataclass(frozen=True)
class Split:
    """A split on ``feature``. Rows go left if their bin is <= ``last_left``, i.e. their value is <= ``threshold``."""

    feature: int
    last_left: int
    threshold: float
    gain: float


@dataclass(frozen=True)
class BinnedTree:
    """A heap-indexed decision tree: the root is node 1, and the children of node n are 2n and 2n + 1.

    ``totals`` holds each node's row count, weight and signed weight. A leaf predicts its weighted mean residual sign.
    """

    feature_count: int
    totals: dict[int, np.ndarray]
    splits: dict[int, Split]

    def splits_by_depth(self) -> blocks.Splits:
        """Return the splits grouped by depth, in the format used by executor tasks."""
        by_depth = [[] for _ in range(max(self.splits, default=0).bit_length())]
        for node, split in self.splits.items():
            by_depth[node.bit_length() - 1].append(
                (_position_in_level(node), split.feature, split.last_left)
            )
        return by_depth

    def step(self, learning_rate: float) -> blocks.BoostingStep:
        """Convert the tree to a boosting step for executor tasks, scaling leaf values by ``learning_rate``."""
        splits = self.splits_by_depth()
        leaf_values = np.zeros(2 ** len(splits))
        for leaf in self.totals.keys() - self.splits.keys():
            _, weight, signed_weight = self.totals[leaf]
            leaf_values[
                _position_in_level(leaf) << (len(splits) + 1 - leaf.bit_length())
            ] = (signed_weight / weight * learning_rate)
        return splits, leaf_values


def to_mllib_trees(trees: Sequence[BinnedTree]) -> list[JavaObject]:
    """Convert ``trees`` to JVM ``DecisionTreeRegressionModel``s via Py4J, as PySpark does not wrap the constructors."""
    session = SparkSession.active()
    jvm_spark = session._jvm.org.apache.spark
    leaf_cls = jvm_spark.ml.tree.LeafNode
    internal_cls = jvm_spark.ml.tree.InternalNode
    split_cls = jvm_spark.ml.tree.ContinuousSplit
    variance_cls = jvm_spark.mllib.tree.impurity.VarianceCalculator
    parse_vector = jvm_spark.mllib.linalg.Vectors.parse
    model_cls = jvm_spark.ml.regression.DecisionTreeRegressionModel

    def build_node(tree: BinnedTree, node: int) -> JavaObject:
        row_count, weight, signed_weight = tree.totals[node].tolist()
        moments = parse_vector(
            f"[{weight * WEIGHT_STEP},{signed_weight * WEIGHT_STEP},{weight * WEIGHT_STEP}]"
        ).toArray()
        mean = signed_weight / weight
        stats = variance_cls(moments, int(row_count))
        split = tree.splits.get(node)
        if split is None:
            return leaf_cls(mean, 1 - mean**2, stats)
        children = build_node(tree, 2 * node), build_node(tree, 2 * node + 1)
        return internal_cls(
            mean,
            1 - mean**2,
            split.gain,
            *children,
            split_cls(split.feature, split.threshold),
            stats,
        )

    # Convert trees concurrently: each node needs several latency-bound JVM calls.
    return map_concurrently(
        session,
        lambda tree: model_cls("demand_tree", build_node(tree, 1), tree.feature_count),
        trees,
    )


class CachedBlocks:
    """Blocks cached and checkpointed by Spark until the context exits. Every job transfers them to Python workers."""

    def __init__(self, spark: SparkSession, made: RDD) -> None:
        prepare_checkpoints(spark)
        made.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        made.count()
        self._spark = spark
        self._blocks = made

    @classmethod
    def of(
        cls,
        numeric_df: DataFrame,
        to_block: Callable[[pa.RecordBatch], blocks.Block],
        num_tasks: int,
    ) -> CachedBlocks:
        """Convert the Arrow batches of ``numeric_df`` to blocks and distribute them across ``num_tasks`` partitions."""

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    [[array.tobytes()] for array in to_block(batch)],
                    ["bins", "level", "leftover"],
                )

        def deserialize(row: Sequence[bytes]) -> blocks.Block:
            level, residual = map(np.frombuffer, row[1:])
            return (
                np.frombuffer(row[0], np.uint8).reshape(-1, len(level)),
                level,
                residual,
            )

        serialized_df = numeric_df.mapInArrow(
            serialize, "bins binary, level binary, leftover binary"
        ).repartition(num_tasks)
        return cls(
            numeric_df.sparkSession,
            serialized_df.rdd.map(deserialize).mapPartitions(blocks.merged),
        )

    def __enter__(self) -> CachedBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()
        remove_checkpoint(self._spark, self._blocks._jrdd.rdd())

    def after(self, steps: Sequence[blocks.BoostingStep]) -> CachedBlocks:
        """Return new blocks with residuals updated by ``steps``."""
        return CachedBlocks(
            self._spark, self._blocks.map(partial(blocks.after, steps=steps))
        )

    def total(self, measure: Callable[[blocks.Block], np.ndarray]) -> np.ndarray:
        """Sum ``measure`` over all blocks."""
        return _sum_over_blocks(self._blocks, measure)

    def fit(
        self, build_tree: TreeBuilder, seeds: Sequence[int], learning_rate: float
    ) -> list[BinnedTree]:
        """Fit one tree per seed, each on the residuals of the preceding trees."""
        trees, checkpointed = [], self
        with ExitStack() as stack:
            for start in range(0, len(seeds), _CHECKPOINT_EVERY):
                if trees:
                    with stack.pop_all():
                        pending_steps = [
                            tree.step(learning_rate)
                            for tree in trees[-_CHECKPOINT_EVERY:]
                        ]
                        checkpointed = stack.enter_context(
                            checkpointed.after(pending_steps)
                        )
                trees += checkpointed._fit_from_cache(
                    build_tree, seeds[start : start + _CHECKPOINT_EVERY], learning_rate
                )
        return trees

    def _fit_from_cache(
        self, build_tree: TreeBuilder, seeds: Sequence[int], learning_rate: float
    ) -> list[BinnedTree]:
        trees, blocks_rdd, steps = [], self._blocks, []

        def compute_histograms(
            splits: blocks.Splits, positions: Sequence[int]
        ) -> np.ndarray:
            return _sum_over_blocks(
                blocks_rdd, _make_histogram_fn(steps, splits, positions)
            )

        with ExitStack() as cache_stack:
            for seed in seeds:
                with ExitStack() as stale_cache_stack:
                    if min(len(steps), len(seeds) - len(trees)) >= _CACHE_EVERY:
                        stale_cache_stack.enter_context(cache_stack.pop_all())
                        blocks_rdd, steps = (
                            blocks_rdd.map(partial(blocks.after, steps=steps)),
                            [],
                        )
                        cache_stack.callback(
                            blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK).unpersist
                        )
                    trees.append(build_tree(compute_histograms, seed))
                steps = [*steps, trees[-1].step(learning_rate)]
        return trees


@dataclass(frozen=True)
class MountedBlocks:
    """Blocks stored as files in the mounted ``scratch`` directory until the context exits.

    Tasks memory-map the files, so jobs transfer no rows. Bins and levels are written once and shared by all fits.
    """

    scratch: str
    passes: BlockPassRunner
    leftovers: str
    held: ExitStack

    @classmethod
    def of(
        cls,
        numeric_df: DataFrame,
        to_block: Callable[[pa.RecordBatch], blocks.Block],
        num_tasks: int,
        scratch: str,
    ) -> MountedBlocks:
        """Write ``numeric_df`` as block files without a shuffle. Later passes over them use ``num_tasks`` tasks."""

        def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks.prepare_worker()
            for block in blocks.merged(map(to_block, batches)):
                yield pa.record_batch(
                    [[block_files.write(folder, block)], [len(block[1])]],
                    ["name", "rows"],
                )

        with ExitStack() as stack:
            folder = stack.enter_context(mounted_folder(scratch, "blocks"))
            sizes = numeric_df.mapInArrow(
                write_blocks, "name string, rows bigint"
            ).collect()
            return cls(
                scratch,
                BlockPassRunner(
                    numeric_df.sparkSession.sparkContext, folder, sizes, num_tasks
                ),
                folder,
                stack.pop_all(),
            )

    def __enter__(self) -> MountedBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        self.held.close()

    def after(self, steps: Sequence[blocks.BoostingStep]) -> MountedBlocks:
        """Return blocks that share the same bins and levels, with residuals updated by ``steps``."""
        with ExitStack() as stack:
            target = stack.enter_context(mounted_folder(self.scratch, "leftovers"))
            self.passes.total(
                self.leftovers,
                partial(block_files.advance, steps=steps, target=target, compare=None),
            )
            return replace(self, leftovers=target, held=stack.pop_all())

    def total(self, measure: Callable[[blocks.Block], np.ndarray]) -> np.ndarray:
        """Sum ``measure`` over all blocks."""
        return self.passes.total(
            self.leftovers, partial(block_files.of_block, measure=measure)
        )

    def fit(
        self, build_tree: TreeBuilder, seeds: Sequence[int], learning_rate: float
    ) -> list[BinnedTree]:
        """Fit one tree per seed. Residuals and root histograms are updated in the same pass."""
        trees, residuals_dir = [], self.leftovers
        root_delta_fn = partial(blocks.root_change, weight_step=WEIGHT_STEP)

        def compute_histograms(
            splits: blocks.Splits, positions: Sequence[int]
        ) -> np.ndarray:
            return run_pass(
                residuals_dir,
                partial(
                    block_files.of_block,
                    measure=_make_histogram_fn([], splits, positions),
                ),
            )

        def get_histograms(
            splits: blocks.Splits, positions: Sequence[int]
        ) -> np.ndarray:
            return compute_histograms(splits, positions) if splits else root_histograms

        with ExitStack() as stack, self.passes.shared() as run_pass:
            root_histograms = compute_histograms([], [0])
            for seed in seeds:
                if trees:
                    with stack.pop_all():
                        target = stack.enter_context(
                            mounted_folder(self.scratch, "leftovers")
                        )
                        steps = [trees[-1].step(learning_rate)]
                        update_residuals = partial(
                            block_files.advance,
                            steps=steps,
                            target=target,
                            compare=root_delta_fn,
                        )
                        root_histograms, residuals_dir = (
                            root_histograms + run_pass(residuals_dir, update_residuals),
                            target,
                        )
                trees.append(build_tree(get_histograms, seed))
        return trees


class BinnedExamples:
    """A binned training or validation set, stored as blocks until the context exits.

    ``rows`` must contain the ``features``, a ``level``, the target correction as ``leftover``, and a random ``draw``.
    Validation sets reuse the ``thresholds`` of the training set. All split statistics are integer sums, so the same
    rows produce the same trees regardless of partitioning or storage backend.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        count: int,
        rows_per_task: int,
        thresholds: Sequence[np.ndarray] | None = None,
    ) -> None:
        self.count = count
        self.thresholds = thresholds = thresholds or _compute_bin_thresholds(
            rows, features, count
        )
        self._rows = rows
        self._features = features

        def to_block(batch: pa.RecordBatch) -> blocks.Block:
            bins = blocks.bin_features(
                [batch[name].to_numpy() for name in features], thresholds
            )
            return (
                bins,
                batch["level"].to_numpy().copy(),
                batch["leftover"].to_numpy().copy(),
            )

        numeric_df = rows.select(*dict.fromkeys([*features, "level", "leftover"]))
        num_tasks = _task_count(
            count, rows_per_task, rows.sparkSession.sparkContext.defaultParallelism
        )
        if scratch := mounted_scratch(rows.sparkSession):
            self._blocks = MountedBlocks.of(numeric_df, to_block, num_tasks, scratch)
        else:
            self._blocks = CachedBlocks.of(numeric_df, to_block, num_tasks)

    def __enter__(self) -> BinnedExamples:
        return self

    def __exit__(self, *error: object) -> None:
        self._blocks.__exit__(*error)

    def after(self, trees: Ensemble) -> BinnedExamples:
        """Return a copy with residuals updated by ``trees``, without shuffling any rows."""
        updated = copy.copy(self)
        updated._blocks = self._blocks.after(trees.steps)
        return updated

    def fit(self, settings: TreeSettings, seeds: Sequence[int]) -> list[BinnedTree]:
        """Fit one tree per seed, each on the signs of the preceding trees' residuals."""
        return self._blocks.fit(
            partial(self._fit_tree, settings), seeds, settings.learning_rate
        )

    def errors(self, trees: Ensemble) -> np.ndarray:
        """Return the mean absolute error, in quantity units, after each of ``trees``."""
        return (
            self._blocks.total(partial(blocks.error_sums, steps=trees.steps))
            / self.count
        )

    def with_correction(self, trees: Ensemble) -> DataFrame:
        """Return the source rows with a ``correction`` column predicted by ``trees``."""
        features = self._features
        thresholds = self.thresholds
        steps = trees.steps

        def bin_batch(batch: pa.RecordBatch) -> np.ndarray:
            return blocks.bin_features(
                [batch[name].to_numpy() for name in features], thresholds
            )

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks.prepare_worker()
            while chunk := list(islice(batches, _BATCHES_PER_WALK)):
                bins = np.hstack([bin_batch(batch) for batch in chunk])
                predictions = sum(
                    (blocks.correction(bins, step) for step in steps),
                    np.zeros(bins.shape[1]),
                )
                yield from pa.Table.from_batches(chunk).append_column(
                    "correction", pa.array(predictions)
                ).to_batches()

        return self._rows.mapInArrow(
            predict_batches,
            self._rows.withColumn("correction", lit(0.0)).schema.toNullable(),
        )

    def _fit_tree(
        self, settings: TreeSettings, histogram_fn: NodeHistogramFn, seed: int
    ) -> BinnedTree:
        tree = BinnedTree(len(self._features), {}, {})
        rng = random.Random(seed)
        features_per_split = max(
            1, math.ceil(settings.feature_fraction * tree.feature_count)
        )

        def compute_node_histograms(nodes: Sequence[int]) -> dict[int, np.ndarray]:
            sums = histogram_fn(
                tree.splits_by_depth(), [_position_in_level(node) for node in nodes]
            )
            return dict(zip(nodes, sums, strict=True))

        histograms, max_depth = compute_node_histograms([1]), int(
            math.log2(settings.num_leaves)
        )
        tree.totals[1] = histograms[1][:, 0].sum(-1)
        for depth in range(1, max_depth + 1):
            smaller_children = []
            for node, histogram in sorted(histograms.items()):
                features = sorted(
                    rng.sample(range(tree.feature_count), features_per_split)
                )
                if split := self._best_split(histogram, features, settings):
                    left = histogram[:, split.feature, : split.last_left + 1].sum(-1)
                    right = histogram[:, split.feature, split.last_left + 1 :].sum(-1)
                    (
                        tree.splits[node],
                        tree.totals[2 * node],
                        tree.totals[2 * node + 1],
                    ) = (split, left, right)
                    smaller_children.append(2 * node + int(right[0] < left[0]))
            if not smaller_children or depth == max_depth:
                break
            child_histograms = compute_node_histograms(smaller_children)
            histograms = child_histograms | {
                node ^ 1: histograms[node // 2] - hist
                for node, hist in child_histograms.items()
            }
        return tree

    def _best_split(
        self, histogram: np.ndarray, features: list[int], settings: TreeSettings
    ) -> Split | None:
        """Return the split on ``features`` that most reduces the variance of the residual signs, if any is valid."""
        left = histogram[:, features].cumsum(-1)
        parent = left[..., -1:]
        right = parent - left

        def score_node(stats: np.ndarray) -> np.ndarray:
            return stats[2] ** 2 / np.maximum(stats[1], 1)

        gains = (
            score_node(left) + score_node(right) - score_node(parent)
        ) / np.maximum(parent[1], 1)
        min_child_rows, min_child_weight, _ = np.minimum(left, right)
        gains[
            (min_child_rows < settings.min_child_samples) | (min_child_weight <= 0)
        ] = 0
        best_index, last_left = divmod(int(gains.argmax()), blocks.NUM_BINS)
        gain = float(gains[best_index, last_left])
        feature = features[best_index]
        if gain < settings.min_split_gain:
            return None
        return Split(
            feature, last_left, float(self.thresholds[feature][last_left]), gain
        )


def _position_in_level(node: int) -> int:
    return node - (1 << node.bit_length() - 1)


def _sum_over_blocks(
    blocks_rdd: RDD, block_fn: Callable[[blocks.Block], np.ndarray]
) -> np.ndarray:
    def map_partition(partition: Iterator[blocks.Block]) -> Iterator[np.ndarray]:
        blocks.prepare_worker()
        return map(block_fn, partition)

    return reduce_partials(blocks_rdd.mapPartitions(map_partition), operator.add)


def _make_histogram_fn(
    steps: Sequence[blocks.BoostingStep],
    splits: blocks.Splits,
    positions: Sequence[int],
) -> Callable[[blocks.Block], np.ndarray]:
    return partial(
        blocks.histograms,
        steps=steps,
        splits=splits,
        positions=positions,
        weight_step=WEIGHT_STEP,
    )


def _task_count(count: int, rows_per_task: int, cores: int) -> int:
    """Use as few full waves of tasks as the size limits allow, since each task adds overhead at every tree level."""
    waves = count // (max(rows_per_task, _MAX_ROWS_PER_TASK) * cores) + 1
    return min(waves * cores, count // max(rows_per_task, _LEAST_ROWS_PER_TASK) + 1)


def _compute_bin_thresholds(
    rows: DataFrame, features: Sequence[str], count: int
) -> list[np.ndarray]:
    """Compute each feature's bin thresholds as the midpoints nearest the weighted quantiles of a random sample."""
    sample_df = rows.filter(pmod("draw", lit(max(count // _BIN_SAMPLE_ROWS, 1))) == 0)
    level, *columns = np.array(
        sample_df.select("level", *features).collect(), dtype=float
    ).T
    thresholds = []
    for column in columns:
        values, inverse_indices = np.unique(column, return_inverse=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(midpoints) >= blocks.NUM_BINS:
            cumulative_weights = np.bincount(
                inverse_indices, blocks.weights(level, WEIGHT_STEP)
            ).cumsum()
            target_weights = (
                cumulative_weights[-1] * np.arange(1, blocks.NUM_BINS) / blocks.NUM_BINS
            )
            midpoints = midpoints[
                np.unique(
                    np.abs(cumulative_weights[:-1, None] - target_weights).argmin(0)
                )
            ]
        thresholds.append(midpoints)
    return thresholds
