"""Executor-side operations on blocks of binned examples.

These functions are pickled by value, so executors need NumPy but not this library.
"""

from __future__ import annotations

import gc
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

NUM_BINS = 32
_BLOCK_ROWS = 150_000
_MAX_GC_OBJECTS = 10_000
_WORKING_BYTES = 30 * 1024 * 1024

# Bin indices of shape (features, rows), followed by the per-row levels and residuals.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# A tree's splits grouped by depth, each as (node position at that depth, feature, last bin routed left).
Splits = Sequence[Sequence[tuple[int, int, int]]]
# A tree's splits and its leaf values, indexed by position at the deepest level.
BoostingStep = tuple[Splits, np.ndarray]


def prepare_worker() -> None:
    """Reduce per-task overhead in a Python worker that will run thousands of short tasks.

    Workers run GC after every task, and scanning imported modules' objects takes longer than the task, so freeze them.
    Freeing one large array makes the allocator retain memory for smaller arrays instead of mapping each separately.
    """
    if len(gc.get_objects()) > _MAX_GC_OBJECTS:
        gc.collect()
        gc.freeze()
        np.empty(_WORKING_BYTES, np.uint8)


def bin_features(
    features: Sequence[np.ndarray], thresholds: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each value's bin index: the number of its feature's ``thresholds`` that it exceeds."""
    return np.stack(
        [
            (values > edges[:, None]).sum(0, dtype=np.uint8)
            for values, edges in zip(features, thresholds)
        ]
    )


def merged(blocks: Iterable[Block]) -> Iterator[Block]:
    """Coalesce consecutive small blocks into larger ones."""
    buffer: list[Block] = []
    row_count = 0
    for block in blocks:
        if row_count >= _BLOCK_ROWS:
            yield tuple(np.hstack(arrays) for arrays in zip(*buffer))
            buffer, row_count = [], 0
        buffer.append(block)
        row_count += len(block[1])
    if buffer:
        yield tuple(np.hstack(arrays) for arrays in zip(*buffer))


def correction(bins: np.ndarray, step: BoostingStep) -> np.ndarray:
    """Return a single tree's contribution to each row's prediction."""
    splits, leaf_values = step
    return leaf_values.take(_route_to_nodes(bins, splits))


def after(block: Block, steps: Sequence[BoostingStep]) -> Block:
    """Return the block with residuals updated by ``steps``."""
    bins, level, residual = block
    for step in steps:
        residual = residual - correction(bins, step)
    return bins, level, residual


def error_sums(block: Block, steps: Sequence[BoostingStep]) -> np.ndarray:
    """Return the total absolute error, in quantity units, after each of ``steps``."""
    sums = []
    for step in steps:
        _, level, residual = block = after(block, [step])
        sums.append((level * np.abs(residual)).sum())
    return np.array(sums)


def weights(level: np.ndarray, weight_step: float) -> np.ndarray:
    """Quantize row weights to integer units of ``weight_step``, so their sums are exact in any order."""
    return np.ceil(level / weight_step)


def histograms(
    block: Block,
    steps: Sequence[BoostingStep],
    splits: Splits,
    positions: Sequence[int],
    weight_step: float,
) -> np.ndarray:
    """Build histograms of the rows that ``splits`` route to ``positions``, shaped (position, statistic, feature, bin).

    The three statistics are row count, weight, and weight multiplied by the sign of the residual after ``steps``.
    """
    slot = 0
    if splits:
        position, is_selected = _route_to_nodes(block[0], splits), np.zeros(
            len(block[1]), dtype=bool
        )
        for target_position in positions:
            is_selected |= position == target_position
        row_indices = np.flatnonzero(is_selected)
        position, *block = (
            array.take(row_indices, axis=-1, mode="wrap")
            for array in (position, *block)
        )
        slot_by_position = np.zeros(
            2 ** len(splits), dtype=np.min_scalar_type(2 * len(positions))
        )
        slot_by_position[positions] = range(len(positions))
        slot = slot_by_position.take(position)
    bins, level, residual = after(block, steps)
    weight = weights(level, weight_step)
    group_ids = 2 * slot + (residual >= 0)
    scale = len(level) + 1

    def build_histogram(values: np.ndarray) -> np.ndarray:
        return _sum_by_bin(bins, group_ids, 2 * len(positions), values).reshape(
            len(positions), 2, len(bins), NUM_BINS
        )

    # Pack weights and row counts into a single sum when a double can represent both exactly.
    if weight.sum() * scale < 2**52:
        weight_sums, counts = np.divmod(
            build_histogram(weight * scale + 1).astype(np.int64), scale
        )
    else:
        weight_sums = build_histogram(weight)
        counts = build_histogram(np.ones_like(weight))
    return np.stack(
        [counts.sum(1), weight_sums.sum(1), weight_sums[:, 1] - weight_sums[:, 0]],
        axis=1,
        dtype=float,
    )


def root_change(before: Block, now: Block, weight_step: float) -> np.ndarray:
    """Return the root histogram delta after a residual update. Only the few rows whose sign flipped contribute."""
    flipped_indices = np.flatnonzero((before[2] >= 0) != (now[2] >= 0))
    delta = 2 * histograms(
        tuple(array.take(flipped_indices, axis=-1) for array in now),
        [],
        [],
        [0],
        weight_step,
    )
    delta[:, :2] = 0
    return delta


def _sum_by_bin(
    bins: np.ndarray, group_ids: np.ndarray, num_groups: int, values: np.ndarray
) -> np.ndarray:
    """Sum ``values`` by group, feature and bin, processing features in pairs via their joint histogram's marginals."""
    sums = np.empty((num_groups, len(bins), NUM_BINS))
    num_cells = num_groups * NUM_BINS * NUM_BINS
    offset = group_ids.astype(np.min_scalar_type(num_cells)) * NUM_BINS
    for first in range(0, len(bins), 2):
        second = min(first + 1, len(bins) - 1)
        joint = np.bincount(
            (offset + bins[first]) * NUM_BINS + bins[second], values, num_cells
        ).reshape(num_groups, NUM_BINS, NUM_BINS)
        sums[:, first], sums[:, second] = np.einsum("gab->ga", joint), np.einsum(
            "gab->gb", joint
        )
    return sums


def _route_to_nodes(bins: np.ndarray, splits: Splits) -> np.ndarray:
    """Return each row's node position after applying ``splits``. Rows at a node with no split are routed left."""
    position = np.zeros(bins.shape[1], dtype=np.min_scalar_type(2 ** len(splits)))
    for splits_at_depth in splits:
        goes_right = np.zeros(len(position), dtype=bool)
        for node, feature, last_left in splits_at_depth:
            goes_right |= (position == node) & (bins[feature] > last_left)
        position = position + position + goes_right.view(np.uint8)
    return position


cloudpickle.register_pickle_by_value(sys.modules[__name__])
