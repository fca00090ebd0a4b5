"""Executor-side operations on block files in a directory mounted on all executors.

These functions are pickled by value, so executors need NumPy but not this library.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
from pyspark import cloudpickle

from shelfcast.learning.blocks import Block, BoostingStep, after, prepare_worker

# Maps a block's name and contents to its partial aggregate.
BlockAggregator = Callable[[str, Block], np.ndarray]


def write(folder: str, block: Block) -> str:
    """Write ``block`` under a unique name and return that name."""
    name = uuid.uuid4().hex
    for suffix, array in zip(("bins", "level", "leftover"), block):
        array.tofile(f"{folder}/{name}.{suffix}")
    return name


def totals(
    names: Iterable[str], folder: str, wanted: Sequence[tuple[str, BlockAggregator]]
) -> list[np.ndarray]:
    """Return one sum over the named blocks for each (residuals directory, aggregator) pair in ``wanted``."""
    prepare_worker()
    sums = [0] * len(wanted)
    for name in names:
        level = _memory_map(f"{folder}/{name}.level")
        bins = _memory_map(f"{folder}/{name}.bins", np.uint8).reshape(-1, len(level))
        for index, (residuals_dir, aggregator) in enumerate(wanted):
            sums[index] += aggregator(
                name, (bins, level, _memory_map(f"{residuals_dir}/{name}.leftover"))
            )
    return sums


def of_block(
    _: str, block: Block, measure: Callable[[Block], np.ndarray]
) -> np.ndarray:
    """Apply ``measure`` to ``block``, acting as a read-only aggregator."""
    return measure(block)


def advance(
    name: str,
    block: Block,
    steps: Sequence[BoostingStep],
    target: str,
    compare: Callable[[Block, Block], np.ndarray] | None,
) -> np.ndarray:
    """Write the residuals after ``steps`` to ``target``, optionally aggregating ``compare`` of the old and new block.

    The file is replaced atomically, so task retries are safe for concurrent readers.
    """
    updated = after(block, steps)
    temp_path = Path(target, f"draft-{uuid.uuid4().hex}")
    temp_path.write_bytes(updated[2])
    temp_path.replace(f"{target}/{name}.leftover")
    return np.zeros(0) if compare is None else compare(block, updated)


def _memory_map(path: str, dtype: type = np.float64) -> np.ndarray:
    return np.asarray(np.memmap(path, dtype, "r"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
