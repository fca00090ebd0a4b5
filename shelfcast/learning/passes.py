"""Spark jobs that aggregate over block files, for a single fit or batched across concurrent fits."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from functools import partial
from typing import Any

import numpy as np
from pyspark import RDD, SparkContext

from shelfcast.concurrency import is_interruption
from shelfcast.learning import block_files
from shelfcast.learning.block_files import BlockAggregator

# Above this many partitions, partial results are combined on the executors first.
_MAX_REDUCE_FAN_IN = 100


def reduce_partials(partials_rdd: RDD, combine: Callable[[Any, Any], Any]) -> Any:
    """Reduce partial results with ``combine``, using ``treeReduce`` when there are many partitions."""
    return (
        partials_rdd.reduce
        if partials_rdd.getNumPartitions() <= _MAX_REDUCE_FAN_IN
        else partials_rdd.treeReduce
    )(combine)


class BlockPassRunner:
    """Runs aggregation passes over the blocks in ``folder``, using at most ``max_tasks`` tasks.

    ``block_sizes`` holds each block's name and row count. Launching a job takes longer than aggregating one level of
    one tree, so requests from concurrent fits are batched into shared jobs.
    """

    def __init__(
        self,
        sc: SparkContext,
        folder: str,
        block_sizes: Sequence[tuple[str, int]],
        max_tasks: int,
    ) -> None:
        task_blocks = [[] for _ in range(max(min(max_tasks, len(block_sizes)), 1))]
        task_row_counts = np.zeros(len(task_blocks))
        for name, row_count in sorted(block_sizes, key=lambda block: -block[1]):
            least_loaded = task_row_counts.argmin()
            task_blocks[least_loaded].append(name)
            task_row_counts[least_loaded] += row_count
        self._names = sc.parallelize(task_blocks, len(task_blocks))
        self._folder = folder
        self._changed = threading.Condition()
        self._fits = 0
        self._waiting: dict[Future, tuple[str, BlockAggregator]] = {}

    def total(self, residuals_dir: str, aggregator: BlockAggregator) -> np.ndarray:
        """Sum the results of ``aggregator`` over all blocks, using the residuals in ``residuals_dir``."""
        return self._totals([(residuals_dir, aggregator)])[0]

    @contextmanager
    def shared(self) -> Iterator[Callable[[str, BlockAggregator], np.ndarray]]:
        """Yield a batched ``total`` that waits for a request from every thread in this context, then runs one job."""
        with self._changed:
            self._fits += 1
        try:
            yield self._shared_total
        finally:
            with self._changed:
                self._fits -= 1
                self._changed.notify_all()

    def _shared_total(
        self, residuals_dir: str, aggregator: BlockAggregator
    ) -> np.ndarray:
        future, batch = Future(), {}
        with self._changed:
            self._waiting[future] = residuals_dir, aggregator
            self._changed.wait_for(
                lambda: future not in self._waiting or len(self._waiting) >= self._fits
            )
            if future in self._waiting:
                batch, self._waiting = self._waiting, {}
                self._changed.notify_all()
        if len(batch) == 1:
            return self.total(residuals_dir, aggregator)
        if batch:
            self._serve(batch)
        # If a batched job fails, each fit retries on its own so that only the one that caused the error fails.
        if isinstance(future.exception(), Exception) and not is_interruption(
            future.exception()
        ):
            return self.total(residuals_dir, aggregator)
        return future.result()

    def _serve(self, batch: dict[Future, tuple[str, BlockAggregator]]) -> None:
        try:
            totals = self._totals(list(batch.values()))
        except BaseException as error:
            for future in batch:
                future.set_exception(error)
        else:
            for future, total in zip(batch, totals, strict=True):
                future.set_result(total)

    def _totals(
        self, wanted: Sequence[tuple[str, BlockAggregator]]
    ) -> list[np.ndarray]:
        partials_rdd = self._names.map(
            partial(block_files.totals, folder=self._folder, wanted=wanted)
        )
        return reduce_partials(
            partials_rdd, lambda left, right: [a + b for a, b in zip(left, right)]
        )
