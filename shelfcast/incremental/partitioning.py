"""Partitioning schemes for persisted tables, so that a batch reads and rewrites only the affected partitions."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, pmod, shiftright, xxhash64, year

_NUM_BUCKETS = 16
# Line ids are split into ranges of size 2**_RANGE_BITS, which are assigned round-robin to _NUM_RANGES partitions.
_RANGE_BITS = 24
_NUM_RANGES = 1024


@dataclass(frozen=True)
class Partitioning:
    """Maps a key ``column`` to a partition id. The partition count is bounded by ``rule`` regardless of data volume."""

    column: str
    rule: Callable[[Column], Column]

    @classmethod
    def by_hash(cls, column: str) -> Partitioning:
        """Hash-partition into a fixed number of buckets, for keys that are not time-ordered."""
        return cls(column, lambda key: pmod(xxhash64(key), lit(_NUM_BUCKETS)))

    @classmethod
    def like_shuffle(cls, column: str) -> Partitioning:
        """Bucket with the same hash function as Spark's shuffle; see ``align_tasks_to_buckets``."""
        return cls(column, lambda key: pmod(F.hash(key), lit(_NUM_BUCKETS)))

    def number(self) -> Column:
        """Return the partition id of each row."""
        return self.rule(col(self.column)).cast("int")

    def touched_by(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition ids of the rows in ``df``."""
        return {
            partition_id
            for (partition_id,) in df.select(self.number()).distinct().collect()
        }


def align_tasks_to_buckets(num_tasks: int) -> int:
    """Round ``num_tasks`` up to a multiple of the bucket count.

    Each task then receives rows from only one ``like_shuffle`` bucket and writes a single file.
    """
    return math.ceil(num_tasks / _NUM_BUCKETS) * _NUM_BUCKETS


BY_MONTH = Partitioning(
    "week_start", lambda week_start: year(week_start) * 100 + month(week_start)
)
BY_HORIZON_WEEK = Partitioning("week", lambda week: week)
BY_LINE_RANGE = Partitioning(
    "line_id", lambda line_id: pmod(shiftright(line_id, _RANGE_BITS), lit(_NUM_RANGES))
)
BY_STORE = Partitioning.by_hash("store_id")
