"""Incremental Parquet tables with exactly-once batch writes.

Each batch is written to its own folder and is committed once Spark marks that folder as complete. As a result, partial
writes are never read, replayed batches are detected by name, and write cost scales with the batch rather than the
table. A table supports one writer at a time. Batches are listed once when the table is opened, so a reader sees the
table as of that moment.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lead, lit, when
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from shelfcast.incremental.partitioning import Partitioning
from shelfcast.operators.ordering import latest_per_key
from shelfcast.operators.unions import union_by_name
from shelfcast.sources.folders import Folder

# Row change types, relative to the table's initial load.
UNCHANGED = "unchanged"
UPDATED = "updated"
INSERTED = "inserted"
DELETED = "deleted"

SNAPSHOT_INTERVAL = 32

_PARTITION = "partition"
_BATCH_NAME_PATTERN = re.compile(r"[\w.-]+", re.ASCII)
_SNAPSHOT = "snapshot"


def next_change_type(previous_change: Column) -> Column:
    """Return the change type of an upserted row, given its stored ``change`` (null for a new row)."""
    return when(previous_change.isin(UNCHANGED, UPDATED), UPDATED).otherwise(INSERTED)


class AppendOnlyTable:
    """An append-only table with idempotent batch writes."""

    def __init__(self, folder: Folder, schema: StructType) -> None:
        self._folder = folder
        self._schema = schema
        self._entries = {
            name.split("-", 1)[1]: folder / name for name in folder.table_names()
        }

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [name for name in self._entries if not name.startswith(_SNAPSHOT)]

    def append(self, batch: str, df: DataFrame) -> None:
        """Append ``df`` as ``batch``, skipping the write if that batch is already committed."""
        if not _BATCH_NAME_PATTERN.fullmatch(batch):
            raise ValueError(
                f"a batch name has only letters, digits, '_', '.' and '-': {batch!r}"
            )
        if batch.startswith(_SNAPSHOT):
            raise ValueError(f"batch names that start with {_SNAPSHOT!r} are reserved")
        if batch not in self._entries:
            self._write(batch, df.select(self._schema.names))

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given ``batches``, or all committed batches by default."""
        paths = [
            self._entries[batch].path
            for batch in (self.batches() if batches is None else batches)
        ]
        return self._folder.spark.read.schema(self._schema).parquet(*paths)

    def _write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Folder:
        folder = self._folder / f"{len(self._entries):010d}-{name}"
        folder.write_table(df, partition_by)
        self._entries[name] = folder
        return folder


class CompactedTable(AppendOnlyTable):
    """An append-only table that supports lookups by ``key`` without scanning every batch.

    Every ``snapshot_every`` batches, the affected partitions are compacted into a snapshot sorted by key. Each
    partition is read from the latest snapshot that contains it.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str],
        schema: StructType,
        partitioning: Partitioning,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        super().__init__(folder, schema)
        self._key = list(key)
        self._partitioning = partitioning
        self._snapshot_every = snapshot_every
        self._homes: dict[int, Folder] = {}
        for name, entry in self._entries.items():
            if name.startswith(_SNAPSHOT):
                self._note_partitions(entry)

    def is_new(self) -> bool:
        """Return whether the table has no batches or snapshots yet."""
        return not self._entries

    def recent_batches(self) -> list[str]:
        """Return the names of the batches committed since the last snapshot, oldest first."""
        return list(
            takewhile(
                lambda name: not name.startswith(_SNAPSHOT), reversed(self._entries)
            )
        )[::-1]

    def read_compacted(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Read the snapshots, pruning to the partitions of ``lookup_df`` if it has the partitioning column."""
        selected_ids = set(self._homes)
        if (
            selected_ids
            and lookup_df is not None
            and self._partitioning.column in lookup_df.columns
        ):
            selected_ids &= self._partitioning.touched_by(lookup_df)
        ids_by_snapshot: dict[Folder, list[int]] = defaultdict(list)
        for partition_id in sorted(selected_ids):
            ids_by_snapshot[self._homes[partition_id]].append(partition_id)
        schema = StructType([*self._schema, StructField(_PARTITION, IntegerType())])
        dfs = [
            snapshot.read_table(schema).filter(col(_PARTITION).isin(ids))
            for snapshot, ids in ids_by_snapshot.items()
        ]
        return union_by_name(dfs).drop(_PARTITION) if dfs else self.read([])

    def read_near(self, lookup_df: DataFrame | None) -> DataFrame:
        """Read the rows that may share a key with ``lookup_df``: its partitions plus all uncompacted batches."""
        return self.read_compacted(lookup_df).unionByName(
            self.read(self.recent_batches())
        )

    def compact_if_due(
        self, merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the recent batches into their partitions once the snapshot interval is reached."""
        if len(self.recent_batches()) >= self._snapshot_every:
            self.write_snapshot(
                merge_fn(self.read_near(self.read(self.recent_batches())))
            )

    def write_snapshot(self, df: DataFrame, in_place: bool = False) -> None:
        """Write ``df`` as a snapshot that supersedes the uncompacted batches and replaces the partitions it covers.

        Set ``in_place`` if ``df`` already has well-sized Spark partitions. This skips the shuffle but writes more files.
        """
        with_partition_df = df.select(
            *self._schema.names, self._partitioning.number().alias(_PARTITION)
        )
        # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
        balanced_df = (
            with_partition_df
            if in_place
            else with_partition_df.hint("rebalance", _PARTITION)
        )
        sorted_df = balanced_df.sortWithinPartitions(_PARTITION, *self._key)
        self._note_partitions(
            self._write(f"{_SNAPSHOT}-{len(self._entries)}", sorted_df, [_PARTITION])
        )

    def _note_partitions(self, snapshot: Folder) -> None:
        self._homes |= {
            int(name.split("=")[1]): snapshot
            for name in snapshot.find(f"{_PARTITION}=*")
        }


class KeyedTable:
    """A merge-on-read table with one row per ``key``, stored as partition snapshots plus a change log.

    Late-arriving sales touch many partitions in every batch, so copy-on-write would rewrite most of the table. Readers
    apply the uncompacted changes instead. The default ``partitioning`` hashes the first key column into buckets.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str],
        schema: StructType,
        partitioning: Partitioning | None = None,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        self._key = list(key)
        self._columns = schema.names
        log_schema = StructType(
            [
                *schema,
                StructField("_sequence", IntegerType()),
                StructField("_deleted", BooleanType()),
            ]
        )
        self._log = CompactedTable(
            folder,
            key,
            log_schema,
            partitioning or Partitioning.by_hash(key[0]),
            snapshot_every,
        )

    @classmethod
    def starting_with(
        cls,
        initial_df: DataFrame,
        folder: Folder,
        key: Sequence[str],
        partitioning: Partitioning | None = None,
        in_place: bool = False,
    ) -> KeyedTable:
        """Open the table in ``folder``, writing ``initial_df`` as its first snapshot if it does not exist yet."""
        table = cls(folder, key, initial_df.schema, partitioning)
        if table._log.is_new():
            table._log.write_snapshot(
                table._stamped(initial_df, deleted=False), in_place
            )
        return table

    def batches(self) -> list[str]:
        """Return the names of the applied batches, oldest first."""
        return self._log.batches()

    def upsert(
        self, batch: str, df: DataFrame, deletions: DataFrame | None = None
    ) -> None:
        """Atomically upsert ``df`` and delete ``deletions``, unless ``batch`` has already been applied.

        Both DataFrames must have the table's columns, and keys must be unique across the two.
        """
        changes_df = self._stamped(df, deleted=False)
        if deletions is not None:
            changes_df = changes_df.unionByName(self._stamped(deletions, deleted=True))
        self._log.append(batch, changes_df)
        self._log.compact_if_due(self._condensed)

    def upsert_differing(self, batch: str, df: DataFrame) -> None:
        """Upsert only the new or changed rows of ``df``. The input is evaluated multiple times."""
        df = df.select(self._columns)
        self.upsert(batch, df.subtract(self.read(df.select(self._key))))

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``matching`` on all of its columns.

        ``matching`` must contain only key columns. Callers deduplicate it so that a hot key is a single row in the join.
        """

        def filter_matching(df: DataFrame) -> DataFrame:
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        current_df = filter_matching(self._log.read_compacted(matching))
        recent_batches = self._log.recent_batches()
        if recent_batches:
            changes_df = self._log.read(recent_batches)
            latest_df = (
                filter_matching(changes_df)
                if len(recent_batches) == 1
                else self._latest(filter_matching(changes_df))
            )
            current_df = latest_df.unionByName(
                current_df.join(changes_df, self._key, "left_anti")
            )
        return current_df.filter(~col("_deleted")).select(self._columns)

    def read_arranged(
        self,
        repartition_fn: Callable[[DataFrame], DataFrame],
        lookup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, reusing the caller's shuffle on a subset of the key columns.

        ``repartition_fn`` shuffles all stored versions and may filter out entire keys. Deduplication reuses that
        partitioning, avoiding the shuffle in ``read``. If ``lookup_df`` is given, only its partitions are complete.
        """
        if not self._log.recent_batches():
            return (
                repartition_fn(self._log.read_compacted(lookup_df))
                .filter(~col("_deleted"))
                .select(self._columns)
            )
        is_latest = (
            lead("_sequence")
            .over(Window.partitionBy(*self._key).orderBy("_sequence"))
            .isNull()
        )
        versions_df = repartition_fn(self._log.read_near(lookup_df)).withColumn(
            "_is_latest", is_latest
        )
        return versions_df.filter(col("_is_latest") & ~col("_deleted")).select(
            self._columns
        )

    def changes(self, batch: str) -> DataFrame:
        """Return the rows upserted or deleted by ``batch``, with a ``deleted`` flag column."""
        return self._log.read([batch]).select(
            *self._columns, col("_deleted").alias("deleted")
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self._key, ["_sequence"])

    def _condensed(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate by key. Tombstones last one snapshot so an emptied partition is not read from an older one."""
        is_recent = col("_sequence") > len(self.batches()) - len(
            self._log.recent_batches()
        )
        return self._latest(versions_df).filter(is_recent | ~col("_deleted"))

    def _stamped(self, df: DataFrame, deleted: bool) -> DataFrame:
        sequence = 0 if self._log.is_new() else len(self.batches()) + 1
        return df.select(
            *self._columns,
            lit(sequence).alias("_sequence"),
            lit(deleted).alias("_deleted"),
        )
