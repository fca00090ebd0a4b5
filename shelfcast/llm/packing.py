"""Pack documents into training sequences using hierarchical best-fit bin packing.

Chunks are hashed into partitions of bounded size, and each partition is packed with best-fit decreasing. Nearly full
bins are final. Underfull bins become the items of the next level, where they are repacked in fewer partitions, until
no two can be merged. Only lengths are shuffled between levels, never token ids.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import offsets_from_lengths, to_binary_array, segment_ids
from shelfcast.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    ship_library,
    split_text_batches,
    unique_column_name,
    sanitize_text,
)
from shelfcast.llm.tokenization import load_tokenizer
from shelfcast.sources.scratch import materialize

_PLACEMENT_SCHEMA = "item long, bin long, offset long, underfull long"


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length and merge tree parameters.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        partition_items: Approximate number of items packed per task. Larger partitions waste slightly less space.
        fan_in: Number of partitions merged into one at the next level, unless that would exceed ``partition_items``.
        nearly_full: Fill ratio at or above which a bin is final.
    """

    capacity: int = 1024
    partition_items: int = 65_536
    fan_in: int = 16
    nearly_full: float = 0.99

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 2 <= self.fan_in <= self.partition_items:
            raise ValueError(
                "capacity must be positive, and fan_in from 2 to partition_items"
            )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity`` into chunks.

    Only a document's first chunk can be shorter than ``capacity``. Returns ``doc_id``, ``piece`` (0-based chunk index),
    ``start``, ``length``, and ``ids`` as little-endian 32-bit integers. A null or empty text yields one chunk containing
    only ``end_id``. Duplicate rows and null ids are processed like any other row. Other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_file))

    def chunk_documents(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, 4 * SLICE_BYTES):
            ids, token_offsets = tokenizer.value.encode(batch["text"])
            ids = np.insert(ids, token_offsets[1:], end_id).astype("<u4")
            doc_lengths = np.diff(token_offsets) + 1
            chunk_offsets = offsets_from_lengths((doc_lengths - 1) // capacity + 1)
            doc_idx = segment_ids(chunk_offsets)
            chunk_idx = np.arange(len(doc_idx)) - chunk_offsets[doc_idx]
            ends = (doc_lengths[doc_idx] - 1) % capacity + 1 + chunk_idx * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(ids, offsets_from_lengths(lengths)),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text"))
    return map_batches(
        texts,
        chunk_documents,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_sequences(
    chunks: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset``. Sequences are contiguous from 0.

    Those two columns are replaced if present, and all others are preserved. Duplicate rows are packed separately. Rows
    whose length is null or outside [1, capacity] get nulls. Sequence assignment depends on the input partitioning, but
    is stable across retries because row ids are generated once and materialized.
    """
    ship_library(chunks.sparkSession)
    row_id_col = unique_column_name(chunks, "row")
    indexed_df = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    needs_packing = coalesce(
        col("length").between(1, settings.capacity - 1), lit(False)
    )

    items = indexed_df.filter(needs_packing).select(
        col(row_id_col).alias("item"), col("length").cast("long")
    )
    num_partitions = items.count() // settings.partition_items + 1
    placements = _pack_hierarchically(items, num_partitions, settings).toDF(
        row_id_col, "sequence_id", "offset"
    )

    is_full = col("length") == settings.capacity
    standalone_cols = {
        "sequence_id": when(is_full, col(row_id_col)),
        "offset": when(is_full, lit(0).cast("long")),
    }
    packed_df = indexed_df.filter(needs_packing).join(placements, row_id_col)
    return packed_df.unionByName(
        indexed_df.filter(~needs_packing).withColumns(standalone_cols)
    ).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with concatenated ``ids`` plus ``doc_ids`` and ``lengths``."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def best_fit_pack(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in input order, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while at least one bin has exactly r free slots.
    free_space_mask = 0
    bins, offsets = [], []
    for item_idx, length in enumerate(lengths):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item_idx
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _pack_hierarchically(
    items: DataFrame, num_partitions: int, settings: PackingSettings, level: int = 0
) -> DataFrame:
    """Recursively compute the final ``bin`` and ``offset`` of each ``item``. A bin's id is that of its first item."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        return _pack_partition(partition, settings)

    bucketed_df = items.withColumn(
        "partition", pmod(xxhash64("item", lit(level)), lit(num_partitions))
    )
    placements = (
        bucketed_df.repartition(num_partitions, "partition")
        .groupBy("partition")
        .applyInArrow(pack_partition, _PLACEMENT_SCHEMA)
    )
    if num_partitions == 1:
        return placements.drop("underfull")
    placements = materialize(placements)
    mergeable_bins, num_mergeable = _find_mergeable_bins(placements, settings.capacity)
    if num_mergeable < 2:
        return placements.drop("underfull")
    next_num_partitions = (
        max(
            (num_partitions - 1) // settings.fan_in,
            (num_mergeable - 1) // settings.partition_items,
        )
        + 1
    )
    merged_bins = _pack_hierarchically(
        mergeable_bins, next_num_partitions, settings, level + 1
    ).toDF("bin", "outer_bin", "outer_offset")
    return placements.join(merged_bins, "bin", "left").select(
        "item",
        coalesce("outer_bin", "bin").alias("bin"),
        (col("offset") + coalesce("outer_offset", lit(0))).alias("offset"),
    )


def _find_mergeable_bins(placements: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Return the underfull bins as items, and their count, excluding bins too full to merge with even the smallest.

    Collects one count per distinct bin length, so at most ``capacity`` rows reach the driver.
    """
    bins = placements.filter(col("underfull").isNotNull()).select(
        "item", col("underfull").alias("length")
    )
    counts = dict(bins.groupBy("length").count().collect())
    max_length = capacity - min(counts, default=0)
    return bins.filter(col("length") <= max_length), sum(
        count for length, count in counts.items() if length <= max_length
    )


def _pack_partition(items: pa.Table, settings: PackingSettings) -> pa.Table:
    """Pack one partition with best-fit decreasing.

    For the first item of each underfull bin, ``underfull`` holds the bin's total length. It is null for other items.
    """
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = items["length"].to_numpy()
    bins, offsets = best_fit_pack(lengths.tolist(), settings.capacity)
    bin_lengths = np.bincount(bins, lengths, minlength=len(bins)).astype(np.int64)
    underfull = pa.array(
        bin_lengths,
        mask=(bin_lengths == 0)
        | (bin_lengths >= settings.nearly_full * settings.capacity),
    )
    return pa.table(
        {
            "item": items["item"],
            "bin": items["item"].take(bins),
            "offset": offsets,
            "underfull": underfull,
        }
    )
