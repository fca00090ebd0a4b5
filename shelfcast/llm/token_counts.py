"""Token counting without materializing token ids: encode each distinct pre-token once, then join and sum the counts.

The join is split by frequency to avoid skew. The most frequent pre-tokens, up to a size limit, are broadcast for a
map-side lookup. This covers most occurrences and every hot key, so only the remaining rare pre-tokens are shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from shelfcast.llm.arrays import (
    offsets_from_lengths,
    distinct,
    segment_value_counts,
    to_list_array,
    find_indices,
    segment_sums,
)
from shelfcast.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    split_text_batches,
    sanitize_text,
)
from shelfcast.llm.tokenization import Tokenizer, load_tokenizer
from shelfcast.sources.scratch import materialize

BROADCAST_BYTES = 8 << 20

# Per-row overhead in the Arrow table of piece counts, excluding the bytes of the pre-token itself.
_ENTRY_BYTES = 12
_COUNT_BATCH_SIZE = 1_000_000


def count_tokens(
    docs: DataFrame, tokenizer_file: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for the full ``text`` of each input row.

    Null and empty texts count as 0. Duplicate rows and null ids are counted normally, and other columns are ignored.
    ``broadcast_bytes`` limits the size of the broadcast lookup table and does not affect the counts.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer = sc.broadcast(load_tokenizer(tokenizer_file))
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text"))
    vocabulary = materialize(_build_pre_token_vocabulary(texts, tokenizer))
    frequent = sc.broadcast(_collect_frequent_pre_tokens(vocabulary, broadcast_bytes))

    schema = "doc_id long, n_bytes long, n_tokens long, rare array<struct<pre_token: string, frequency: long>>"
    partial_counts = map_batches(
        texts, partial(_count_frequent_pre_tokens, tokenizer, frequent), schema
    )
    indexed_counts = materialize(
        partial_counts.withColumn("row", monotonically_increasing_id())
    )
    rare_counts = (
        indexed_counts.select("row", inline("rare"))
        .join(vocabulary.drop("frequency"), "pre_token")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("n_pieces")).alias("rare_tokens"))
    )
    n_tokens = col("n_tokens") + coalesce("rare_tokens", lit(0))
    return indexed_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _build_pre_token_vocabulary(
    texts: DataFrame, tokenizer: Broadcast[Tokenizer]
) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus ``frequency`` and its token count, ``n_pieces``."""

    def count_pieces(batches: Batches) -> Batches:
        for batch in batches:
            encoded = tokenizer.value.encode_pre_tokens(batch["pre_token"].to_pylist())
            yield batch.append_column(
                "n_pieces", pa.array(map(len, encoded), pa.int64())
            )

    partial_counts = map_batches(
        texts.select("text"),
        partial(_tally, tokenizer),
        "pre_token string, frequency long",
    )
    totals = partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return map_batches(
        totals, count_pieces, "pre_token string, frequency long, n_pieces long"
    )


def _tally(tokenizer: Broadcast[Tokenizer], batches: Batches) -> Batches:
    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(partial_counts)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return pa.table(
            {"pre_token": totals["values"], "frequency": totals["counts_sum"]}
        ).to_batches()

    buffer: list[pa.RecordBatch] = []
    for batch in split_text_batches(batches, 4 * SLICE_BYTES):
        pre_tokens, _ = tokenizer.value.split(batch["text"])
        buffer.append(pa.RecordBatch.from_struct_array(pre_tokens.value_counts()))
        if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)
    pa.default_memory_pool().release_unused()


def _collect_frequent_pre_tokens(vocabulary: DataFrame, budget_bytes: int) -> pa.Table:
    """Collect piece counts for as many whole frequency buckets as fit in ``budget_bytes``, most frequent first."""
    bucket = floor(4 * log2("frequency"))
    bucket_sizes = (
        vocabulary.groupBy(bucket)
        .agg(F.sum(octet_length("pre_token") + _ENTRY_BYTES))
        .collect()
    )
    for bucket_id, size in sorted(bucket_sizes, reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            vocabulary = vocabulary.filter(bucket > bucket_id)
            break
    return vocabulary.select("pre_token", "n_pieces").toArrow().combine_chunks()


def _count_frequent_pre_tokens(
    tokenizer: Broadcast[Tokenizer], frequent: Broadcast[pa.Table], batches: Batches
) -> Batches:
    """For each text, sum the piece counts of frequent pre-tokens and list the rare ones with their frequency in it."""
    piece_counts = np.append(frequent.value["n_pieces"].to_numpy(), -1)
    for batch in split_text_batches(batches, 2 * SLICE_BYTES):
        pre_tokens, offsets = tokenizer.value.split(batch["text"])
        vocabulary, indices = distinct(pre_tokens)
        indices, counts, offsets = segment_value_counts(indices, offsets)
        n_pieces = piece_counts[find_indices(vocabulary, frequent.value["pre_token"])][
            indices
        ]
        is_rare = n_pieces < 0
        rare_entries = pa.StructArray.from_arrays(
            [vocabulary.take(indices[is_rare]), counts[is_rare]],
            ["pre_token", "frequency"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": segment_sums(counts * n_pieces.clip(0), offsets),
                "rare": to_list_array(
                    rare_entries, offsets_from_lengths(segment_sums(is_rare, offsets))
                ),
            }
        )
