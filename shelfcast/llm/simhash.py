"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle Hamming ball hashing.

Two fingerprints within a Hamming distance ``d`` share a variant that lies about ``d / 2`` from each. Every distinct
fingerprint therefore emits the variants within half the distance, and colliding fingerprints are connected. Only a
bounded number of fingerprints can emit the same variant, so there are no hot keys.

Variants are sharded so that those of one fingerprint fall into only a few shards. Spark shuffles the fingerprint once
to each of these shards, and its variants are generated after the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfcast.execution import broadcast_if_small
from shelfcast.llm.components import with_component_minimum
from shelfcast.llm.groups import join_groups, summarize_groups
from shelfcast.llm.tasks import unique_column_name, with_text_columns
from shelfcast.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_BITS = 64
_HASH_SEED = 42
_MAX_SUPPORTED_DISTANCE = 5
_HUBS_PER_TASK = 1_000_000
_SHINGLE_BATCH_SIZE = 60_000
_DECISION_ROW_BYTES = 32


def with_fingerprint(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of each ``text``, as a long.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the XXH64 of more than
    half of the shingles, including duplicates. A text shorter than a shingle is one shingle; null and blank texts give 0.
    """
    return with_text_columns(
        docs_df, "text", _compute_fingerprints, shingle_words, "fingerprint long"
    )


def near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Null and blank texts share a component. Duplicate rows are preserved. Null
    ids are included, but ``component_id`` is null only if all ids in the component are. Other columns are ignored.
    """
    components_df = _assign_components(docs_df, shingle_words, max_distance)
    return components_df.select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``near_duplicates`` component, preserving all columns.

    Exact duplicates are also removed. Texts are not shuffled as long as the dropped ids are small enough to broadcast.
    """
    duplicates_df = materialize(
        _assign_components(docs_df, shingle_words, max_distance)
        .groupBy("identity", (col("identity") == col("leader")).alias("leads"))
        .count()
        .filter(~col("leads") | (col("count") > 1))
        .select("identity.doc_id", "identity.text_hash", "leads")
    )
    duplicate_count, duplicate_leader_count = duplicates_df.agg(
        count("*"), count_if("leads")
    ).first()

    def join_decisions(decisions_df: DataFrame, how: str) -> DataFrame:
        condition = docs_df["doc_id"].eqNullSafe(decisions_df["doc_id"]) & (
            xxhash64(docs_df["text"]) == decisions_df["text_hash"]
        )
        return docs_df.join(
            broadcast_if_small(decisions_df, duplicate_count * _DECISION_ROW_BYTES),
            condition,
            how,
        )

    unique_df = join_decisions(duplicates_df, "left_anti")
    return (
        unique_df.union(
            _deduplicate_rows(
                join_decisions(duplicates_df.filter("leads"), "left_semi")
            )
        )
        if duplicate_leader_count
        else unique_df
    )


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``left``, ``right``) giving the same components as all distinct fingerprint pairs within the distance.

    A variant's hub is the smallest fingerprint within half the distance of it. Every other fingerprint that emits the
    variant is within the full distance of the hub, so one edge from each to the hub replaces all pairs in the bucket.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"ball hashing is practical for distances from 0 to {_MAX_SUPPORTED_DISTANCE}, not {max_distance}"
        )
    ball_masks, shell_masks = build_variant_masks(max_distance)
    shuffle_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    min_partitions = fingerprints_df.count() * len(ball_masks) // _HUBS_PER_TASK + 1
    # A hub takes up to twice the memory when its shard is part of the key, so use at least twice as many shards.
    blocks = _build_parity_masks(2 * max(shuffle_partitions, min_partitions))
    source_shard = _shard_id_column(col("fingerprint"), blocks)
    partitioned_df = fingerprints_df.select("fingerprint").repartition(
        min_partitions, "fingerprint"
    )

    def generate_variants(masks_by_delta: Column) -> DataFrame:
        deltas_df = partitioned_df.withColumn("step", explode(map_keys(masks_by_delta)))
        sharded_df = deltas_df.select(
            source_shard.bitwiseXOR(col("step")).alias("shard"), "fingerprint"
        )
        masks = masks_by_delta[source_shard.bitwiseXOR(col("shard"))]
        shuffled_df = sharded_df.repartitionById(1 << len(blocks), "shard").withColumn(
            "mask", explode(masks)
        )
        return shuffled_df.select(
            "shard",
            col("fingerprint").bitwiseXOR(col("mask")).alias("variant"),
            "fingerprint",
        )

    ball_map = _masks_by_shard_delta(ball_masks, blocks)
    ball_and_shell_map = _masks_by_shard_delta(ball_masks + shell_masks, blocks)
    hubs_df = (
        generate_variants(ball_map)
        .groupBy("shard", "variant")
        .agg(F.min("fingerprint").alias("hub"))
    )
    probe_map = when(bit_count("fingerprint") % 2 == 0, ball_and_shell_map).otherwise(
        ball_map
    )
    return (
        generate_variants(probe_map)
        .join(hubs_df.hint("shuffle_hash"), ["shard", "variant"])
        .filter(col("fingerprint") != col("hub"))
        .select(col("fingerprint").alias("left"), col("hub").alias("right"))
        .distinct()
        .filter(bit_count(col("left").bitwiseXOR(col("right"))) <= max_distance)
    )


def build_variant_masks(max_distance: int) -> tuple[list[int], list[int]]:
    """Return bit masks for the Hamming ball of radius ``max_distance // 2`` and, for odd distances, its outer shell.

    At an odd distance one of the two fingerprints must flip an extra bit. Exactly one of them has even parity, so only
    even-parity fingerprints emit the shell. A majority of the differing bits lie in one half of the fingerprint, so the
    shell needs no mask that spans both halves. At distance 3 this cuts 2,081 variants to 561 on average.
    """
    radius = max_distance // 2
    ball_masks = [
        mask
        for num_flips in range(radius + 1)
        for mask in _build_flip_masks(range(_BITS), num_flips)
    ]
    halves = (range(_BITS // 2), range(_BITS // 2, _BITS)) if max_distance % 2 else ()
    return ball_masks, [
        mask for half in halves for mask in _build_flip_masks(half, radius + 1)
    ]


def _assign_components(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and ``leader``, the minimum identity in its connected component."""
    identity = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )
    fingerprinted_df = with_fingerprint(docs_df.select("doc_id", "text"), shingle_words)
    rows_df = materialize(
        fingerprinted_df.select(
            identity.alias("identity"),
            "fingerprint",
            monotonically_increasing_id().alias("row"),
        )
    )
    groups_df = materialize(
        summarize_groups(
            rows_df, ["fingerprint"], "row", F.min("identity").alias("first")
        )
    )
    edges_df = build_fingerprint_edges(groups_df, max_distance)
    components_df = with_component_minimum(
        groups_df.withColumn("node", col("fingerprint")), edges_df, "first", "leader"
    )
    return join_groups(rows_df, components_df, ["fingerprint"], "row")


def _deduplicate_rows(docs_df: DataFrame) -> DataFrame:
    """Deduplicate by id and text hash. Spark applies the row number limit map-side, so each task shuffles only one copy."""
    rank_col = unique_column_name(docs_df, "place")
    ranked_df = docs_df.withColumn(rank_col, to_json(struct("*"))).withColumn(
        rank_col,
        row_number().over(
            Window.partitionBy("doc_id", xxhash64("text")).orderBy(rank_col)
        ),
    )
    return ranked_df.filter(col(rank_col) == 1).drop(rank_col)


def _build_flip_masks(bits: range, num_flips: int) -> list[int]:
    return [
        sum(1 << bit for bit in flipped_bits)
        for flipped_bits in combinations(bits, num_flips)
    ]


def _build_parity_masks(min_shards: int) -> list[int]:
    """Return masks for enough bit blocks that their parities can address at least ``min_shards`` shards.

    Unlike single bits, parities spread similar fingerprints across shards. The last block is excluded: otherwise a
    shard would determine the parity of all 64 bits, and only half of the shards would receive the shell variants.
    """
    num_blocks = (min_shards - 1).bit_length()
    return [
        sum(
            1 << bit for bit in range(_BITS) if bit * (num_blocks + 1) // _BITS == block
        )
        for block in range(num_blocks)
    ]


def _compute_shard_id(value: int, blocks: Sequence[int]) -> int:
    return sum(
        ((value & block).bit_count() % 2) << index for index, block in enumerate(blocks)
    )


def _shard_id_column(value: Column, blocks: Sequence[int]) -> Column:
    return sum(
        shiftleft(bit_count(value.bitwiseAND(block)) % 2, index)
        for index, block in enumerate(blocks)
    )


def _masks_by_shard_delta(masks: Iterable[int], blocks: Sequence[int]) -> Column:
    """Return a map column grouping ``masks`` by shard delta, the XOR of a fingerprint's shard id with its variant's.

    A mask flips the same parities in any fingerprint, so its delta equals its own shard id.
    """
    masks_by_delta = defaultdict(list)
    for mask in masks:
        masks_by_delta[_compute_shard_id(mask, blocks)].append(mask)
    return map_from_arrays(
        lit(list(masks_by_delta)), array(*map(_long_array, masks_by_delta.values()))
    )


def _long_array(masks: Iterable[int]) -> Column:
    signed_masks = np.fromiter(masks, np.uint64).view(np.int64)
    return expr(f"array({', '.join(f'{mask}L' for mask in signed_masks)})")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict:
    contents = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return {
        "fingerprint": np.array(
            [_compute_simhash(content, shingle_words) for content in contents], np.int64
        )
    }


def _compute_simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    set_bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        set_bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * set_bit_counts > len(hashes)).view(np.int64)[0]
