"""Tests for SimHash fingerprints, Hamming ball hashing and connected components against brute-force results."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfcast.llm import components, simhash
from shelfcast.llm.components import component_roots
from shelfcast.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicates,
    build_variant_masks,
)
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    brute_force_components,
    stored,
    with_conflicting_columns,
)


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("max_distance", range(5))
def test_fingerprints_within_max_distance_share_a_variant(max_distance):
    rng, (ball_masks, boundary_masks) = random.Random(1), build_variant_masks(
        max_distance
    )

    def has_variant_in_ball(source, target):
        masks = (
            ball_masks + boundary_masks if source.bit_count() % 2 == 0 else ball_masks
        )
        return any(
            distance(source ^ mask, target) <= max_distance // 2 for mask in masks
        )

    for _ in range(300):
        left = rng.getrandbits(64)
        right = left ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, max_distance))
        )
        assert has_variant_in_ball(left, right) or has_variant_in_ball(right, left)


@pytest.mark.parametrize("max_distance", range(6))
def test_edges_yield_same_components_as_all_pairs_comparison(spark, max_distance):
    rng = random.Random(2)
    fingerprints = [0, 2**63, 2**64 - 1]
    while len(fingerprints) < 300:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    nodes = {to_signed_int64(value) for value in fingerprints}
    edges = to_sorted_tuples(
        build_fingerprint_edges(
            stored(spark, zip(nodes), "fingerprint long"), max_distance
        )
    )
    pairs = [pair for pair in combinations(nodes, 2) if distance(*pair) <= max_distance]
    assert brute_force_components(nodes, edges) == brute_force_components(nodes, pairs)


def test_variants_are_generated_and_joined_after_shuffle(spark):
    edges_df = build_fingerprint_edges(
        stored(spark, zip(range(10)), "fingerprint long")
    )
    plan = edges_df._jdf.queryExecution().executedPlan().toString()
    operators = re.findall(
        r"Exchange|Generate.*\[mask#", plan.split("ShuffledHashJoin")[1]
    )
    assert [operator[:8] for operator in operators] == [
        "Generate",
        "Exchange",
        "Exchange",
    ] * 2
    assert "Broadcast" not in plan


def test_shard_count_scales_without_changing_edges_despite_nulls_and_duplicates(
    spark, monkeypatch
):
    rng = random.Random(4)
    fingerprints = [
        to_signed_int64(
            sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        )
        for _ in range(150)
    ]
    fingerprints_df = stored(
        spark, zip([*fingerprints, *fingerprints[:9], None]), "fingerprint long"
    )
    expected = to_sorted_tuples(build_fingerprint_edges(fingerprints_df))
    monkeypatch.setattr(simhash, "_HUBS_PER_TASK", 400)
    edges_df = build_fingerprint_edges(fingerprints_df)
    assert (
        ", 64), REPARTITION_BY_NUM"
        in edges_df._jdf.queryExecution().executedPlan().toString()
    )
    assert to_sorted_tuples(edges_df) == expected
    pairs = [
        pair for pair in combinations(set(fingerprints), 2) if distance(*pair) <= 3
    ]
    assert brute_force_components(
        set(fingerprints), expected
    ) == brute_force_components(set(fingerprints), pairs)
    assert (
        to_sorted_tuples(build_fingerprint_edges(stored(spark, [], "fingerprint long")))
        == []
    )


def test_document_fingerprints_and_components_match_brute_force(spark):
    long_text = prose(1, 1500)
    edited_texts = [long_text.replace(" ", f" edit{n} ", n) for n in range(1, 40, 3)]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        long_text,
        *edited_texts,
        prose(2, 61_000),
        *map(prose, range(3, 20)),
    ]
    fingerprints = list(map(fingerprint, texts))
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = brute_force_components(range(len(texts)), pairs)
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in expected.items()
    )
    actual_df = near_duplicates(with_conflicting_columns(documents(spark, texts)))
    assert to_sorted_tuples(actual_df) == [
        (doc_id, to_signed_int64(fingerprints[doc_id]), root)
        for doc_id, root in expected.items()
    ]


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    a, b, c, d = map(prose, range(4))
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (None, a),
        (2, b),
        (None, c),
        (None, c),
        (None, d),
        (7, None),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(stored(spark, rows, "doc_id long, text string"))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == [
        (1, a),
        (2, b),
        (7, None),
        (None, min(c, d)),
        (None, max(c, d)),
    ]


def test_components_converge_for_chain_and_star_graphs_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(3).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (5000, 5000),
    ]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    roots_df = component_roots(
        stored(session, [*edges, (None, 1)], "left long, right long")
    )
    assert to_sorted_tuples(roots_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_node_with_edges_split_across_chunks_gets_single_root(monkeypatch):
    monkeypatch.setattr(components, "_EDGES_AT_ONCE", 1)
    batches = (
        pa.record_batch({"node": np.array([9]), "root": np.array([root])})
        for root in (3, 1, 2)
    )
    assert to_sorted_tuples(
        pa.Table.from_batches(components._contract_edges(batches))
    ) == [(2, 1), (3, 1), (9, 1)]
