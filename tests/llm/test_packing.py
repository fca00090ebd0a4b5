"""Tests that packed sequences contain every token exactly once, with no gaps and little padding."""

import random

import numpy as np
import pytest
import tokenizers

from shelfcast.llm.packing import (
    PackingSettings,
    assemble_sequences,
    best_fit_pack,
    tokenize_and_chunk,
    pack_sequences,
)
from shelfcast.llm.tokenization import resolve_tokenizer_path
from shelfcast.sources.scratch import materialize
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)


def assert_gapless(packed_pdf, capacity):
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id")["length"].cumsum()
    assert (end_offsets - sorted_pdf["length"] == sorted_pdf["offset"]).all()
    assert end_offsets.max() <= capacity


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(500)]
    bin_loads = []
    expected = []
    for length in lengths:
        best_load = max((load for load in bin_loads if load + length <= 100), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
        expected.append(best_load)
    assert best_fit_pack(lengths, 100)[1].tolist() == expected


def test_documents_round_trip_through_packed_sequences(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    capacity = 64
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (62, 63, 64, 127, 128)),
        *map(prose, range(10)),
    ]
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(documents(spark, texts)), path, capacity, end_id=2
    )
    packed_df = materialize(pack_sequences(chunks_df, PackingSettings(capacity)))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    packed_pdf = packed_df.toArrow().to_pandas()
    tokenizer = tokenizers.Tokenizer.from_file(path)
    assert_gapless(packed_pdf, capacity)
    for doc_id, text in enumerate(texts):
        doc_chunks = packed_pdf[packed_pdf["doc_id"] == doc_id].sort_values("piece")
        token_ids = [
            sequences[chunk.sequence_id][chunk.offset :][: chunk.length]
            for chunk in doc_chunks.itertuples()
        ]
        assert np.concatenate(token_ids).tolist() == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        assert list(doc_chunks["piece"]) == list(range(len(doc_chunks)))
        assert list(doc_chunks["start"]) == list(
            doc_chunks["length"].cumsum() - doc_chunks["length"]
        )
        assert (doc_chunks["length"].iloc[1:] == capacity).all()


def test_tree_merge_combines_underfilled_bins_across_partitions(spark):
    chunks_df = stored(
        spark, [(i, 1 + i % 5) for i in range(200)], "number int, length int"
    )
    packed_pdf = (
        pack_sequences(
            chunks_df, PackingSettings(capacity=1000, partition_items=30, fan_in=3)
        )
        .toArrow()
        .to_pandas()
    )
    assert sorted(packed_pdf["number"]) == list(range(200))
    assert packed_pdf["sequence_id"].nunique() == 1
    assert_gapless(packed_pdf, 1000)


def test_partitioned_packing_is_nearly_as_efficient_as_global_packing(spark):
    rng = random.Random(2)
    lengths = [min(256, int(rng.expovariate(1 / 80)) + 1) for _ in range(6000)]
    packed_df = pack_sequences(
        stored(spark, zip(lengths), "length long"),
        PackingSettings(256, partition_items=800, fan_in=4),
    )
    packed_pdf = packed_df.toArrow().to_pandas()
    assert sorted(packed_pdf["length"]) == sorted(lengths)
    assert_gapless(packed_pdf, 256)
    assert packed_pdf["sequence_id"].nunique() <= 1.005 * len(
        set(best_fit_pack(sorted(lengths, reverse=True), 256)[0])
    )


@pytest.mark.parametrize(
    "lengths",
    [[60] * 200, [*range(51, 99)] * 4 + [*range(2, 50)] * 4],
    ids=["none fit together", "exact partners"],
)
def test_no_two_underfilled_sequences_can_be_merged(spark, lengths):
    settings = PackingSettings(100, partition_items=8, fan_in=8)
    packed_pdf = (
        pack_sequences(stored(spark, zip(lengths), "length long"), settings)
        .toArrow()
        .to_pandas()
    )
    assert sorted(packed_pdf["length"]) == sorted(lengths)
    assert_gapless(packed_pdf, 100)
    assert packed_pdf.groupby("sequence_id")["length"].sum().nsmallest(2).sum() > 100


def test_duplicate_rows_are_packed_and_invalid_lengths_get_null_offsets(spark):
    rows = [(length, "row", "old") for length in (4, 4, 0, 11, None)]
    packed_df = pack_sequences(
        stored(spark, rows, "length int, row string, offset string"),
        PackingSettings(10),
    )
    assert to_sorted_tuples(packed_df, "length", "offset") == [
        (0, None),
        (4, 0),
        (4, 4),
        (11, None),
        (None, None),
    ]


def test_rejects_fan_in_of_one():
    with pytest.raises(ValueError, match="fan_in"):
        PackingSettings(fan_in=1)
