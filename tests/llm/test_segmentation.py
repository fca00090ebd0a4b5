"""Tests for segmentation sampling against exhaustive enumeration, and for encode/decode round trips."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from shelfcast.llm.piece_lattice import Lattice, PieceTrie
from shelfcast.llm.segmentation import (
    decode,
    encode,
    sample_segmentations,
    search_top_segmentations,
)
from shelfcast.llm.tokenization import load_tokenizer, resolve_tokenizer_path
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def trie(model_file):
    return PieceTrie.of(load_tokenizer(model_file), alpha=0.1)


def enumerate_segmentations(text, library, trie):
    """Return the probability of every segmentation of `text`. Each character must be in the vocabulary."""

    def segment(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if piece_id := library.piece_to_id(suffix[:length]):
                yield from (
                    (piece_id, *tail_ids) for tail_ids in segment(suffix[length:])
                )

    weights = {
        ids: math.exp(trie.log_weights[list(ids)].sum())
        for ids in segment(text.replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw_segmentations(text, trie, copies, samples):
    lattice = Lattice.of(pa.array([text] * copies), trie)
    segmentations = search_top_segmentations(lattice, np.arange(copies), samples)
    return [
        (tuple(lattice.pieces[sample.edges].tolist()), sample)
        for sample in segmentations
    ]


def test_oversized_sample_returns_each_segmentation_once_with_inclusion_probability_one(
    library, trie
):
    expected = enumerate_segmentations(" the cat", library, trie)
    actual = draw_segmentations(" the cat", trie, copies=1, samples=500)
    assert len(actual) == len(expected) > 30
    assert {
        ids: math.exp(sample.log_probability) for ids, sample in actual
    } == pytest.approx(expected)
    assert {sample.log_inclusion for _, sample in actual} == {0}


def test_sample_frequencies_match_sampling_without_replacement(library, trie):
    probs = enumerate_segmentations(" at it", library, trie)
    copies = 4000
    segmentations = draw_segmentations(" at it", trie, copies, samples=3)
    counts = Counter((sample.number, ids) for ids, sample in segmentations)
    estimates = defaultdict(float)
    for ids, sample in segmentations:
        estimates[ids] += (
            math.exp(sample.log_probability - sample.log_inclusion) / copies
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for first_ids, p in probs.items() if first_ids != ids
        )
        assert counts[0, ids] / copies == pytest.approx(prob, abs=0.02)
        assert counts[1, ids] / copies == pytest.approx(second_draw_prob, abs=0.02)
        assert estimates[ids] == pytest.approx(prob, abs=0.015)


def test_probabilities_of_long_unbroken_texts_are_normalized_over_all_segmentations(
    library, trie
):
    texts = ["there" * 200, "a" * 257, "=" * 700, "é" * 400, "the"]
    lattice = Lattice.of(pa.array(texts), trie)
    for sample in search_top_segmentations(lattice, np.arange(len(texts)), 2):
        text = texts[sample.text]
        ids = lattice.pieces[sample.edges]
        log_forward = np.append(0.0, np.full(len(text), -np.inf))
        for start, end in combinations(range(len(text) + 1), 2):
            if piece_id := library.piece_to_id(text[start:end]):
                log_forward[end] = np.logaddexp(
                    log_forward[end], log_forward[start] + trie.log_weights[piece_id]
                )
        assert library.decode(ids.tolist()) == text
        assert sample.log_probability == pytest.approx(
            trie.log_weights[ids].sum() - log_forward[-1], abs=1e-6
        )


def test_samples_are_distinct_lossless_and_deterministic_per_row(
    spark, model_file, library
):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2, 30_000, "cc")]
    docs_df = with_conflicting_columns(documents(spark, texts))
    samples_pdf = (
        sample_segmentations(docs_df, model_file)
        .toArrow()
        .to_pandas()
        .sort_values(["doc_id", "sample"])
    )
    samples_by_doc = {
        doc_id: [ids.tolist() for ids in rows["ids"]]
        for doc_id, rows in samples_pdf.groupby("doc_id")
    }
    assert samples_pdf["round_trip"].all()
    assert (
        np.isfinite(samples_pdf["log_inclusion"]) & (samples_pdf["log_inclusion"] <= 0)
    ).all()
    for doc_id, text in enumerate(texts):
        assert {
            library.decode(ids) if ids else "" for ids in samples_by_doc[doc_id]
        } == {text or ""}
        assert len(set(map(tuple, samples_by_doc[doc_id]))) == len(
            samples_by_doc[doc_id]
        )
    original_id = len(EDGE_CASE_TEXTS)
    duplicate_id = len(EDGE_CASE_TEXTS) + 1
    assert (samples_by_doc[0], len(samples_by_doc[original_id])) == ([[]], 3)
    assert samples_by_doc[original_id] != samples_by_doc[duplicate_id]

    duplicates_df = stored(
        spark,
        [(original_id, texts[original_id])] * 2 + [(None, "no id")],
        "doc_id long, text string",
    )
    resampled = (
        sample_segmentations(duplicates_df, model_file).orderBy("sample").collect()
    )
    assert [row.ids for row in resampled if row.doc_id == original_id] == [
        ids for ids in samples_by_doc[original_id] for _ in range(2)
    ]
    assert sum(row.doc_id is None for row in resampled) == 3


def test_encode_matches_sentencepiece_and_decode_round_trips(
    spark, model_file, library
):
    encoded_df = encode(documents(spark, EDGE_CASE_TEXTS), model_file).drop("text")
    for row in decode(encoded_df, model_file).collect():
        text = EDGE_CASE_TEXTS[row.doc_id] or ""
        assert (row.ids, row.text) == (library.encode(text), text.replace("▁", " "))


def test_decode_skips_invalid_ids_and_replaces_incomplete_utf8(
    spark, model_file, library
):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (1, None),
        (2, []),
        (3, [1, word_id, None, -4, 10**6, 2]),
        (4, [word_id, lead_byte_id]),
    ]
    decoded_df = decode(stored(spark, rows, "key int, ids array<int>"), model_file)
    assert to_sorted_tuples(decoded_df, "key", "text") == [
        (1, ""),
        (2, ""),
        (3, "the"),
        (4, "the�"),
    ]


@pytest.mark.parametrize(("texts", "rows"), [([], 0), ([None, ""], 2)])
def test_sampling_handles_empty_table_and_null_or_empty_texts(
    spark, model_file, texts, rows
):
    assert (
        len(sample_segmentations(documents(spark, texts), model_file).collect()) == rows
    )
