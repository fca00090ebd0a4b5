"""Tests that tokenizing deduplicated pre-tokens matches the reference libraries' output for full texts."""

from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.token_counts import BROADCAST_BYTES, count_tokens
from shelfcast.llm.tokenization import load_tokenizer, resolve_tokenizer_path
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
EDGE_CASE_FRAGMENTS = [
    *" \n\t'sa1!é 　\x1c▁",
    "  ",
    "re",
    "ll",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]


@cache
def own_and_library(name):
    path = resolve_tokenizer_path(name)
    if name.endswith(".model"):
        return (
            load_tokenizer(path),
            sentencepiece.SentencePieceProcessor(model_file=path).encode,
        )
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    return (
        load_tokenizer(path),
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
    )


def assert_same_ids(name, texts):
    tokenizer, reference_encode = own_and_library(name)
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(reference_encode, texts))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_match_reference_for_edge_case_texts(name):
    assert_same_ids(
        name, [text or "" for text in EDGE_CASE_TEXTS] + [prose(1, language="cc")]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_for_arbitrary_batches(name, texts):
    assert_same_ids(name, texts)


def test_pre_token_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("shelfcast.llm.tokenization._CACHED_BYTES", 600)
    for seed in range(5):
        assert_same_ids(TOKENIZER_FILES[0], [prose(seed)])


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"),
    [
        (TOKENIZER_FILES[0], 0),
        (TOKENIZER_FILES[0], 4000),
        (TOKENIZER_FILES[2], BROADCAST_BYTES),
    ],
    ids=str,
)
def test_token_counts_are_exact_regardless_of_broadcast_threshold(
    spark, name, broadcast_bytes
):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(20)), prose(1, 2000) * 40]
    rows = [*enumerate(texts), (99, "once more"), (99, "once more"), (None, "no id")]
    docs_df = with_conflicting_columns(stored(spark, rows, "doc_id long, text string"))
    _, reference_encode = own_and_library(name)
    expected = [
        (doc_id, len((text or "").encode()), len(reference_encode(text or "")))
        for doc_id, text in rows
    ]
    assert (
        to_sorted_tuples(
            count_tokens(docs_df, resolve_tokenizer_path(name), broadcast_bytes)
        )
        == expected
    )


def test_empty_table_has_no_token_counts(spark):
    assert count_tokens(
        documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILES[0])
    ).isEmpty()
