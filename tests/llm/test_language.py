"""Test language identification and language proportion estimates on held-out texts."""

import numpy as np
import pytest

from shelfcast.llm.language import LanguageIdentifier, select_languages
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (language, prose(seed, language=language))
        for seed in range(20)
        for language in SYLLABLES
    ]
    return LanguageIdentifier.fit(
        stored(
            spark,
            [*rows, (None, prose(1)), ("aa", None), ("none", "123")],
            LABELLED_SCHEMA,
        )
    )


def test_monolingual_text_returns_single_language(spark, identifier):
    rows = [
        (language, prose(99, num_words, language))
        for num_words in (3, 40, 30_000)
        for language in SYLLABLES
    ]
    assert identifier.languages == list(SYLLABLES)
    for row in (
        identifier.identify(stored(spark, rows, LABELLED_SCHEMA)).drop("text").collect()
    ):
        assert (row.lang_pred, list(map(tuple, row.languages))) == (
            row.lang,
            [(row.lang, 1)],
        )
        assert row.score > 0.95


def test_multilingual_text_returns_language_proportions(spark, identifier):
    segments = {
        "cc": prose(99, 300, "cc"),
        "aa": prose(99, 200, "aa"),
        "bb": prose(99, 60, "bb"),
    }
    texts = [
        " ".join(list(segments.values())[:num_languages]) for num_languages in (2, 3)
    ]
    for row in identifier.identify(documents(spark, texts)).collect():
        expected = {
            language: len(segment) / len(row.text)
            for language, segment in segments.items()
            if segment in row.text
        }
        assert [entry.lang for entry in row.languages] == list(expected)
        assert dict(row.languages) == pytest.approx(expected, abs=0.03)


@pytest.mark.parametrize(("lead", "share"), [(10, 0), (60, 0.1)])
def test_second_language_requires_score_gain_above_penalty(lead, share):
    scores = np.array([[40.0] * 9 + [0], [0] * 9 + [lead]])
    assert select_languages(scores, np.array([0, 10]), penalty=12)[
        :, 0
    ] == pytest.approx([1 - share, share])


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = (
        identifier.identify(with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.doc_id, row.score, row.languages) for row in rows if row.lang_pred == "und"
    ] == [(doc_id, 0, []) for doc_id in (0, 1, 2, 4)]
    assert all(0 <= row.score <= 1 for row in rows)


def test_rejects_unknown_scripts_and_languages_outside_allowlist(spark, identifier):
    docs_df = with_conflicting_columns(
        documents(
            spark, [prose(7), prose(7, language="bb"), "Привет, мир! " * 9, "42", None]
        )
    )
    assert to_sorted_tuples(identifier.accepted(docs_df), "doc_id", "score") == [
        (0, "clash"),
        (1, "clash"),
    ]
    assert to_sorted_tuples(identifier.accepted(docs_df, wanted=["bb"]), "doc_id") == [
        (1,)
    ]


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    untrained_identifier = LanguageIdentifier.fit(stored(spark, [], LABELLED_SCHEMA))
    docs_df = documents(spark, ["word", "42", None])
    assert set(
        to_sorted_tuples(untrained_identifier.identify(docs_df), "lang_pred", "score")
    ) == {("und", 0)}
    assert to_sorted_tuples(untrained_identifier.accepted(docs_df)) == [(0, "word")]
