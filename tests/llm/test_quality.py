"""Tests that the label model recovers known accuracies and the quality classifier generalizes to unseen text."""

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.quality import QualityClassifier
from shelfcast.llm.quality_signals import LABELING_FUNCTIONS, TextProfiles
from shelfcast.llm.weak_labels import BAD, GOOD, LabelModel
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_low_quality_text,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def classifier(spark):
    clean = [
        prose(seed, 5 + 3 * seed, language)
        for seed in range(100)
        for language in ("aa", "bb")
    ]
    low_quality = [make_low_quality_text(seed, seed % 5) for seed in range(40)]
    return QualityClassifier.fit(
        documents(spark, [*clean, *low_quality, *EDGE_CASE_TEXTS, *[clean[9]] * 100]),
        training_rows=300,
    )


def test_label_model_ranks_labeling_functions_by_accuracy():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.99, 0.95, 0.9, 0.85, 0.7, 0.55])
    y_true = np.where(rng.random(20_000) < 0.7, GOOD, BAD)
    votes = np.where(
        rng.random((20_000, 6)) < accuracies, y_true[:, None], 1 - y_true[:, None]
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert list(np.argsort(-model.accuracies())) == list(range(6))
    # The prior carries 20% of the weight regardless of sample size, so the estimate is only approximate.
    assert model.class_shares[GOOD] == pytest.approx(0.7, abs=0.04)
    assert ((model.chance_of_good(votes) > 0.5) == y_true).mean() > (
        (votes.mean(axis=1) > 0.5) == y_true
    ).mean()


def test_signals_match_hand_computed_values():
    (signals,) = TextProfiles.of(pa.array(["GO go 42 ##\nGO go 42 ##"])).signals
    assert dict(
        zip((lf.signal for lf in LABELING_FUNCTIONS), signals, strict=True)
    ) == pytest.approx(
        {
            "non_letters": 8 / 56,
            "symbols": 4 / 56,
            "digits": 4 / 56,
            "capitals": 4 / 56,
            "words_with_symbols": 2 / 16,
            "words_without_letters": 4 / 16,
            "words_in_capitals": 2 / 16,
            "words_with_stacked_signs": 2 / 16,
            "words_repeated_at_once": 2 / 16,
            "repeated_phrases": 1 / 16,
            "words_in_repeated_lines": 4 / 16,
            "vocabulary_shortfall": 1 - np.log(5) / np.log(10),
            "commonest_word": 3 / 16,
            "sentence_length": 8 / 108,
        }
    )


def test_signals_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["same same", "same", prose(1)]
    unbatched_signals = [TextProfiles.of(pa.array([text])).signals[0] for text in texts]
    np.testing.assert_array_equal(
        TextProfiles.of(pa.array(texts)).signals, unbatched_signals
    )


def test_accepts_unseen_prose_of_any_length_and_rejects_low_quality_text(
    spark, classifier
):
    clean = [
        prose(1000, num_words, language)
        for num_words in (1, 4, 30, 300, 20_000)
        for language in ("aa", "cc")
    ]
    low_quality = [
        *(make_low_quality_text(1000 + kind, kind) for kind in range(5)),
        None,
        "",
        "12 345 !?",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean + low_quality)
    ).selectExpr("*", "'own' AS quality_score")
    accepted_df = classifier.accepted(docs_df)
    assert accepted_df.columns == docs_df.columns
    assert to_sorted_tuples(accepted_df, "doc_id", "quality_score") == [
        (doc_id, "own") for doc_id in range(len(clean))
    ]


def test_edge_case_scores_are_probabilities_and_texts_without_letters_score_zero(
    spark, classifier
):
    scores = to_sorted_tuples(
        classifier.score(documents(spark, EDGE_CASE_TEXTS)), "doc_id", "quality_score"
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score == 0] == [0, 1, 2, 4]


def test_accepts_all_documents_in_clean_corpus(spark):
    docs_df = documents(spark, [prose(seed, 3 + seed) for seed in range(150)])
    assert QualityClassifier.fit(docs_df).accepted(docs_df).count() == 150
