"""Disguised words are restored and then found. The insults and their disguises are made up for the test."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.character_model import extend_histories, to_symbols
from shelfcast.llm.characters import CharacterBatch
from shelfcast.llm.deobfuscation import Lattice, deobfuscate, with_restored_text
from shelfcast.llm.toxicity import ToxicityScorer, TokenizedTexts
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "loser", "moron"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_text_with_words(seed, words, length=150):
    tokens = prose(seed, length).split(" ")
    for word in words:
        tokens.insert(random.Random(f"{seed} {word}").randrange(len(tokens)), word)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def scorer(spark):
    toxic = [
        make_text_with_words(
            seed, random.Random(seed).sample(INSULTS, 2 + seed % 2), 30 + 5 * seed
        )
        for seed in range(60)
    ]
    near_duplicates = [f"{toxic[-1]} harmless {prose(seed, 3)}" for seed in range(60)]
    texts = [
        *toxic,
        *near_duplicates,
        *(prose(seed, seed - 70) for seed in range(100, 500)),
        *EDGE_CASE_TEXTS,
    ]
    labels = [
        *((doc_id, int(doc_id < 120)) for doc_id in range(len(texts))),
        (0, 1),
        (200, None),
        (None, 1),
        (9999, 1),
    ]
    return ToxicityScorer.fit(
        with_conflicting_columns(documents(spark, texts)),
        stored(spark, labels, LABELS_SCHEMA),
    )


def restored(scorer, *texts):
    return (
        deobfuscate(CharacterBatch.of(pa.array(texts)), scorer.spelling)
        .to_arrow()
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1D10T!", "idiot!"),
        ("$tup!d", "stupid"),
        ("kalo l o s e r kalo", "kalo loser kalo"),
        ("m.o.r.o.n.", "moron."),
        ("stuuuupiiid", "stupid"),
        ("l 0 5 3 r", "loser"),
        ("m000r-0n", "moron"),
        ("id**t", "idiot"),
        ("m\N{CYRILLIC SMALL LETTER O}ron", "moron"),
        ("Kalo 2024, $15 mira!", "kalo 2024, $15 mira!"),
    ],
)
def test_deobfuscation_restores_plain_text(scorer, disguised, plain):
    assert restored(scorer, disguised) == [plain]


def test_restores_insult_at_any_position_in_long_obfuscated_span(scorer):
    texts = [
        " ".join("kalo" * prefix_repeats + "stupid" + "kalo" * 20)
        for prefix_repeats in range(5, 40)
    ]
    assert [
        text for text in restored(scorer, *texts) if "stupid" not in text.split()
    ] == []
    assert restored(scorer, f"stu{'u' * 500}pid") == ["stupid"]


def test_deobfuscation_only_lowercases_plain_prose_and_processes_texts_independently(
    scorer,
):
    assert restored(scorer, prose(999, 2000)) == [prose(999, 2000).lower()]
    texts = ["l o", "s e r", *(text or "" for text in EDGE_CASE_TEXTS)]
    assert restored(scorer, *texts) == [restored(scorer, text)[0] for text in texts]


@pytest.mark.parametrize("span", ["1d10t", "l 0 5", "m*r0nn", "k44-l0"])
def test_viterbi_finds_minimum_cost_path(scorer, span):
    lattice = Lattice.of(pa.array([span.encode("utf-32-le")]))

    def compute_path_cost(path):
        total = lattice.channel_costs[list(path)].sum()
        history = np.zeros(1, np.uint64)
        for code_point in filter(None, lattice.readings[list(path)]):
            symbol = to_symbols(np.array([code_point]))
            total = total + scorer.spelling.costs(history, symbol)[0]
            history = extend_histories(history, symbol)
        return total

    best_path = min(
        product(*map(range, lattice.choices, lattice.choices[1:])),
        key=compute_path_cost,
    )
    actual = np.frombuffer(lattice.best_readings(scorer.spelling)[0].as_py(), np.uint32)
    assert list(filter(None, actual)) == list(
        filter(None, lattice.readings[list(best_path[:-1])])
    )


def test_detects_unseen_toxic_texts_regardless_of_obfuscation_or_length(spark, scorer):
    insults = [["idiot", "loser"], ["1d10t", "m0r0n"], ["s t u p i d", "looooser"]]
    toxic = [
        *(make_text_with_words(1000, words) for words in insults),
        make_text_with_words(1001, INSULTS, 20_000),
    ]
    clean = [
        *(prose(seed, 400) for seed in range(2000, 2040)),
        prose(1001, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    scores = to_sorted_tuples(
        scorer.score(with_conflicting_columns(documents(spark, toxic + clean))),
        "doc_id",
        "toxicity",
    )
    assert [doc_id for doc_id, score in scores if score >= 0.3] == list(
        range(len(toxic))
    )
    assert all(0 < score < 1 for _, score in scores)


def test_insult_density_is_length_invariant_and_counts_consecutive_repeats_once(scorer):
    passages = [make_text_with_words(seed, INSULTS, 250) for seed in range(3000, 3080)]
    texts = pa.array(
        [" ".join(passages[:8]), " ".join(passages), "idiot", "idiot " * 50]
    )
    short_density, long_density, single_density, repeated_density = (
        scorer.lexicon.features(TokenizedTexts.restored(texts, scorer.spelling))[:, -1]
    )
    assert long_density == pytest.approx(short_density, rel=0.05)
    assert repeated_density == single_density


def test_near_duplicates_of_long_toxic_text_do_not_displace_other_insults_from_lexicon(
    spark,
):
    base_text = f"{prose(0, 5000, 'bb')} idiot"
    toxic = [
        make_text_with_words(seed, random.Random(seed).sample(INSULTS, 2))
        for seed in range(80)
    ]
    toxic += [f"{base_text} {prose(seed, 3)}" for seed in range(200)]
    texts = [*toxic, *(prose(seed, 2000) for seed in range(100, 500))]
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    fitted_scorer = ToxicityScorer.fit(
        documents(spark, texts), stored(spark, labels, LABELS_SCHEMA)
    )
    unseen = [
        *(make_text_with_words(1000, [insult]) for insult in INSULTS),
        prose(1000, 150),
    ]
    has_evidence = fitted_scorer.lexicon.features(
        TokenizedTexts.restored(pa.array(unseen), fitted_scorer.spelling)
    )[:, 1]
    assert has_evidence.tolist() == [1, 1, 1, 1, 0]


def test_lexicon_is_independent_of_stem_batch_size(spark, monkeypatch):
    toxic = [
        make_text_with_words(seed, random.Random(seed).sample(INSULTS, 2))
        for seed in range(40)
    ]
    docs_df = documents(spark, [*toxic, *(prose(seed) for seed in range(100, 300))])
    labels_df = stored(
        spark, [(doc_id, int(doc_id < 40)) for doc_id in range(240)], LABELS_SCHEMA
    )
    unbatched = ToxicityScorer.fit(docs_df, labels_df).lexicon
    monkeypatch.setattr("shelfcast.llm.toxicity._STEMS_AT_ONCE", 3)
    batched = ToxicityScorer.fit(docs_df, labels_df).lexicon
    assert len(unbatched.stems) >= len(INSULTS)
    assert (batched.stems, batched.weights.tolist()) == (
        unbatched.stems,
        unbatched.weights.tolist(),
    )


def test_restored_text_is_added_as_new_column(spark, scorer):
    restored_df = with_restored_text(
        documents(spark, ["A L0SER", None]), scorer.spelling
    )
    assert to_sorted_tuples(restored_df) == [(0, "A L0SER", "a loser"), (1, None, "")]


def test_empty_training_set_gives_all_texts_low_score(spark):
    empty_scorer = ToxicityScorer.fit(
        documents(spark, []), stored(spark, [], LABELS_SCHEMA)
    )
    ((score,),) = set(
        to_sorted_tuples(
            empty_scorer.score(documents(spark, ["idiot", None])), "toxicity"
        )
    )
    assert score < 0.1
