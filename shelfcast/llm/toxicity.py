"""Toxicity scoring on deobfuscated text.

A few words can make a long text toxic, so averaging over all words would dilute the signal. The scorer instead learns a
small lexicon of stems that are significantly more frequent in toxic examples. A text's evidence is the total weight of
the stems in its deobfuscated words, and logistic regression maps evidence and length to a probability. Words are
deduplicated per passage, so local repetition adds nothing, while insults spread throughout a long text accumulate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    exists,
    explode,
    left,
    lit,
    rtrim,
    size,
    split,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import (
    offsets_from_lengths,
    distinct,
    segment_value_counts,
    to_list_array,
    segment_ids,
    segment_sums,
)
from shelfcast.llm.character_model import CharacterModel
from shelfcast.llm.characters import CharacterBatch
from shelfcast.llm.deobfuscation import deobfuscate
from shelfcast.llm.groups import bounded_sample
from shelfcast.llm.tasks import with_text_columns
from shelfcast.llm.weak_labels import sigmoid
from shelfcast.sources.scratch import materialize

Counts = TypeVar("Counts", Column, np.ndarray)

TRAINING_ROWS = 20_000

_PASSAGE_WORDS = 256
# A stem is a word prefix of one of these lengths. A stem with a trailing space matches a whole word.
_STEM_LENGTHS = range(3, 11)
# Number of stems whose occurrences are collected per batch. Bounds memory without affecting which are selected.
_STEMS_AT_ONCE = 4096
# A stem's toxic-to-clean frequency ratio must significantly exceed this value. This excludes common words from a
# language or topic that happens to have a higher rate of toxicity.
_MIN_FREQUENCY_RATIO = 2.0
_MIN_SIGNIFICANCE = 4.5
# The n-th selected stem in an example multiplies its weight in later selections by this factor to the power n.
# The decay is steep so that even thousands of near-duplicates of a covered example cannot get its other words selected.
_COVERAGE_DISCOUNT = 0.75
_MIN_MARGINAL_SIGNIFICANCE = 2.0
# Prefer the longer of two stems with similar gain, since it is less likely to also match a harmless word.
_BONUS_PER_LETTER = 0.04
_L2_PENALTY = 0.05
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded deobfuscated words. Text ``i`` contains ``vocabulary[places[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    places: np.ndarray
    bounds: np.ndarray

    @classmethod
    def restored(cls, texts: pa.Array, spelling: CharacterModel) -> TokenizedTexts:
        """Deobfuscate ``texts``, split them into alphabetic words and deduplicate the words within each passage."""
        all_words = cls.of(
            pc.ascii_split_whitespace(
                deobfuscate(CharacterBatch.of(texts), spelling)
                .letters_only()
                .to_arrow()
            )
        )
        passage_offsets = offsets_from_lengths(
            (np.diff(all_words.bounds) - 1) // _PASSAGE_WORDS + 1
        )
        text_ids = segment_ids(passage_offsets)
        starts = (
            all_words.bounds[text_ids]
            + (np.arange(len(text_ids)) - passage_offsets[text_ids]) * _PASSAGE_WORDS
        )
        indices, _, offsets = segment_value_counts(
            all_words.places, np.append(starts, all_words.bounds[-1])
        )
        return cls(all_words.vocabulary, indices, offsets[passage_offsets])

    @classmethod
    def of(cls, words: pa.ListArray) -> TokenizedTexts:
        """Dictionary-encode lists of words."""
        return cls(
            *distinct(words.flatten()),
            offsets_from_lengths(words.value_lengths().to_numpy()),
        )

    def stem_places(self, stems: pa.Array) -> np.ndarray:
        """For each vocabulary word and stem length, return the index of that prefix in ``stems``, or -1 if absent."""
        padded_words = pc.binary_join_element_wise(
            self.vocabulary.cast(pa.string()), "", " "
        )
        lengths = pc.utf8_length(padded_words).to_numpy()
        stem_indices = np.full((len(padded_words), len(_STEM_LENGTHS)), -1, np.int32)
        candidates = np.arange(len(padded_words))
        for column, length in enumerate(_STEM_LENGTHS):
            candidates = candidates[lengths[candidates] >= length]
            prefixes = pc.utf8_slice_codeunits(padded_words.take(candidates), 0, length)
            stem_indices[candidates, column] = (
                pc.index_in(prefixes, stems).fill_null(-1).to_numpy()
            )
            candidates = candidates[
                pc.is_in(prefixes, pc.utf8_slice_codeunits(stems, 0, length)).to_numpy(
                    zero_copy_only=False
                )
            ]
        return stem_indices


@dataclass(frozen=True)
class Lexicon:
    """Stems weighted by the log of their toxic-to-clean frequency ratio."""

    stems: pa.Array
    weights: np.ndarray

    def features(self, words: TokenizedTexts) -> np.ndarray:
        """Return intercept, evidence and evidence density features per text, using each word's highest stem weight."""
        word_weights = np.append(self.weights, 0.0)[words.stem_places(self.stems)].max(
            axis=1
        )
        evidence = segment_sums(word_weights[words.places], words.bounds)
        density = 200 * evidence / (200 + np.diff(words.bounds))
        return np.column_stack(
            [
                np.ones(len(evidence)),
                evidence > 0,
                np.log1p(evidence),
                np.log1p(density),
            ]
        )


@dataclass(frozen=True)
class ToxicityScorer:
    """Logistic regression over lexicon features, with a character model for deobfuscation."""

    spelling: CharacterModel
    lexicon: Lexicon
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training_rows: int = TRAINING_ROWS,
        seed: int = 42,
    ) -> ToxicityScorer:
        """Fit the character model on all ``text`` in ``docs`` and the classifier on up to ``training_rows`` labels.

        ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored, and an id with
        conflicting labels is treated as toxic. Without toxic examples, every text gets the same low score.
        """
        spelling = CharacterModel.fit(docs)
        valid_labels = labels.dropna(subset=["doc_id", "toxic"]).join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        valid_labels = materialize(
            valid_labels.groupBy("doc_id").agg(
                F.max(col("toxic").cast("boolean")).alias("toxic")
            )
        )
        sample = broadcast(bounded_sample(valid_labels, "doc_id", training_rows, seed))
        labelled = docs.select("doc_id", "text").join(sample, "doc_id")
        texts = labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
        tokenized = with_text_columns(
            texts, "text", _extract_sorted_words, spelling, "words string"
        )
        # Deduplicate examples; otherwise every word in a heavily duplicated text would look significant.
        examples = materialize(
            tokenized.groupBy("words").agg(F.max("toxic").alias("toxic"))
        )

        distinct_words = array_join(array_distinct(split("words", " ")), " ")
        lexicon = _learn_lexicon(examples.withColumn("words", distinct_words))
        features_df = with_text_columns(
            examples,
            "words",
            _extract_lexicon_features,
            lexicon,
            "features array<double>",
        )
        table = (
            features_df.select("toxic", "features", xxhash64("words").alias("order"))
            .toArrow()
            .sort_by("order")
        )
        features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, 4)
        return cls(
            spelling, lexicon, _fit_logistic(features, table["toxic"].to_numpy())
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``toxicity``, the probability that the full ``text`` would be labelled toxic.

        Null and empty texts score the same as any text without evidence. Each row is scored independently.
        """
        return with_text_columns(
            docs, "text", ToxicityScorer._scores, self, "toxicity double"
        )

    def _scores(self, texts: pa.Array) -> dict:
        features = self.lexicon.features(TokenizedTexts.restored(texts, self.spelling))
        return {"toxicity": sigmoid((features * self.coefficients).sum(axis=1))}


def _extract_sorted_words(spelling: CharacterModel, texts: pa.Array) -> dict:
    words = TokenizedTexts.restored(texts, spelling)
    order = pc.sort_indices(words.vocabulary).to_numpy()
    ranks, counts, _ = segment_value_counts(
        np.argsort(order)[words.places], words.bounds
    )
    return {
        "words": pc.binary_join(
            to_list_array(
                words.vocabulary.take(order[ranks].repeat(counts)), words.bounds
            ),
            " ",
        )
    }


def _extract_lexicon_features(lexicon: Lexicon, words: pa.Array) -> dict:
    features = lexicon.features(TokenizedTexts.of(pc.ascii_split_whitespace(words)))
    return {
        "features": to_list_array(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )
    }


def _count_stem_matches(stems: pa.Array, texts: pa.Array) -> dict:
    """Return the indices of the stems found in each text and the number of words matching each stem."""
    words = TokenizedTexts.of(pc.ascii_split_whitespace(texts))
    matches = words.stem_places(stems)[words.places]
    indices, counts, offsets = segment_value_counts(
        matches[matches >= 0],
        offsets_from_lengths(segment_sums((matches >= 0).sum(axis=1), words.bounds)),
    )
    return {
        "stems": to_list_array(indices.astype(np.int16), offsets),
        "counts": to_list_array(counts.astype(np.int32), offsets),
    }


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    """Count all stems, then greedily select significant ones by marginal gain.

    Greedy selection excludes stems that merely co-occur with a toxic one, such as the other words of a toxic text with
    many near-duplicates. Selecting a stem can only lower the scores of the rest, so the best stem in a batch is the
    global best as long as it beats the top candidate outside the batch. Once it does not, all stems are re-ranked.
    """
    word_count = size(split("words", " "))
    n_toxic_words, n_words = examples.agg(
        F.sum(when(col("toxic"), word_count)), F.sum(word_count)
    ).first()
    odds = ((n_toxic_words or 0) + 1) / ((n_words or 0) - (n_toxic_words or 0) + 1)
    expected_share = _MIN_FREQUENCY_RATIO * odds / (_MIN_FREQUENCY_RATIO * odds + 1)

    selected: list[Row] = []
    while True:
        stems = lit([row.stem for row in selected]).cast("array<string>")
        coverage_df = _with_stem_coverage(examples, stems)
        batch = _rank_candidate_stems(coverage_df, stems, expected_share).take(
            _STEMS_AT_ONCE + 1
        )
        cutoff_score = batch.pop().merit if len(batch) > _STEMS_AT_ONCE else 0.0
        newly_selected = _select_stems_greedily(
            coverage_df.filter("toxic"), batch, cutoff_score
        )
        selected += newly_selected
        if not (newly_selected and cutoff_score):
            break
    weights = np.log(
        [row.in_toxic / (row.in_clean + 1) / odds for row in selected]
    ).clip(0)
    return Lexicon(pa.array([row.stem for row in selected], pa.string()), weights)


def _with_stem_coverage(examples: DataFrame, selected: Column) -> DataFrame:
    """Add ``explained``, the number of ``selected`` stems found in each toxic example."""
    space = lit(" ")
    matches = F.filter(
        selected,
        lambda stem: concat(space, "words", space).contains(concat(space, stem)),
    )
    return examples.withColumn("explained", when(col("toxic"), size(matches)))


def _rank_candidate_stems(
    examples: DataFrame, selected: Column, expected_share: float
) -> DataFrame:
    """Return significant stems with enough marginal gain over the ``selected`` ones, by descending ``merit``."""
    stem = col("stem")
    toxic_count = col("in_toxic")
    clean_count = col("in_clean")
    stems = array_distinct(
        array(
            *(left(concat("word", lit(" ")), lit(length)) for length in _STEM_LENGTHS)
        )
    )
    marginal_gain = col("significance") * (col("say") / toxic_count)
    n_letters = F.length(rtrim(stem))
    return (
        examples.withColumn("say", _example_weight(col("explained")))
        .select("toxic", "say", explode(split("words", " ")).alias("word"))
        .groupBy("word")
        .agg(count_if("toxic"), count_if(~col("toxic")), F.sum("say"))
        .toDF("word", "in_toxic", "in_clean", "say")
        .withColumn("stem", explode(stems))
        .groupBy("stem")
        .agg(*(F.sum(name).alias(name) for name in ("in_toxic", "in_clean", "say")))
        .filter(
            (F.length(stem) >= _STEM_LENGTHS[0])
            & (toxic_count > expected_share * (toxic_count + clean_count))
        )
        .withColumn(
            "significance",
            _log_likelihood_ratio(toxic_count, clean_count, expected_share, F.log),
        )
        .filter(
            (col("significance") >= _MIN_SIGNIFICANCE)
            & (marginal_gain >= _MIN_MARGINAL_SIGNIFICANCE)
        )
        .filter(
            ~exists(
                selected, lambda other: stem.startswith(other) | other.startswith(stem)
            )
        )
        .withColumn("merit", marginal_gain * (1 + _BONUS_PER_LETTER * n_letters))
        .orderBy(desc("merit"), desc("significance"), desc(n_letters), "stem")
    )


def _select_stems_greedily(
    toxic_examples: DataFrame, batch: list[Row], cutoff_score: float
) -> list[Row]:
    """Select the best stem in ``batch``, then keep selecting the next best while it scores at least ``cutoff_score``."""
    batch = sorted(
        batch, key=lambda row: (-row.significance, -len(row.stem.rstrip()), row.stem)
    )
    stems, selected = [row.stem for row in batch], []
    toxic_counts = np.array([row.in_toxic for row in batch])
    significance = np.array([row.significance for row in batch])

    candidates = pa.array(stems, pa.string())
    matches = with_text_columns(
        toxic_examples,
        "words",
        _count_stem_matches,
        candidates,
        "stems array<short>, counts array<int>",
    )
    matches = matches.select("explained", "stems", "counts").toArrow().combine_chunks()
    example_indices = pc.list_parent_indices(matches["stems"]).to_numpy()
    stem_indices = pc.list_flatten(matches["stems"]).to_numpy()
    counts = pc.list_flatten(matches["counts"]).to_numpy()

    length_bonus = 1 + _BONUS_PER_LETTER * np.array(
        [len(stem.rstrip()) for stem in stems]
    )
    coverage = matches["explained"].to_numpy().astype(float)
    is_eligible = np.ones(len(stems), bool)
    while is_eligible.any():
        discount = (
            np.bincount(
                stem_indices,
                counts * _example_weight(coverage)[example_indices],
                minlength=len(stems),
            )
            / toxic_counts
        )
        marginal_gain = significance * discount * is_eligible
        scores = np.where(
            marginal_gain >= _MIN_MARGINAL_SIGNIFICANCE, marginal_gain * length_bonus, 0
        )
        best = int(scores.argmax())
        if not scores[best] or selected and scores[best] < cutoff_score:
            break
        selected.append(batch[best])
        coverage[example_indices[stem_indices == best]] += 1
        is_eligible &= [
            not (stem.startswith(stems[best]) or stems[best].startswith(stem))
            for stem in stems
        ]
    return selected


def _example_weight(coverage: Counts) -> Counts:
    """Return an example's weight in later selections, given the number of selected stems it already contains."""
    return _COVERAGE_DISCOUNT ** (coverage * (coverage + 1) / 2)


def _log_likelihood_ratio(
    toxic_count: Counts,
    clean_count: Counts,
    expected_share: float,
    log: Callable[[Counts], Counts],
) -> Counts:
    """Return the log-likelihood ratio of a stem's observed share of toxic occurrences against the expected share."""

    def log_ratio_term(observed: Counts, share: float) -> Counts:
        return observed * log((observed + 1e-9) / ((toxic_count + clean_count) * share))

    return log_ratio_term(toxic_count, expected_share) + log_ratio_term(
        clean_count, 1 - expected_share
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a small logistic regression by Newton's method, with weak L2 regularization towards a non-toxic prior."""
    prior = np.array([-3.0, *np.zeros(features.shape[1] - 1)])
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + _L2_PENALTY * (coefficients - prior)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + _L2_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max() / 2)
    return coefficients
