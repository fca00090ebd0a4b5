"""Language identification with support for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed character n-grams, counted across all labelled documents. Texts
are split into short windows, each assumed to be monolingual. Expectation-maximisation (EM) estimates a text's mixture
weights from the window likelihoods, and a language is added only if its log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.llm.arrays import (
    offsets_from_lengths,
    distinct,
    to_list_array,
    segment_ids,
    concat_ranges,
    shifted,
)
from shelfcast.llm.characters import LETTER, CharacterBatch
from shelfcast.llm.tasks import (
    Batches,
    map_batches,
    split_text_batches,
    filter_by_text,
    sanitize_text,
    with_text_columns,
)

UNDETERMINED = "und"
# Together with the bucket count, this caps the broadcast model at 128 MB.
MAX_LANGUAGES = 256

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW_CHARACTERS = 32
# Smoothing weight: the expected fraction of each language's n-grams that were unseen in training.
_NOVELTY = 0.02
_EM_ITERATIONS = 12
_RESULT_SCHEMA = "lang_pred string, score double, familiarity double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character n-gram model. ``log_ratios[language, bucket]`` is the log-likelihood ratio against a uniform baseline.

    Each additional language must improve the log-likelihood by more than ``penalty`` plus half the log of the text's
    window count.
    """

    languages: list[str]
    log_ratios: np.ndarray
    penalty: float

    @classmethod
    def fit(cls, docs: DataFrame, penalty: float = 12.0) -> LanguageIdentifier:
        """Fit on the ``text`` n-gram counts of rows with a non-null ``lang``. Languages with no letters are skipped."""
        labelled = docs.filter(col("lang").isNotNull()).select(
            col("lang").cast("string"), sanitize_text("text")
        )
        if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        partial_counts = map_batches(
            labelled, _tally, "lang string, bucket long, count long"
        )
        totals = (
            partial_counts.groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
            .sort_by("lang")
        )
        languages, language_idx = distinct(totals["lang"].combine_chunks())
        counts = np.zeros((len(languages), _NUM_BUCKETS))
        counts[language_idx, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
        ratios = _NOVELTY + (1 - _NOVELTY) * _NUM_BUCKETS * counts / counts.sum(
            axis=1, keepdims=True
        )
        return cls(languages.to_pylist(), np.log(ratios).astype(np.float32), penalty)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace four prediction columns computed from the full ``text``.

        - ``languages``: the detected languages and their shares, sorted by descending share, then alphabetically.
        - ``lang_pred``: the top language.
        - ``familiarity``: the fraction of windows where a known language scores above the uniform baseline.
        - ``score``: the product of the top language's share, the confidence in that language, and the familiarity.

        If the text is null or has no letters, or the model has no languages, the result is ``und`` with an empty
        language list and zero scores. Rows are scored independently, so duplicate texts get the same prediction.
        """
        return with_text_columns(
            docs, "text", LanguageIdentifier._identify, self, _RESULT_SCHEMA
        )

    def accepted(
        self,
        docs: DataFrame,
        wanted: Collection[str] | None = None,
        min_familiarity: float = 0.5,
    ) -> DataFrame:
        """Filter to rows whose top language is in ``wanted`` (default: all known languages), leaving columns unchanged.

        If the model has no languages and ``wanted`` is None, only texts without letters are dropped.
        """
        if wanted is None and not self.languages:
            return docs.filter(col("text").rlike(r"\p{L}"))
        is_target_language = col("lang_pred").isin(
            *(self.languages if wanted is None else wanted)
        )
        return filter_by_text(
            docs,
            self.identify,
            is_target_language & (col("familiarity") >= min_familiarity),
        )

    def _identify(self, texts: pa.Array) -> dict:
        chars = CharacterBatch.of(texts)
        is_identifiable = np.logical_or.reduceat(
            chars.have(LETTER), chars.bounds[:-1]
        ) & bool(self.languages)
        window_scores, offsets = self._window_evidence(chars.letters_only())
        weights = select_languages(window_scores, offsets, self.penalty)
        text_idx = np.arange(len(texts))
        top_language = weights.argmax(axis=0)

        responsibilities = _responsibilities(
            _relative_likelihoods(window_scores), weights, offsets
        )
        top_responsibilities = responsibilities[
            top_language[segment_ids(offsets)], np.arange(offsets[-1])
        ]
        likelihoods = _relative_likelihoods(
            np.add.reduceat(window_scores * top_responsibilities, offsets[:-1], axis=1)
        )
        confidence = likelihoods[top_language, text_idx] / likelihoods.sum(axis=0)
        familiarity = (
            is_identifiable
            * np.add.reduceat(window_scores.max(axis=0) > 0, offsets[:-1], dtype=float)
            / np.diff(offsets)
        )

        labels = pa.array([*self.languages, UNDETERMINED])
        order = np.argsort(-weights.T, axis=1, kind="stable")
        sorted_weights = np.take_along_axis(weights.T, order, axis=1)
        is_detected = (sorted_weights > 0) & is_identifiable[:, None]
        entries = pa.StructArray.from_arrays(
            [labels.take(order[is_detected]), sorted_weights[is_detected]],
            ["lang", "share"],
        )
        return {
            "lang_pred": labels.take(
                np.where(is_identifiable, top_language, len(self.languages))
            ),
            "score": (weights[top_language, text_idx] * confidence * familiarity).clip(
                0, 1
            ),
            "familiarity": familiarity,
            "languages": to_list_array(
                entries, offsets_from_lengths(is_detected.sum(axis=1))
            ),
        }

    def _window_evidence(
        self, letters: CharacterBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood ratio per language and window, and the window offsets of each text."""
        offsets = offsets_from_lengths(
            (np.diff(letters.bounds) - 1) // _WINDOW_CHARACTERS + 1
        )
        text_idx = segment_ids(offsets)
        starts = (
            letters.bounds[text_idx]
            + (np.arange(offsets[-1]) - offsets[text_idx]) * _WINDOW_CHARACTERS
        )
        window_scores = np.zeros((max(len(self.languages), 1), len(starts)))
        for buckets in _ngram_buckets(letters.codes):
            for language_idx, log_ratios in enumerate(self.log_ratios):
                window_scores[language_idx] += np.add.reduceat(
                    log_ratios.take(buckets), starts
                )
        # Each character ends one n-gram per order, so average over the orders to count it only once.
        return window_scores / _MAX_NGRAM_ORDER, offsets


def select_languages(
    window_scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute each text's language mixture weights from its window log-likelihoods. Unselected languages get 0.

    Uses greedy forward selection: languages are added in descending order of their weight in the full mixture, until
    the log-likelihood gain no longer exceeds the penalty.
    """
    likelihoods = _relative_likelihoods(window_scores)
    window_counts = np.diff(offsets)
    full_weights, _ = estimate_mixture_weights(
        likelihoods, offsets, np.ones((len(window_scores), len(window_counts)), bool)
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    weights = (ranks == 0).astype(float)
    log_liks = _log_likelihoods(likelihoods, weights, offsets)
    min_gain = penalty + np.log(window_counts) / 2
    active = np.arange(len(window_counts))
    for num_languages in range(2, len(window_scores) + 1):
        # Log-likelihoods are relative to each window's best language, so no mixture can exceed 0.
        active = active[-log_liks[active] > min_gain[active]]
        if not len(active):
            break
        active_likelihoods = likelihoods[
            :, concat_ranges(offsets[active], window_counts[active])
        ]
        new_weights, new_log_liks = estimate_mixture_weights(
            active_likelihoods,
            offsets_from_lengths(window_counts[active]),
            ranks[:, active] < num_languages,
        )
        is_improved = new_log_liks - log_liks[active] > min_gain[active]
        active = active[is_improved]
        weights[:, active], log_liks[active] = (
            new_weights[:, is_improved],
            new_log_liks[is_improved],
        )
    return weights


def estimate_mixture_weights(
    likelihoods: np.ndarray, offsets: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's ``allowed`` languages and return its mixture weights and final log-likelihood."""
    weights = allowed / allowed.sum(axis=0)
    for _ in range(_EM_ITERATIONS):
        weights = np.add.reduceat(
            _responsibilities(likelihoods, weights, offsets), offsets[:-1], axis=1
        ) / np.diff(offsets)
    return weights, _log_likelihoods(likelihoods, weights, offsets)


def _responsibilities(
    likelihoods: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    joint = np.repeat(weights, np.diff(offsets), axis=1) * likelihoods
    return joint / joint.sum(axis=0)


def _log_likelihoods(
    likelihoods: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    mixture = (np.repeat(weights, np.diff(offsets), axis=1) * likelihoods).sum(axis=0)
    return np.add.reduceat(np.log(mixture), offsets[:-1])


def _relative_likelihoods(log_likelihoods: np.ndarray) -> np.ndarray:
    """Return likelihoods relative to the most likely language, clipped to avoid underflow to zero."""
    return np.exp((log_likelihoods - log_likelihoods.max(axis=0)).clip(-300))


def _ngram_buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of the n-gram ending at each character. N-grams never span two words."""
    continues_word = shifted(codes != ord(" "), 1)
    hashes = np.zeros_like(codes)
    for order in range(_MAX_NGRAM_ORDER):
        hashes = (
            shifted(hashes, 1) * continues_word + codes + np.uint32(order << 24)
        ) * _HASH_MULTIPLIER
        yield (hashes >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp)


def _tally(batches: Batches) -> Batches:
    totals: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_NUM_BUCKETS, np.int64)
    )
    for batch in split_text_batches(batches):
        for language in batch["lang"].unique().to_pylist():
            codes = (
                CharacterBatch.of(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                .letters_only()
                .codes
            )
            in_word = codes != ord(" ")
            for buckets in _ngram_buckets(codes[in_word | shifted(in_word, 1)]):
                totals[language] += np.bincount(buckets, minlength=_NUM_BUCKETS)
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "count": counts[nonzero],
            }
        )
